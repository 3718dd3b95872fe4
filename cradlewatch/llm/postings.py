"""A positional inverted index in a Parquet table, searched with joins and built-in functions.

Phrase search intersects the terms' posting lists, each shifted back by the term's offset in the
phrase. The rarest term generates candidate positions and the second rarest prunes them, so the
long posting lists of common terms are shuffled only for the few remaining documents.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cradlewatch.llm.columns import ascii_lower, extract_matches, text_or_empty
from cradlewatch.llm.joins import DOC_KEY, BitmapFilter, document_id, document_key
from cradlewatch.operators.bounded import broadcast_if_small_count
from cradlewatch.workspace import materialise, new_scratch_path, write_table

_TERM_PATTERN = r"[\p{Alnum}\P{ASCII}]+"
# Sentinel term appended to every document; its position equals the document's word count.
_END_TOKEN = ""
# Posting lists are joined on position buckets of this size to bound the work per posting.
_POSITION_BUCKET_SIZE = 64


def extract_terms(text: Column) -> Column:
    """Tokenise text into runs of alphanumeric and non-ASCII characters, lower-casing only A-Z."""
    return extract_matches(ascii_lower(text), _TERM_PATTERN)


@dataclass(frozen=True)
class PositionalIndex:
    """Index with one ``postings`` row per token: ``DOC_KEY``, 0-based ``position`` and ``term``."""

    postings: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, terms: DataFrame | None = None, path: str | None = None
    ) -> "PositionalIndex":
        """Index documents in one pass with no shuffle, writing to ``path`` or shared scratch space.

        If the queries are known in advance, pass their ``terms`` to skip unneeded posting lists.
        """
        words = F.concat(
            extract_terms(text_or_empty("text")), F.array(F.lit(_END_TOKEN))
        )
        tokenised = docs.select(*document_key(), words.alias("words"))
        postings = tokenised.select(
            *DOC_KEY, F.posexplode_outer("words").alias("position", "term")
        )
        if terms is not None:
            end_token = docs.sparkSession.range(1).select(
                F.lit(_END_TOKEN).alias("term")
            )
            postings = BitmapFilter(
                terms.select("term").union(end_token), ["term"]
            ).passing(postings)
        return cls(
            write_table(
                postings, path or new_scratch_path(docs.sparkSession, "postings")
            )
        )

    def documents(self) -> DataFrame:
        """Return ``DOC_KEY``, ``doc_id`` and ``n_words`` for every indexed row."""
        end_postings = self.postings.filter(F.col("term") == _END_TOKEN)
        return end_postings.select(
            *DOC_KEY, document_id(), F.col("position").cast("bigint").alias("n_words")
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all occurrences of ``phrases``, a table of unique ``phrase_id`` and ``terms``.

        Terms must appear in order, with at most ``slop`` intervening words in total. Returns
        ``phrase_id``, ``DOC_KEY``, ``doc_id`` and, for each ``start``, the nearest ``end``
        (exclusive) and ``gap``: the number of intervening words, which is 0 for an exact match.
        """
        if slop < 0:
            raise ValueError("slop cannot be negative")
        phrase_terms = materialise(self._by_rarity(phrases), "phrase-terms")
        term_count = phrase_terms.count()
        rarest = phrase_terms.filter("rarity = 1")
        second_rarest = phrase_terms.filter("rarity = least(2, n_terms)")

        rarest_postings = self._lists(rarest).join(
            broadcast_if_small_count(rarest, term_count), "term"
        )
        candidates = rarest_postings.select(
            "phrase_id", *DOC_KEY, F.expr("position - offset AS anchor")
        )
        probes = candidates.join(
            broadcast_if_small_count(second_rarest, term_count), "phrase_id"
        )
        pruned = _join_postings(probes, self._lists(second_rarest), slop, "left_semi")
        candidates = materialise(
            pruned.select(*candidates.columns).distinct(), "phrase-places"
        )

        probes = candidates.join(
            broadcast_if_small_count(phrase_terms, term_count), "phrase_id"
        )
        term_matches = _join_postings(
            probes,
            BitmapFilter(candidates, DOC_KEY).passing(self.postings),
            slop,
            "inner",
        )
        return _match_in_order(term_matches, slop)

    def _lists(self, terms: DataFrame) -> DataFrame:
        return BitmapFilter(terms, ["term"]).passing(self.postings)

    def _by_rarity(self, phrases: DataFrame) -> DataFrame:
        """Return one row per phrase term, ranked by ``rarity`` (1 = shortest posting list)."""
        phrase_terms = phrases.select(
            "phrase_id",
            F.size("terms").alias("n_terms"),
            F.posexplode("terms").alias("offset", "term"),
        )
        # Materialise the frequencies first so Spark can split skewed partitions in the join.
        term_frequencies = materialise(
            self.postings.groupBy("term").count(), "list-lengths"
        )
        with_frequencies = phrase_terms.join(term_frequencies, "term", "left")
        rarity_window = Window.partitionBy("phrase_id").orderBy(
            F.asc_nulls_first("count"), "offset"
        )
        return with_frequencies.withColumn(
            "rarity", F.row_number().over(rarity_window)
        ).drop("count")


def _join_postings(
    probes: DataFrame, postings: DataFrame, slop: int, how: str
) -> DataFrame:
    """Join each probe term to its postings within ``slop`` of ``anchor + offset``."""
    expected = F.col("anchor") + F.col("offset")
    buckets = F.sequence(
        F.floor((expected - slop) / _POSITION_BUCKET_SIZE),
        F.floor((expected + slop) / _POSITION_BUCKET_SIZE),
    )
    left = probes.withColumn("stretch", F.explode(buckets)).alias("sought")
    right = postings.withColumn(
        "stretch", F.floor(F.col("position") / _POSITION_BUCKET_SIZE)
    ).alias("listed")
    key_conditions = [
        F.col(f"sought.{x}") == F.col(f"listed.{x}")
        for x in (*DOC_KEY, "term", "stretch")
    ]
    joined = left.join(
        right, [*key_conditions, F.abs(F.col("position") - expected) <= slop], how
    )
    return joined.select("sought.*", "position") if how == "inner" else joined


def _match_in_order(term_matches: DataFrame, slop: int) -> DataFrame:
    """Greedily match a phrase's terms in order, starting from each posting of its first term."""

    def advance_match(acc: Column, posting: Column) -> Column:
        is_next = posting["offset"] == acc["offset"] + 1
        is_later = posting["position"] > acc["position"]
        return F.when(is_next & is_later, posting).otherwise(acc)

    nearby_postings = F.sort_array(F.collect_set(F.struct("offset", "position"))).alias(
        "nearby"
    )
    candidates = term_matches.groupBy("phrase_id", "n_terms", *DOC_KEY, "anchor").agg(
        nearby_postings
    )
    match_starts = candidates.withColumn(
        "first", F.explode(F.filter("nearby", lambda x: x["offset"] == 0))
    )
    matches = match_starts.withColumn(
        "last", F.aggregate("nearby", "first", advance_match)
    )
    complete_matches = matches.filter("last.offset = n_terms - 1").select(
        "phrase_id",
        *DOC_KEY,
        document_id(),
        F.expr("first.position AS start"),
        F.expr("last.position + 1 AS `end`"),
        F.expr("last.position + 1 - first.position - n_terms AS gap"),
    )
    return complete_matches.filter(F.col("gap") <= slop).distinct()
