"""Detect benchmark contamination in training documents using a positional inverted index.

Each n-gram of ``window`` words in a benchmark item (``item_id``, ``text``) is a search phrase.
A shorter item yields one phrase, and an item without words yields none. Matching ignores ASCII
case, punctuation and whitespace.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cradlewatch.llm.columns import let, text_or_empty
from cradlewatch.llm.joins import DOC_KEY, exclude_documents
from cradlewatch.llm.postings import PositionalIndex, extract_terms
from cradlewatch.workspace import materialise

WINDOW = 10


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, slop: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and three sorted arrays for each input row.

    - ``hit_words``: positions of the words covered by an exact phrase match.
    - ``item_ids``: benchmark items with an exact match.
    - ``near_item_ids``: items that match only when up to ``slop`` inserted words are allowed.

    Null text has no words. Duplicate rows and rows with a shared or null id are each matched on
    their own text. Items that share an id count as one; an item with a null id contributes to
    ``hit_words`` but is not listed. If the benchmark is empty, all arrays are empty.
    """
    ngrams, phrases, index = _build_phrase_index(docs, benchmark, window)
    phrase_items = ngrams.join(phrases, "terms").select("phrase_id", "item_id")
    is_exact = F.col("gap") == 0
    matches = (
        index.search(phrases, slop)
        .join(phrase_items, "phrase_id")
        .groupBy(*DOC_KEY)
        .agg(
            F.collect_set(F.when(is_exact, F.struct("start", "end"))).alias("spans"),
            F.collect_set(F.when(is_exact, F.col("item_id"))).alias("exact_items"),
            F.collect_set("item_id").alias("all_items"),
        )
    )
    hit_positions = F.flatten(
        F.transform("spans", lambda x: F.sequence(x["start"], x["end"] - 1))
    )
    return (
        index.documents()
        .join(matches, DOC_KEY, "left")
        .select(
            "doc_id",
            "n_words",
            _sorted_or_empty(F.array_distinct(hit_positions)).alias("hit_words"),
            _sorted_or_empty(F.col("exact_items")).alias("item_ids"),
            _sorted_or_empty(F.array_except("all_items", "exact_items")).alias(
                "near_item_ids"
            ),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, slop: int = 0
) -> DataFrame:
    """Drop the rows that contain any benchmark phrase, preserving all columns."""
    _, phrases, index = _build_phrase_index(docs, benchmark, window)
    contaminated = index.search(phrases, slop).select(*DOC_KEY).distinct()
    return exclude_documents(docs, materialise(contaminated, "contaminated"))


def _build_phrase_index(
    docs: DataFrame, benchmark: DataFrame, window: int
) -> tuple[DataFrame, DataFrame, PositionalIndex]:
    """Return each item's n-grams, the distinct phrases, and a document index over their terms."""
    if window < 1:
        raise ValueError("A window needs at least one word")

    def build_ngrams(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - (window - 1), F.lit(1))
        )
        return F.array_distinct(
            F.transform(starts, lambda start: F.slice(words, start, window))
        )

    ngram = F.explode(let(extract_terms(text_or_empty("text")), build_ngrams)).alias(
        "terms"
    )
    ngrams = benchmark.select("item_id", ngram).filter(F.size("terms") > 0)
    distinct_ngrams = ngrams.select("terms").distinct()
    distinct_ngrams = distinct_ngrams.withColumn(
        "phrase_id", F.monotonically_increasing_id()
    )
    phrases = materialise(distinct_ngrams, "benchmark-phrases")
    vocabulary = phrases.select(F.explode("terms").alias("term"))
    return ngrams, phrases, PositionalIndex.build(docs, vocabulary)


def _sorted_or_empty(values: Column) -> Column:
    return F.sort_array(F.coalesce(values, F.array()))
