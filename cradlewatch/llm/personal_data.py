"""Personal data by bootstrapped contextual extraction (Agichtein and Gravano, 2000).

Well-formed e-mail addresses, IP addresses, card and phone numbers are the seeds. The words around
a mention, with its coarse shape, are its patterns, such as "call me <number>". Patterns and
instances (distinct values) form a graph that is scored in turns: a pattern is as reliable as the
instances it extracts, and an instance as the patterns that extract it. So reliable patterns find
identifiers in forms that no seed has, and those vouch for further patterns.

All of it runs as joins and aggregations of built-in functions.
"""

import codecs
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cradlewatch.llm.columns import STOP_WORDS, let, text_or_empty
from cradlewatch.llm.identifiers import KINDS, context_words, find_mentions
from cradlewatch.llm.joins import (
    DOC_KEY,
    BitmapFilter,
    document_key,
    to_keyed_rows,
    with_group_summary,
)
from cradlewatch.workspace import materialise

_PATTERN_KEY = ["context", "shape"]


@dataclass(frozen=True)
class BootstrapConfig:
    """How far trust spreads from the seeds.

    A pattern is accepted once it extracts ``min_support`` trusted instances of a kind and its
    confidence reaches ``min_confidence``. Its words must also be a cue: in the whole corpus, an
    identifier must stand by them ``min_cue_share`` of the time. Each step from a pattern to an
    instance multiplies confidence by ``decay``, which checks drift.
    """

    iterations: int = 3
    min_support: int = 3
    min_confidence: float = 0.5
    min_cue_share: float = 0.05
    decay: float = 0.9


def find_personal_data(
    docs: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Per row: ``doc_id`` and ``spans``, ordered by start and then by kind as in ``KINDS``.

    A span has ``kind``, ``start`` and ``end`` (code points, end exclusive), ``confidence`` and
    ``is_seed``. All seeds are reported, even if they overlap. A discovered span overlaps no seed,
    and takes the kind with the most evidence; in a tie, the last by name.

    A null or empty text has no spans. Repeated rows count once as evidence. They, rows that share
    an id and rows without one each get the spans of their own text. No rows give no rows.
    """
    found = _spans(docs, bootstrap)
    order = F.array_position(F.lit(list(KINDS)), F.col("kind")).alias("order")
    span = F.struct("start", order, "end", "kind", "confidence", "is_seed")
    listed = found.groupBy(*DOC_KEY).agg(
        F.sort_array(F.collect_list(span)).alias("spans")
    )
    spans = F.coalesce(
        F.transform("spans", lambda span: span.dropFields("order")), F.array()
    )
    rows = docs.select("doc_id", *document_key())
    return rows.join(listed, DOC_KEY, "left").select("doc_id", spans.alias("spans"))


def redact_personal_data(
    docs: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """All rows and columns, with each span in ``text`` replaced by its kind, as in ``<email>``.

    Spans that overlap are replaced together, by the kind of the first. A text without spans, null
    included, stays as it is. Odd rows are treated as in ``find_personal_data``.
    """
    order = F.array_position(F.lit(list(KINDS)), F.col("kind"))
    along = Window.partitionBy(*DOC_KEY).orderBy("start", order)
    reached = F.max("end").over(along.rowsBetween(Window.unboundedPreceding, -1))
    spans = _spans(docs, bootstrap).withColumn("reached", F.coalesce(reached, F.lit(0)))
    cut = F.when(
        F.col("start") >= F.col("reached"), F.struct("reached", "start", "kind")
    )
    cuts = F.sort_array(F.collect_list(cut)).alias("cuts")
    affected = materialise(
        spans.groupBy(*DOC_KEY).agg(cuts, F.max("end").alias("end")), "redactions"
    )

    rows = to_keyed_rows(docs)
    sieve = BitmapFilter(affected, ["id_key"])
    redacted = let(F.encode(text_or_empty("row.text"), "UTF-32"), _redact_spans)
    text = F.when(F.isnull("cuts"), F.col("row.text")).otherwise(redacted)
    changed = sieve.passing(rows).join(affected, DOC_KEY, "left")
    changed = changed.select(F.col("row").withField("text", text))
    return sieve.stopped(rows).select("row").union(changed).select("row.*")


def _redact_spans(wide: Column) -> Column:
    """The text after its ``cuts``. In UTF-32, a place is found without counting from the start."""

    def between(start: Column, end: Column) -> Column:
        part = F.substring(
            wide, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
        )
        return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), part), "UTF-32")

    def through(cut: Column) -> Column:
        return F.concat(
            between(cut["reached"], cut["start"]), F.lit("<"), cut["kind"], F.lit(">")
        )

    return F.concat_ws(
        "", F.transform("cuts", through), between(F.col("end"), F.length(wide) / 4)
    )


def _spans(docs: DataFrame, bootstrap: BootstrapConfig) -> DataFrame:
    """A row per span of each distinct document, with its ``KEY``."""
    mentions = materialise(
        _drop_seed_overlaps(find_mentions(docs)), "identifier-mentions"
    )
    discovered = _discover_instances(docs, mentions, bootstrap)
    seeds = mentions.filter("kind IS NOT NULL").withColumn("confidence", F.lit(1.0))
    others = mentions.filter("kind IS NULL").drop("kind").join(discovered, "instance")
    return seeds.withColumn("is_seed", F.lit(True)).unionByName(
        others.withColumn("is_seed", F.lit(False))
    )


def _drop_seed_overlaps(mentions: DataFrame) -> DataFrame:
    """Drop candidates that overlap a seed, and name each mention's instance and shape."""
    is_seed = F.col("kind").isNotNull()
    value = F.col("value")
    document = Window.partitionBy(*DOC_KEY)
    last_end = F.max(F.when(is_seed, F.col("end"))).over(document.orderBy("start"))
    next_start = F.min(F.when(is_seed, F.col("start"))).over(
        document.orderBy(F.desc("start"))
    )
    overlaps = ((last_end > F.col("start")) | (next_start < F.col("end"))).eqNullSafe(
        True
    )
    is_number = ~value.rlike(r"[\p{L}@]")
    instance = F.when(is_number, F.regexp_replace(value, "[ ()+/-]", "")).otherwise(
        F.lower(value)
    )
    clear = mentions.withColumn("overlaps", overlaps).filter(
        is_seed | ~F.col("overlaps")
    )
    return clear.withColumns(
        {"instance": instance, "shape": F.when(is_number, "number").otherwise("name")}
    ).drop("overlaps", "value")


def _context_hashes(
    word: Column, previous: Column, following: Column
) -> tuple[Column, Column, Column]:
    """Hashes of the contexts in which ``word`` adjoins a slot: two before it, and one after."""
    return (
        F.xxhash64(F.lit(1), word),
        F.xxhash64(F.lit(2), previous, word),
        F.xxhash64(F.lit(3), word, following),
    )


def _build_pattern_graph(mentions: DataFrame) -> DataFrame:
    """An edge from each pattern to each ``instance`` that it extracts. Stop words are no cue.

    Every edge also has its pattern's ``n_instances`` and ``n_mentions``.
    """
    left, far_left, right, far_right = (
        F.get(s, i) for s in ("before", "after") for i in (0, 1)
    )
    short_lead, long_lead, _ = _context_hashes(left, far_left, right)
    _, _, trail = _context_hashes(right, left, far_right)
    choices = (
        (short_lead, left, left),
        (long_lead, left, far_left),
        (trail, right, far_right),
    )
    contexts = (
        F.when(
            other.isNotNull() & ~(word.isin(*STOP_WORDS) & other.isin(*STOP_WORDS)),
            context,
        )
        for context, word, other in choices
    )
    cued = mentions.withColumn(
        "context", F.explode(F.array_compact(F.array(*contexts)))
    )
    edges = cued.groupBy(F.struct(*_PATTERN_KEY).alias("pattern"), "instance").count()
    sizes = F.count("*").alias("n_instances"), F.sum("count").alias("n_mentions")
    sized = with_group_summary(edges, "pattern", *sizes, salt="instance")
    return sized.select("pattern.*", "instance", "n_instances", "n_mentions")


def _discover_instances(
    docs: DataFrame, mentions: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """``instance``, ``kind`` and ``confidence`` of every trusted instance, seeds included.

    Telling whether a pattern is a cue takes a pass over the corpus. So a first run without that
    test finds the few patterns that would discover anything, and only those are tested.
    """
    seeds = (
        mentions.filter("kind IS NOT NULL")
        .groupBy("instance")
        .agg(F.max("kind").alias("kind"))
    )
    seeds = materialise(seeds.withColumn("confidence", F.lit(1.0)), "seed-instances")
    graph = _build_pattern_graph(mentions).filter(
        F.col("n_instances") > bootstrap.min_support
    )
    graph = materialise(graph, "pattern-instances")
    accepted, _ = _propagate_confidence(graph, seeds, bootstrap)
    discovering = graph.join(accepted, _PATTERN_KEY, "left_semi").join(
        seeds, "instance", "left_anti"
    )
    promising = materialise(
        discovering.select(*_PATTERN_KEY, "n_mentions").distinct(), "patterns"
    )
    if promising.isEmpty():
        return seeds
    cues = _filter_cue_patterns(docs, promising, bootstrap)
    graph = materialise(graph.join(cues, _PATTERN_KEY, "left_semi"), "cue-instances")
    return _propagate_confidence(graph, seeds, bootstrap)[1]


def _filter_cue_patterns(
    docs: DataFrame, patterns: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """The patterns whose words, in all documents, stand by an identifier often enough."""
    worded = docs.select(context_words("text").alias("words"))
    # Shifted copies of the list give each word its neighbours, without the list being carried on.
    before = F.concat(F.array(F.lit(None)), "words").alias("previous")
    after = F.slice("words", 2, F.size("words")).alias("following")
    words = worded.select(
        F.inline_outer(F.arrays_zip(F.col("words").alias("word"), before, after))
    )
    contexts = F.array(
        *_context_hashes(F.col("word"), F.col("previous"), F.col("following"))
    )
    uses = words.select(F.posexplode(contexts).alias("form", "context"))
    # Single words are all counted, so their cost does not depend on how many patterns there are.
    # Pairs of words are too many for that. The former pass the sieve together, as the pair 0.
    pair = F.when(F.col("form") > 0, F.col("context")).otherwise(0)
    wanted = patterns.select(F.explode(F.array("context", F.lit(0))).alias("pair"))
    passing = BitmapFilter(wanted, ["pair"]).passing(uses.withColumn("pair", pair))
    counted = passing.groupBy("context").count()
    is_cue = F.col("n_mentions") >= bootstrap.min_cue_share * F.coalesce(
        "count", F.lit(0)
    )
    return patterns.join(counted, "context", "left").filter(is_cue)


def _propagate_confidence(
    graph: DataFrame, seeds: DataFrame, bootstrap: BootstrapConfig
) -> tuple[DataFrame, DataFrame]:
    """The accepted patterns and the trusted instances, once an iteration adds no instance."""
    accepted = graph.limit(0)
    trusted = seeds
    known = seeds.count()
    for _ in range(bootstrap.iterations):
        accepted = _score_patterns(graph, trusted, bootstrap)
        unseen = _score_instances(graph, accepted, bootstrap).join(
            seeds, "instance", "left_anti"
        )
        trusted = materialise(seeds.unionByName(unseen), "trusted-instances")
        known, before = trusted.count(), known
        if known == before:
            break
    return accepted, trusted


def _score_patterns(
    graph: DataFrame, trusted: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """A pattern's confidence in a kind: the trust in its instances, with one doubter added."""
    votes = graph.join(trusted, "instance").groupBy(
        *_PATTERN_KEY, "n_instances", "kind"
    )
    scored = votes.agg(
        F.count("*").alias("support"),
        F.round(F.sum("confidence") / (F.col("n_instances") + 1), 6).alias(
            "confidence"
        ),
    )
    sure = F.col("confidence") >= bootstrap.min_confidence
    accepted = scored.filter(sure & (F.col("support") >= bootstrap.min_support))
    return accepted.select(*_PATTERN_KEY, "kind", "confidence")


def _score_instances(
    graph: DataFrame, patterns: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """An instance's confidence: the chance that not all accepted patterns are wrong about it."""
    doubt = F.product(1 - bootstrap.decay * F.col("confidence"))
    votes = graph.join(patterns, _PATTERN_KEY).groupBy("instance", "kind")
    scored = votes.agg(F.round(1 - doubt, 6).alias("confidence"))
    best = scored.groupBy("instance").agg(
        F.max(F.struct("confidence", "kind")).alias("best")
    )
    return best.select("instance", "best.kind", "best.confidence")
