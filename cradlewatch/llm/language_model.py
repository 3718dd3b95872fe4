"""Score documents by subword lattice likelihood.

Text is tokenized into ASCII-lowercased words followed by an end token. Each word, prefixed with a
space, has many possible segmentations into vocabulary pieces. A segmentation's probability is the
product of its piece probabilities, and the forward algorithm sums over all of them in log space.
Since no piece spans two words, a document's marginal probability is the product over its words, and
the lattice of each distinct word in the corpus is evaluated only once.

The vocabulary's scores were trained on other text. To fit this corpus, they are used to weight all
segmentations of the training words, and the normalized expected piece counts become the new
probabilities (one step of expectation maximisation). The set of pieces never changes.
"""

import math
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from cradlewatch.llm.batches import (
    MEGABYTE,
    lengths_to_offsets,
    slice_batches,
    segment_sums,
)
from cradlewatch.llm.columns import (
    WORD_PATTERN,
    ascii_lower,
    extract_matches,
    text_or_empty,
)
from cradlewatch.llm.lattice import Lattice, PieceFinder
from cradlewatch.llm.vocabulary import Vocabulary
from cradlewatch.workspace import materialise

# End-of-text token. Words are never empty, so it cannot collide with one.
_END_TOKEN = ""
# Total pseudo-count, in pieces, given to the vocabulary's original probabilities.
_PRIOR_PIECES = 10_000
# Together with the word limit, this bounds the size in bytes of the common-word broadcast.
_MAX_COMMON_WORD_LENGTH = 256
_SCORE_COLUMNS = ("n_known", "base_score", "score", "vocabulary_score")


def score_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    held_out: Column,
    fitting_steps: int = 1,
    common_words: int = 100_000,
) -> DataFrame:
    """Score every row with a model trained on the rows where ``held_out`` is false or null.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words plus the end token), ``n_known`` (tokens
    seen in training), ``train_tokens`` and three log10 probabilities of the text:

    - ``score``: the marginal under the piece probabilities after ``fitting_steps`` EM steps.
    - ``vocabulary_score``: the marginal under the vocabulary's original probabilities.
    - ``base_score``: a baseline from a word-level unigram model with add-one smoothing.

    Scores for up to ``common_words`` of the most frequent words are broadcast. Only the remaining
    words go through a shuffle join, which keeps hot keys out of it.

    Null or empty text has only the end token. Duplicate rows are all counted. Duplicates and rows
    with a shared or null id are each scored on their own text. Without training rows, no token is
    known and the vocabulary is unchanged. Empty input returns no rows.
    """
    cleaned_docs = docs.select(
        "doc_id",
        held_out.eqNullSafe(True).alias("held_out"),
        text_or_empty("text").alias("text"),
    )
    counts = _token_counts(cleaned_docs)
    n_tokens, n_types, n_ends = counts.agg(
        F.coalesce(F.sum("n_train"), F.lit(0)),
        F.count_if(F.col("n_train") > 0),
        F.coalesce(
            F.max(F.when(F.col("word") == _END_TOKEN, F.col("n_train"))), F.lit(0)
        ),
    ).first()

    finder = PieceFinder.of(vocabulary.pieces)
    prior = vocabulary.log_probabilities
    fitted = prior
    for _ in range(fitting_steps):
        piece_counts = _expected_piece_counts(
            counts, finder, fitted
        ) + _PRIOR_PIECES * np.exp(prior)
        fitted = np.log(piece_counts / piece_counts.sum())
    scored = _score_words(
        counts, finder, prior, fitted, ending=(n_ends + 1) / (n_tokens + 2)
    )
    baseline_columns = {
        "n_known": (F.col("n_train") > 0).cast("bigint"),
        "base_score": F.log10((F.col("n_train") + 1) / (n_tokens + n_types + 1)),
    }
    word_scores = materialise(scored.withColumns(baseline_columns), "word-scores")
    return _sum_scores_by_row(cleaned_docs, word_scores, common_words).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "vocabulary_score",
    )


def _token_counts(docs: DataFrame) -> DataFrame:
    """Count the occurrences of each ``word`` in the training rows and in all rows."""
    words = F.concat(
        extract_matches(ascii_lower(F.col("text")), WORD_PATTERN),
        F.array(F.lit(_END_TOKEN)),
    )
    tokens = docs.select("held_out", F.explode(words).alias("word"))
    counts = tokens.groupBy("word").agg(
        F.count_if(~F.col("held_out")).alias("n_train"), F.count("*").alias("n_all")
    )
    # Sort so that the words in a batch share long prefixes.
    return materialise(counts.sortWithinPartitions("word"), "word-counts")


def _with_spelling(counts: DataFrame) -> DataFrame:
    spelling = F.when(
        F.col("word") != _END_TOKEN, F.concat(F.lit(" "), "word")
    ).otherwise(_END_TOKEN)
    return counts.withColumn("spelling", spelling.cast("binary"))


def _expected_piece_counts(
    counts: DataFrame, finder: PieceFinder, weights: np.ndarray
) -> np.ndarray:
    """Compute expected piece counts over the training words, collecting one row per piece."""

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expected = np.zeros(len(weights))
        for batch in slice_batches(batches, "spelling", MEGABYTE):
            lattice = Lattice(batch["spelling"], finder)
            expected += lattice.expected_uses(weights, batch["n_train"].to_numpy())
        yield pa.record_batch(
            {"piece": np.flatnonzero(expected), "uses": expected[expected != 0]}
        )

    train_words = _with_spelling(counts.filter("n_train > 0")).select(
        "spelling", "n_train"
    )
    partial_counts = train_words.mapInArrow(count_pieces, "piece bigint, uses double")
    totals = partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    return np.bincount(
        totals["piece"].to_numpy(), totals["uses"].to_numpy(), len(weights)
    )


def _score_words(
    counts: DataFrame,
    finder: PieceFinder,
    prior: np.ndarray,
    fitted: np.ndarray,
    ending: float,
) -> DataFrame:
    """Add each token's log10 marginals under the prior and fitted weights.

    The end token has probability ``ending``, so each word includes a factor of ``1 - ending``.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "spelling", MEGABYTE):
            lattice = Lattice(batch["spelling"], finder)
            log_transition = np.where(
                lattice.terminals == 0, math.log(ending), math.log1p(-ending)
            )
            batch = batch.drop_columns("spelling")
            for name, weights in (("vocabulary_score", prior), ("score", fitted)):
                marginals = (
                    lattice.log_marginals(weights) + log_transition
                ) / math.log(10)
                batch = batch.append_column(name, pa.array(marginals))
            yield batch

    schema = "word string, n_train bigint, n_all bigint, vocabulary_score double, score double"
    return _with_spelling(counts).mapInArrow(score_batches, schema)


def _collect_top_words(word_scores: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` of the most frequent words, using a histogram to avoid a sort."""
    short_words = word_scores.filter(F.octet_length("word") <= _MAX_COMMON_WORD_LENGTH)
    bucketed = short_words.withColumn("grade", F.floor(4 * F.log2("n_all")))
    histogram = sorted(bucketed.groupBy("grade").count().collect(), reverse=True)
    totals = accumulate(size for _, size in histogram)
    buckets = [
        bucket
        for (bucket, _), total in zip(histogram, totals, strict=True)
        if total <= limit
    ]
    return (
        bucketed.filter(F.col("grade").isin(buckets))
        .select("word", *_SCORE_COLUMNS)
        .toArrow()
    )


def _sum_scores_by_row(
    docs: DataFrame, word_scores: DataFrame, common_words: int
) -> DataFrame:
    """Count each row's tokens and sum their values from ``word_scores``."""
    broadcast = docs.sparkSession.sparkContext.broadcast(
        _collect_top_words(word_scores, common_words)
    )

    def sum_common_scores(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        lookup = broadcast.value
        for batch in slice_batches(batches, "text"):
            tokens, offsets = _tokenize(batch["text"])
            indices = pc.index_in(tokens, lookup["word"]).fill_null(-1).to_numpy()
            rare_offsets = lengths_to_offsets(segment_sums(indices < 0, offsets))
            columns = {
                **{name: batch[name] for name in ("doc_id", "held_out")},
                "n_tokens": np.diff(offsets),
                **{
                    x: segment_sums(np.append(lookup[x], 0)[indices], offsets)
                    for x in _SCORE_COLUMNS
                },
                "rare_words": pa.ListArray.from_arrays(
                    rare_offsets, tokens.filter(indices < 0)
                ),
            }
            yield pa.record_batch(columns)

    fields = [
        StructField("n_tokens", LongType()),
        *word_scores.select(*_SCORE_COLUMNS).schema,
    ]
    fields.append(StructField("rare_words", ArrayType(StringType())))
    partial = docs.mapInArrow(
        sum_common_scores, StructType([*docs.drop("text").schema, *fields])
    )
    partial = materialise(
        partial.withColumn("row", F.monotonically_increasing_id()), "row-scores"
    )
    rare_scores = partial.select("row", F.explode("rare_words").alias("word")).join(
        word_scores, "word"
    )
    rare_sums = rare_scores.groupBy("row").agg(
        F.struct(*(F.sum(x).alias(x) for x in _SCORE_COLUMNS)).alias("rest")
    )
    totals = {
        x: F.col(x) + F.coalesce(F.col("rest")[x], F.lit(0)) for x in _SCORE_COLUMNS
    }
    return partial.join(rare_sums, "row", "left").withColumns(totals)


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all tokens and the offsets that delimit each text."""
    normalized = pc.ascii_trim_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    # Splitting yields an empty string (the end token) after a trailing space and for empty text.
    terminated = pc.ascii_ltrim_whitespace(
        pc.binary_join_element_wise(normalized, _END_TOKEN, " ")
    )
    tokens = pc.ascii_split_whitespace(terminated)
    return tokens.values, tokens.offsets.to_numpy().astype(np.int64)
