"""Token counting with a unigram vocabulary, using dynamic programming over a trie.

A pre-token is a run of spaces plus the text up to the next space; each text is prefixed with one
space. Each task inserts the distinct pre-tokens of a batch of documents into a trie, computes the
best score of every prefix once, and reads the token counts from the terminal nodes. No text is
shuffled, and task memory scales with the batch size rather than the corpus size.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cradlewatch.llm.batches import MEGABYTE, Fragments, slice_batches
from cradlewatch.llm.columns import text_or_empty
from cradlewatch.llm.lattice import Lattice, PieceFinder
from cradlewatch.llm.vocabulary import Vocabulary

_COUNT_COLUMNS = ("n_pretokens", "n_tokens")


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``n_pretokens`` and ``n_tokens`` for each row's most likely segmentation.

    Ties go to the segmentation with the fewest tokens. Out-of-vocabulary characters count as one
    token per byte. Null or empty text has no tokens. Each row is counted in full and independently,
    so duplicate rows and null ids are preserved, and empty input returns no rows.
    """
    return _compute_token_counts(docs, vocabulary, ["doc_id"]).select(
        "keys.*", *_COUNT_COLUMNS
    )


def token_totals(
    docs: DataFrame, vocabulary: Vocabulary, by: Sequence[str]
) -> DataFrame:
    """Count documents and tokens per group, such as source or language. Null keys form a group."""
    sums = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    totals = (
        _compute_token_counts(docs, vocabulary, by)
        .groupBy("keys")
        .agg(F.count("*").alias("n_docs"), *sums)
    )
    return totals.select("keys.*", "n_docs", *_COUNT_COLUMNS)


def _compute_token_counts(
    docs: DataFrame, vocabulary: Vocabulary, keys: Sequence[str]
) -> DataFrame:
    finder = PieceFinder.of(vocabulary.pieces)
    weights = vocabulary.log_probabilities

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", 8 * MEGABYTE):
            pretokens = Fragments.cut(batch["text"], _find_space_boundaries)
            lengths = Lattice(pretokens.distinct, finder).best_lengths(weights)
            columns = [
                batch["keys"],
                np.diff(pretokens.bounds),
                pretokens.totals(lengths),
            ]
            yield pa.record_batch(columns, names=["keys", *_COUNT_COLUMNS])

    text = F.replace(text_or_empty("text"), F.lit("▁"), F.lit(" "))
    prefixed_text = F.when(F.col("text") != "", F.concat(F.lit(" "), text)).otherwise(
        ""
    )
    texts = docs.select(
        F.struct(*keys).alias("keys"), prefixed_text.cast("binary").alias("text")
    )
    count_fields = (StructField(name, LongType()) for name in _COUNT_COLUMNS)
    return texts.mapInArrow(
        count_batch_tokens, StructType([texts.schema["keys"], *count_fields])
    )


def _find_space_boundaries(data: np.ndarray) -> np.ndarray:
    is_boundary = data == ord(" ")
    is_boundary[1:] &= ~is_boundary[:-1]
    return is_boundary
