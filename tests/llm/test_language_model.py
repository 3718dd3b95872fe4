import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cradlewatch.llm.language_model import score_documents
from cradlewatch.llm.queries import language_model_scores, read_corpus_table
from cradlewatch.llm.vocabulary import Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.llm.test_lattice import enumerate_segmentations

VOCABULARY = Vocabulary.of(
    {
        piece.encode(): -1 - i / 7
        for i, piece in enumerate([*"abdeo ", " the", "ba", "de", " ba"])
    }
)


def tokenise(text):
    return [*(text or "").encode().lower().split(), b""]


def segmentation_probabilities(word, probabilities):
    segmentations = enumerate_segmentations(b" " + word, VOCABULARY.pieces)
    return {
        segmentation: probabilities[list(segmentation)].prod()
        for segmentation in segmentations
    }


def reference_scores(rows, is_held_out):
    counts = Counter(
        token for i, text in rows if not is_held_out(i) for token in tokenise(text)
    )
    total = counts.total()
    prior = np.exp(VOCABULARY.log_probabilities)
    piece_counts = 10_000 * prior
    eos_probability = (counts[b""] + 1) / (total + 2)
    for word in counts.keys() - {b""}:
        segmentation_weights = segmentation_probabilities(word, prior)
        for segmentation, weight in segmentation_weights.items():
            np.add.at(
                piece_counts,
                list(segmentation),
                counts[word] * weight / sum(segmentation_weights.values()),
            )

    def compute_marginal(token, probabilities):
        return (
            (1 - eos_probability)
            * sum(segmentation_probabilities(token, probabilities).values())
            if token
            else eos_probability
        )

    for i, text in rows:
        tokens = tokenise(text)
        yield (
            (
                i,
                is_held_out(i),
                len(tokens),
                sum(counts[token] > 0 for token in tokens),
                total,
            ),
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
            sum(
                math.log10(compute_marginal(token, piece_counts / piece_counts.sum()))
                for token in tokens
            ),
            sum(math.log10(compute_marginal(token, prior)) for token in tokens),
        )


@pytest.mark.parametrize(
    ("common_words", "held_from"), [(0, 20), (5, 20), (10_000, -100)]
)
def test_scores_match_brute_force_enumeration(spark, common_words, held_from):
    rng = random.Random(1)
    rows = [(i, generate_prose(rng, 2 * i).title()) for i in range(30)] + EDGE_CASE_ROWS
    rows = [row for row in rows if held_from > 0 or row[0] is not None]
    docs = with_conflicting_columns(documents(spark, rows), "held_out word score")
    scores = score_documents(
        docs, VOCABULARY, F.col("doc_id") >= held_from, 1, common_words
    )
    actual_rows = sorted(
        ((row[:5], *row[5:]) for row in scores.collect()), key=lambda x: repr(x[0])
    )
    expected_rows = reference_scores(rows, lambda i: i is not None and i >= held_from)
    for actual, expected in zip(
        actual_rows, sorted(expected_rows, key=lambda x: repr(x[0])), strict=True
    ):
        assert actual[0] == expected[0]
        assert actual[1:] == pytest.approx(expected[1:])


def test_long_text_does_not_underflow_and_empty_input_returns_no_rows(spark):
    docs = documents(spark, [(1, "ba de " * 500_000 + "ba" * 5_000)])
    [row] = score_documents(docs, VOCABULARY, F.lit(False)).collect()
    assert row.n_tokens == 1_000_002
    assert -math.inf < row.vocabulary_score < row.score < -100_000
    assert score_documents(documents(spark, []), VOCABULARY, F.lit(False)).isEmpty()


def test_fitting_improves_held_out_scores_and_low_quality_text_scores_lower(
    spark, medium_dir
):
    scores = language_model_scores(spark, medium_dir).filter("held_out")
    labelled_df = scores.join(read_corpus_table(spark, medium_dir, "labels"), "doc_id")
    per_token_scores = (
        F.sum(name) / F.sum("n_tokens") for name in ("score", "vocabulary_score")
    )
    low_quality, high_quality = (
        labelled_df.groupBy("quality")
        .agg(*per_token_scores)
        .orderBy("quality")
        .collect()
    )
    assert high_quality[1] > high_quality[2] + 1
    assert high_quality[1] > low_quality[1] + 1
