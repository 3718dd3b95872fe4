import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cradlewatch.llm.lattice import Lattice, PieceFinder
from cradlewatch.llm.vocabulary import Vocabulary

WORDS = st.lists(st.text("abé", max_size=6).map(str.encode), unique=True, max_size=8)
SCORES = st.dictionaries(
    st.text("abé", min_size=1, max_size=3).map(str.encode),
    st.integers(-6, -1),
    min_size=1,
)


def enumerate_segmentations(word, pieces):
    if not word:
        yield ()
    for size in range(1, len(word) + 1):
        if word[:size] in pieces:
            for rest in enumerate_segmentations(word[size:], pieces):
                yield (pieces.index(word[:size]), *rest)


@settings(deadline=None)
@given(WORDS, SCORES)
def test_lattice_matches_brute_force_enumeration(words, scores):
    vocabulary = Vocabulary.of(scores)
    log_probs = vocabulary.log_probabilities
    lattice = Lattice(pa.array(words, pa.binary()), PieceFinder.of(vocabulary.pieces))
    lengths = []
    log_marginals = []
    piece_counts = np.zeros(len(log_probs))
    for count, word in enumerate(words):
        path_scores = {
            path: log_probs[list(path)].sum()
            for path in enumerate_segmentations(word, vocabulary.pieces)
        }
        lengths.append(
            min(
                len(path)
                for path in path_scores
                if path_scores[path] > max(path_scores.values()) - 1e-9
            )
        )
        log_marginals.append(np.logaddexp.reduce(list(path_scores.values())))
        for path, path_score in path_scores.items():
            np.add.at(
                piece_counts,
                list(path),
                count * math.exp(path_score - log_marginals[-1]),
            )
    assert lattice.best_lengths(log_probs).tolist() == lengths
    assert lattice.log_marginals(log_probs).tolist() == pytest.approx(log_marginals)
    assert lattice.expected_uses(log_probs, np.arange(len(words))) == pytest.approx(
        piece_counts
    )


def test_common_prefixes_share_nodes():
    finder = PieceFinder.of(Vocabulary.of({b"ca": -1.0}).pieces)
    lattice = Lattice(pa.array([b"cart", b"dog", b"car", b"cat"]), finder)
    assert lattice.n_nodes == len(
        ["", "c", "ca", "car", "cart", "cat", "d", "do", "dog"]
    )


def test_loaded_vocabulary_is_normalised_and_preserves_ranking():
    vocabulary = Vocabulary.load()
    log_prob_by_piece = dict(
        zip(vocabulary.pieces, vocabulary.log_probabilities, strict=True)
    )
    assert np.exp(vocabulary.log_probabilities).sum() == pytest.approx(1)
    assert (
        log_prob_by_piece[b" the"]
        > log_prob_by_piece[b" theory"]
        > log_prob_by_piece[b"\xff"]
    )
