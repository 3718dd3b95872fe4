import random
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cradlewatch.llm.byte_pairs import TokenizerFile
from cradlewatch.llm.grouping_genetic import Island
from cradlewatch.llm.packing import (
    GeneticSearchConfig,
    assemble_sequences,
    split_into_pieces,
    pack,
)
from cradlewatch.llm.queries import packed_pieces
from cradlewatch.llm.vocabulary import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    generate_prose,
    table,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def tokenizer():
    return TokenizerFile.load()


@pytest.fixture(scope="module")
def encode(tokenizer):
    return tokenizer.encoder()


@pytest.fixture(scope="module")
def plain_ids():
    reference = Tokenizer.from_file(
        str(resolve_tokenizer_path(None, "byte_bpe_50k.json"))
    )
    return lambda text: reference.encode(text or "", add_special_tokens=False).ids


def count_gapless_sequences(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def make_triplet_lengths(n_bins):
    """Return lengths that exactly fill ``n_bins`` bins of 1,000; best-fit-decreasing needs more."""
    rng = random.Random(3)
    pairs = [(rng.randint(380, 490), rng.randint(250, 255)) for _ in range(n_bins)]
    return [length for a, b in pairs for length in (a, b, 1000 - a - b)]


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.text(max_size=6) | st.sampled_from([*" \n\t\xa0a1!", "'s", "<|endoftext|>"])
    )
)
def test_token_ids_match_tokenizers_library(encode, plain_ids, parts):
    assert encode("".join(parts)).tolist() == plain_ids("".join(parts))


def test_token_ids_match_for_full_vocabulary_and_very_long_texts(
    tokenizer, encode, plain_ids
):
    vocabulary_text = "\n".join(
        token.decode(errors="ignore") for token in tokenizer.ranks
    )
    for text in (
        vocabulary_text,
        "word  \n " * 80_000,
        "a" * 100_000,
        "a" + " " * 1_100_000 + "b",
    ):
        assert encode(text).tolist() == plain_ids(text)


def test_supports_other_tokenizer_types():
    path = str(resolve_tokenizer_path(None, "word_bpe_49k.json"))
    expected = (
        Tokenizer.from_file(path).encode("Two Words", add_special_tokens=False).ids
    )
    assert TokenizerFile.load(path).encoder()("Two Words").tolist() == expected


def test_sequences_contain_every_input_token_exactly_once(spark, tokenizer, plain_ids):
    rng, capacity = random.Random(1), 32
    rows = [(i, generate_prose(rng, i)) for i in range(80)] + EDGE_CASE_ROWS
    rows += [
        (100, " a" * 31),
        (101, " a" * 32),
        (102, " a" * 63),
        (103, generate_prose(rng, 5_000)),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "length ids")
    packed_df = pack(
        split_into_pieces(docs, tokenizer, capacity),
        capacity,
        GeneticSearchConfig(shard_pieces=40),
    )
    pieces = packed_df.collect()
    count_gapless_sequences(pieces, capacity)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }

    def get_token_ids(row):
        return np.frombuffer(
            sequences[row.sequence_id], "<u4", row.length, 4 * row.offset
        ).tolist()

    expected = []
    for i, text in rows:
        ids = [*plain_ids(text), 0]
        ends = sorted(range(len(ids), 0, -capacity))
        expected += [
            (i, n, a, ids[a:b]) for n, (a, b) in enumerate(pairwise([0, *ends]))
        ]
    assert collect_multiset(
        (row.doc_id, row.piece, row.start, get_token_ids(row)) for row in pieces
    ) == collect_multiset(expected)


def test_crossover_inherits_whole_bin_and_assigns_each_item_once():
    island = Island(np.array([5, 3, 2, 4, 4, 1]), 10, [0])
    receiver = island.packing(np.array([0, 1, 2, 0, 1, 2]))
    child = island.offspring(
        receiver, donor=island.packing(np.array([0, 0, 0, 1, 2, 3]))
    )
    assert child.bins.tolist() in ([0, 0, 0, 1, 1, 1], [1, 1, 1, 0, 0, 0])


def test_genetic_search_outperforms_best_fit_decreasing(spark):
    lengths = make_triplet_lengths(60)
    pieces_df = table(spark, [(length,) for length in lengths], length=pa.int64())
    packed_df = pack(
        with_conflicting_columns(pieces_df, "item shard offset"),
        1000,
        GeneticSearchConfig(births_per_epoch=300),
    )
    rows = packed_df.collect()
    greedy = Island(np.array(lengths), 1000, [0]).founder(disorder=0)
    assert count_gapless_sequences(rows, 1000) <= 62 < len(greedy.loads)
    assert collect_multiset((row.length, row.item) for row in rows) == collect_multiset(
        (n, "own item") for n in lengths
    )


def test_pack_handles_empty_input_and_rejects_invalid_lengths(spark, tokenizer):
    assert pack(split_into_pieces(documents(spark, []), tokenizer)).isEmpty()
    with pytest.raises(ValueError, match="3 pieces"):
        pack(table(spark, [(0,), (None,), (11,), (10,)], length=pa.int64()), 10)


def test_sample_corpus_packs_within_one_sequence_of_lower_bound(spark, medium_dir):
    rows = packed_pieces(spark, medium_dir).collect()
    assert (
        count_gapless_sequences(rows, 2048)
        <= -(-sum(row.length for row in rows) // 2048) + 1
    )
