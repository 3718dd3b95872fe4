import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from cradlewatch.llm import near_duplicates
from cradlewatch.llm.components import connected_components
from cradlewatch.llm.minhash import (
    SimilarityConfig,
    Verifier,
    hash_shingles,
    make_signature_fn,
)
from cradlewatch.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from cradlewatch.llm.queries import near_duplicate_groups, read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    generate_words,
    generate_prose,
    table,
    with_conflicting_columns,
)


def reference_groups(rows):
    """Yield the expected group assignments using brute-force pairwise Jaccard similarity."""
    words = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1)) if w} for w in words
    ]
    groups = [{n} for n in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged = groups[a] | groups[b]
            for n in merged:
                groups[n] = merged
    for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups, strict=True):
        min_doc_id = min(
            (rows[n][0] for n in group if rows[n][0] is not None), default=None
        )
        yield doc_id, len(shingles), min_doc_id, doc_id == min_doc_id


def numbered_words(start, stop):
    return " ".join(f"w{n}" for n in range(start, stop))


def make_adversarial_corpus():
    """Build rows with a similarity chain, borderline pairs, incremental edits and boilerplate."""
    rng = random.Random(1)
    texts = [numbered_words(8 * i, 8 * i + 104) for i in range(25)]
    texts += [numbered_words(1000, 1104), numbered_words(1000, 1079)]
    texts += [numbered_words(2000, 2104), numbered_words(2000, 2078)]
    original = generate_words(rng, 120)
    boilerplate = generate_prose(rng, 100)
    for i in range(150):
        edited = list(original)
        for pos in rng.sample(range(120), i % 6):
            edited[pos] = f"edit{i}"
        texts.append(" ".join(edited))
    texts += [f"{boilerplate} {generate_prose(rng, 12 + i)}" for i in range(60)]
    long_text = generate_prose(rng, 20_000)
    texts += [
        "Few Words",
        "few\twords",
        "few words more",
        long_text,
        f"{long_text} and more",
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS, (None, texts[0])]


def test_groups_match_brute_force_reference(spark):
    rows = make_adversarial_corpus()
    docs = with_conflicting_columns(documents(spark, rows), "node signature first kept")
    assert collect_multiset(
        group_near_duplicates(docs, block_bytes=60_000).collect()
    ) == collect_multiset(reference_groups(rows))


def test_second_pass_alone_finds_all_edges(spark, monkeypatch):
    original_fn = near_duplicates._home_blocks
    monkeypatch.setattr(
        near_duplicates, "_home_blocks", lambda *args: original_fn(*args).limit(0)
    )
    rows = make_adversarial_corpus()
    groups_df = group_near_duplicates(documents(spark, rows), block_bytes=60_000)
    assert collect_multiset(groups_df.collect()) == collect_multiset(
        reference_groups(rows)
    )


def test_sample_corpus_groups_match_brute_force_reference(spark, small_dir):
    rows = (
        read_corpus_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert collect_multiset(
        near_duplicate_groups(spark, small_dir).collect()
    ) == collect_multiset(reference_groups(rows))


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    rows = [
        (3, numbered_words(0, 100)),
        (1, numbered_words(1, 101)),
        (2, "other"),
        *EDGE_CASE_ROWS,
    ]
    docs = with_conflicting_columns(documents(spark, rows), "goes first")
    deduplicated = drop_near_duplicates(docs).collect()
    assert collect_multiset(deduplicated) == collect_multiset(
        {row for row in docs.collect() if row.doc_id != 3}
    )
    assert group_near_duplicates(documents(spark, [])).isEmpty()


def test_pruning_keeps_pairs_at_threshold_and_drops_half_similar_pairs():
    signature_fn = make_signature_fn(SimilarityConfig())
    verifier = Verifier(SimilarityConfig())

    def passes_pruning(start, overlap):
        texts = (numbered_words(start, start + size + 4) for size in (100, overlap))
        full_sig, prefix_sig = (
            signature_fn(hash_shingles(text.encode(), 5)) for text in texts
        )
        return len(verifier.survivors(full_sig, prefix_sig[None]))

    assert all(passes_pruning(200 * trial, 75) for trial in range(2_000))
    assert sum(passes_pruning(200 * trial, 50) for trial in range(500)) <= 5


def test_pruning_bound_matches_beta_posterior():
    config = SimilarityConfig(miss_probability=1e-3)
    grid = np.linspace(0, 1, 100_001)

    def posterior(matches):
        density = grid**matches * (1 - grid) ** (64 - matches)
        return density[grid >= 0.75].sum() / density.sum()

    min_matches = config.matches_needed(64)
    assert posterior(min_matches - 1) < 1e-3 <= posterior(min_matches)
    with pytest.raises(ValueError, match="too few"):
        SimilarityConfig(bands=8).shared_bands()


def test_signature_collisions_are_verified_by_exact_comparison():
    texts = [b"a b c d e f", b"A b c d e f", b"a b c d e g"]
    signatures = np.zeros((3, SimilarityConfig().bands), np.int64)
    merged = Verifier(SimilarityConfig()).merge(
        np.arange(3), np.zeros(3), signatures, texts
    )
    assert merged.tolist() == [0, 0, 2]


def test_connected_components_handles_long_chains(spark):
    shuffled = random.Random(1).sample(range(100, 200), 100)
    edges = [(n, n + 1) for n in range(60)] + list(
        zip(shuffled, shuffled[1:], strict=False)
    )
    edges_df = table(spark, [*edges, (70, 70)], node=pa.int64(), other=pa.int64())
    expected = [(n, 0) for n in range(1, 61)] + [(n, 100) for n in range(101, 200)]
    assert sorted(connected_components(edges_df).collect()) == expected
