import random
import struct

import pytest
import sentencepiece
from pyspark.sql import functions as F

from cradlewatch.llm.queries import document_token_counts, read_corpus_table
from cradlewatch.llm.token_counts import count_tokens, token_totals
from cradlewatch.llm.vocabulary import Vocabulary, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    generate_prose,
    with_conflicting_columns,
)


def make_unigram_model(scores: dict[str, float]) -> bytes:
    """Serialise a SentencePiece model with the given pieces, byte fallback and no normalisation."""

    def encode_field(number: int, content: bytes) -> bytes:
        return bytes([number << 3 | 2, len(content)]) + content

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    normal_type, unknown_type, byte_type = 1, 2, 6
    byte_fallback = b"\x98\x02\x01"
    keep_spaces = b"\x20\x00"
    return b"".join(
        [
            encode_piece("<unk>", 0, unknown_type),
            *(encode_piece(f"<0x{value:02X}>", 0, byte_type) for value in range(256)),
            *(encode_piece(text, score, normal_type) for text, score in scores.items()),
            encode_field(2, byte_fallback),
            encode_field(3, keep_spaces),
        ]
    )


def test_counts_match_unigram_tokenizer(spark, tmp_path):
    rng = random.Random(1)
    sample = generate_prose(rng, 300).replace(" ", "▁")
    pieces = {
        sample[pos : pos + size] for pos in range(len(sample)) for size in (1, 2, 3, 5)
    }
    pieces = sorted({"▁▁", *(piece for piece in pieces if "▁" not in piece[1:])})
    path = tmp_path / "unigram.model"
    path.write_bytes(
        make_unigram_model({piece: -rng.uniform(5, 9) for piece in pieces})
    )
    vocabulary = Vocabulary.load(str(path))
    log_probs = dict(zip(vocabulary.pieces, vocabulary.log_probabilities, strict=True))
    shifted_scores = {
        piece: log_probs[piece.replace("▁", " ").encode()] for piece in pieces
    }
    model = sentencepiece.SentencePieceProcessor(
        model_proto=make_unigram_model(shifted_scores)
    )

    rows = (
        [(i, generate_prose(rng, i)) for i in range(60)]
        + EDGE_CASE_ROWS
        + [(70, "  ba▁de   fi ")]
    )
    docs = with_conflicting_columns(documents(spark, rows), "keys n_tokens")
    counts = count_tokens(docs, vocabulary).select("doc_id", "n_tokens").collect()
    assert collect_multiset(counts) == collect_multiset(
        (i, len(model.encode(text or ""))) for i, text in rows
    )


def test_counts_long_texts_and_words_without_truncation(spark):
    vocabulary = Vocabulary.of({b" ab": -1.0, b"ab": -1.0})
    docs = documents(
        spark, [(1, "ab" * 20_000), (2, " ".join(["ab"] * 3_000_000)), (3, "ab")]
    )
    counts = count_tokens(docs.coalesce(1), vocabulary).collect()
    assert counts == [(1, 1, 20_000), (2, 3_000_000, 3_000_000), (3, 1, 1)]
    assert count_tokens(documents(spark, []), vocabulary).isEmpty()


def test_totals_by_group(spark):
    docs = documents(spark, [(1, "ab abab"), (2, "ab"), (3, None)])
    docs = docs.withColumn("source", F.when(F.col("doc_id") < 3, "web"))
    totals_df = token_totals(
        docs, Vocabulary.of({b" ab": -1.0, b"ab": -1.0}), ["source"]
    )
    assert collect_multiset(totals_df.collect()) == collect_multiset(
        [("web", 2, 3, 4), (None, 1, 0, 0)]
    )


def test_total_with_bpe_vocabulary_approximates_bpe_tokenizer(spark, small_dir):
    model = sentencepiece.SentencePieceProcessor(
        str(resolve_tokenizer_path(None, "piece_bpe_32k.model"))
    )
    texts = [
        row.text for row in read_corpus_table(spark, small_dir, "documents").collect()
    ]
    total = sum(
        row.n_tokens for row in document_token_counts(spark, small_dir).collect()
    )
    assert total == pytest.approx(sum(map(len, model.encode(texts))), rel=0.05)
