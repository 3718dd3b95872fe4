"""A unigram vocabulary: subword pieces as bytes, each with a log probability."""

import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import sentencepiece

# Capped because the vocabulary is serialized with every task.
_MAX_PIECES = 300_000
# Penalty for byte-fallback pieces relative to the rarest piece, in nats.
_FALLBACK_PENALTY = 10.0
# Zipf-Mandelbrot shift: a piece's probability is proportional to 1 / (rank + shift).
_RANK_SHIFT = 2.7


def resolve_tokenizer_path(path: str | None, default_name: str) -> Path:
    """Return ``path`` if given, otherwise ``default_name`` under ``TOKENIZER_DIR``."""
    return Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_name)


@dataclass(frozen=True)
class Vocabulary:
    """A unigram vocabulary whose ``pieces`` include all 256 bytes, so any text can be segmented."""

    pieces: tuple[bytes, ...]
    log_probabilities: np.ndarray

    @classmethod
    def of(cls, scores: dict[bytes, float]) -> "Vocabulary":
        """Build a vocabulary, adding missing bytes and normalizing scores to log probabilities."""
        if not 0 < len(scores) <= _MAX_PIECES:
            raise ValueError(f"A vocabulary needs 1 to {_MAX_PIECES:,} pieces")
        fallback = min(scores.values()) - _FALLBACK_PENALTY
        scores = {bytes([byte]): fallback for byte in range(256)} | scores
        values = np.fromiter(scores.values(), float)
        return cls(tuple(scores), values - np.logaddexp.reduce(values))

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a SentencePiece model, replacing its word boundary marker with a space.

        A unigram model's scores are already log probabilities. BPE scores only rank the pieces
        from common to rare, so they are converted to probabilities using Zipf's law.
        """
        model_path = resolve_tokenizer_path(path, "piece_bpe_32k.model")
        model = sentencepiece.SentencePieceProcessor(
            model_proto=model_path.read_bytes()
        )
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = [
            i
            for i in range(model.vocab_size())
            if not any(check(i) for check in special_checks)
        ]
        pieces = [piece.replace("▁", " ").encode() for piece in model.id_to_piece(ids)]
        scores = np.array(model.get_score(ids))
        if np.array_equal(scores, scores.round()):
            scores = -np.log(np.minimum(-scores, len(ids)) + _RANK_SHIFT)
        return cls.of(dict(zip(pieces, scores.tolist(), strict=True)))
