"""Encode text to token ids using a Hugging Face ``tokenizers`` file."""

import json
from collections.abc import Callable
from functools import cache
from typing import NamedTuple

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from cradlewatch.llm.vocabulary import resolve_tokenizer_path

# The pre-tokenization regex that a byte-level tokenizer applies before BPE merges.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# tiktoken's regex engine fails on about a million consecutive whitespace characters.
_MAX_TIKTOKEN_LENGTH = 500_000


class TokenizerFile(NamedTuple):
    """A tokenizer definition that is serialized with tasks, so executors do not need the file.

    For a plain byte-level BPE, ``ranks`` lets tiktoken do the same merges three times as fast.
    """

    definition: str
    added_tokens: tuple[str, ...]
    ranks: dict[bytes, int] | None

    @classmethod
    def load(cls, path: str | None = None) -> "TokenizerFile":
        definition = resolve_tokenizer_path(path, "byte_bpe_50k.json").read_text(
            encoding="utf-8"
        )
        config = json.loads(definition)
        added = tuple(token["content"] for token in config["added_tokens"])
        return cls(
            json.dumps(config, ensure_ascii=False),
            added,
            _build_merge_ranks(config, added),
        )

    def encoder(self) -> Callable[[str], np.ndarray]:
        """Return a function that encodes text to token ids without adding special tokens."""
        fast_encoder = self.ranks and tiktoken.Encoding(
            "ranks",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

        @cache
        def load_fallback() -> Tokenizer:
            tokenizer = Tokenizer.from_str(self.definition)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            return tokenizer

        def encode(text: str) -> np.ndarray:
            if (
                fast_encoder
                and len(text) > _MAX_TIKTOKEN_LENGTH
                and (split := _find_split_point(text))
            ):
                return np.concatenate([encode(text[:split]), encode(text[split:])])
            needs_fallback = len(text) > _MAX_TIKTOKEN_LENGTH or any(
                t in text for t in self.added_tokens
            )
            if fast_encoder and not needs_fallback:
                return fast_encoder.encode_to_numpy(text, disallowed_special=())
            return np.array(
                load_fallback().encode(text, add_special_tokens=False).ids, np.uint32
            )

        return encode


def _find_split_point(text: str) -> int:
    """Return an offset between a word and a space, which no byte-level token spans, or 0."""
    space_idx = text.find(" ", len(text) // 2)
    return len(text[:space_idx].rstrip()) if space_idx > 0 else 0


def _build_merge_ranks(
    config: dict, added_tokens: tuple[str, ...]
) -> dict[bytes, int] | None:
    """Map token bytes to ids for a plain byte-level BPE with ids in merge order, or return None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        config["normalizer"]
        or model.get("type") != "BPE"
        or any(map(model.get, unsupported))
    ):
        return None
    required = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    if not required.items() <= pre_tokenizer.items() or any(
        " " in token for token in added_tokens
    ):
        return None
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merge_ids != sorted(set(merge_ids)):
        return None
    # Printable Latin-1 characters map to their own byte; code points from 256 map to the rest.
    unprintable = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    byte_decoder = dict(enumerate(unprintable, 256))
    return {
        token.translate(byte_decoder).encode("latin-1"): token_id
        for token, token_id in model["vocab"].items()
        if token not in added_tokens
    }
