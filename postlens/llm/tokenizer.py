"""Encode text as token ids using a ``tokenizers`` JSON file."""

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import tiktoken
import tokenizers

DEFAULT_FILE = "byte_bpe_50k.json"
# Split pattern of the byte-level pre-tokenizer: contractions, letters, numbers, other symbols, whitespace.
BYTE_LEVEL_PATTERN = (
    r"(?>'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)
_LONG_RUN = 1000


def _byte_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """Decode byte-level tokens to raw bytes. The vocabulary encodes the n-th unprintable byte as code point 256 + n."""
    unprintable = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    codepoint_to_byte = dict(enumerate(unprintable, start=256))
    return {
        token.translate(codepoint_to_byte).encode("latin-1"): rank
        for token, rank in vocabulary.items()
    }


def _has_long_run(text: str) -> bool:
    chunks = (
        text[start : start + _LONG_RUN]
        for start in range(0, len(text) - _LONG_RUN + 1, _LONG_RUN)
    )
    return any(" " not in chunk or chunk.isspace() for chunk in chunks)


def _is_plain_byte_bpe(definition: dict) -> bool:
    """Return whether the tokenizer applies byte-level BPE to unmodified text and assigns ids in merge order."""
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
    ):
        return False
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        definition.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or any(map(model.get, unsupported_options))
    ):
        return False
    for token in definition["added_tokens"]:
        if not token["special"] or any(map(str.isspace, token["content"])):
            return False
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return (
        merge_ids == sorted(merge_ids)
        and set(tokenizers.pre_tokenizers.ByteLevel.alphabet()) <= model["vocab"].keys()
    )


@dataclass(frozen=True)
class Tokenizer:
    """The contents of a tokenizer file, serialized with each task so that executors do not need the file."""

    definition: str
    is_byte_bpe: bool

    @classmethod
    def from_file(cls, path: str | None = None) -> "Tokenizer":
        """Load a tokenizer from ``path``, which defaults to ``$TOKENIZER_DIR/byte_bpe_50k.json``."""
        definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        ).read_text("utf-8")
        return cls(definition, _is_plain_byte_bpe(json.loads(definition)))

    def encoder(self, special_as_text: bool = False) -> Callable[[str], np.ndarray]:
        """Return a function that encodes text to the same ids as ``tokenizers``, without adding special tokens.

        Special token strings map to their token ids unless ``special_as_text`` is set. Plain byte-level vocabularies
        use ``tiktoken``, which produces the same ids about six times as fast. Encoding falls back to ``tokenizers``
        for texts with added tokens or with very long pre-tokens, on which ``tiktoken`` is slow.
        """
        tokenizer_cache: list[tokenizers.Tokenizer] = []

        def encode_fallback(text: str) -> np.ndarray:
            if not tokenizer_cache:
                tokenizer_cache.append(tokenizers.Tokenizer.from_str(self.definition))
                tokenizer_cache[0].no_truncation()
                tokenizer_cache[0].no_padding()
                tokenizer_cache[0].encode_special_tokens = special_as_text
            return np.array(
                tokenizer_cache[0].encode(text, add_special_tokens=False).ids, np.uint32
            )

        if not self.is_byte_bpe:
            return encode_fallback
        definition = json.loads(self.definition)
        added_tokens = [token["content"] for token in definition["added_tokens"]]
        ranks = _byte_ranks(
            {
                token: rank
                for token, rank in definition["model"]["vocab"].items()
                if token not in added_tokens
            }
        )
        fast_encoder = tiktoken.Encoding(
            "byte_bpe",
            pat_str=BYTE_LEVEL_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

        def encode(text: str) -> np.ndarray:
            if any(map(text.__contains__, added_tokens)) or (
                len(text) >= _LONG_RUN and _has_long_run(text)
            ):
                return encode_fallback(text)
            return fast_encoder.encode_to_numpy(text, disallowed_special=())

        return encode
