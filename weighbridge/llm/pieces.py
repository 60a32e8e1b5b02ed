"""Pre-split texts at guaranteed token boundaries of a byte-level tokenizer, so identical pieces are encoded once."""

from __future__ import annotations

import os
import string
from collections.abc import Mapping
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa

from weighbridge.llm.words import (
    WHITE_SPACE,
    byte_class,
    split_bytes,
    is_not_space,
    text_bytes,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Maximum number of encoded pieces a task caches before clearing its cache.
MAX_CACHED_PIECES = 500_000

_PUNCTUATION = b".,;:!?"
_IS_PUNCTUATION = byte_class(_PUNCTUATION)
_IS_LETTER = byte_class(string.ascii_letters.encode())
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MAY_PRECEDE_SPACE_END = byte_class(bytes([0x80, 0x81, 0x9A, 0xC2]))


def resolve_tokenizer_path(name: str) -> Path:
    """Return `name` if it is an absolute path; otherwise resolve it relative to `$TOKENIZER_DIR`."""
    return (
        Path(name)
        if Path(name).is_absolute()
        else Path(os.environ[TOKENIZER_DIR_ENV_VAR], name)
    )


def supports_presplitting(config: Mapping[str, Any]) -> bool:
    """Check from a tokenizer's `.json` config whether pre-split pieces produce the same tokens as the full text."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and all(map(_is_split_safe_token, config.get("added_tokens", ())))
    )


def _is_split_safe_token(token: Mapping[str, Any]) -> bool:
    is_context_sensitive = token["lstrip"] or token["rstrip"] or token["single_word"]
    return not is_context_sensitive and set(token["content"].encode()).isdisjoint(
        WHITE_SPACE + _PUNCTUATION
    )


class Pieces:
    """Texts split at the start of each whitespace run, and between a letter and punctuation such as a comma.

    Text `t` consists of the pieces `distinct[code]` for each code in `codes[bounds[t] : bounds[t + 1]]`.
    """

    def __init__(self, texts: pa.Array) -> None:
        data, offsets = text_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        non_space_mask = is_not_space(data)
        space_starts = np.flatnonzero(non_space_mask[:-1] & ~non_space_mask[1:]) + 1
        is_boundary[space_starts] = (
            data[space_starts - 1] < 0x80
        ) | ~_MAY_PRECEDE_SPACE_END[data[space_starts - 2]]
        punctuation_positions = np.flatnonzero(_IS_PUNCTUATION[data[1:]]) + 1
        is_boundary[punctuation_positions] = _IS_LETTER[data[punctuation_positions - 1]]
        is_boundary[offsets] = True

        split_points = np.flatnonzero(is_boundary)
        encoded = split_bytes(data, split_points).dictionary_encode()
        self.codes = encoded.indices.to_numpy()
        self.distinct: list[bytes] = encoded.dictionary.to_numpy(
            zero_copy_only=False
        ).tolist()
        self.bounds = np.searchsorted(split_points, offsets)

    def totals(self, piece_values: np.ndarray) -> np.ndarray:
        """Sum `piece_values`, which has one value per distinct piece, over the pieces of each text."""
        return np.diff(np.append(0, np.cumsum(piece_values[self.codes]))[self.bounds])
