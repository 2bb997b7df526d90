"""Encode texts as arrays with one symbol per character for vectorized processing."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

from lakerefine.llm.arrays import lengths_to_offsets


def to_padded_strings(texts: pa.Array) -> list[str]:
    """Wrap each text in newlines. Nulls are treated as empty, and invalid UTF-8 becomes U+FFFD."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return [f"\n{(text or b'').decode(errors='replace')}\n" for text in encoded]


def encode_symbols(
    texts: Sequence[str], to_symbol: Callable[[str], int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the symbols and text offsets, calling ``to_symbol`` once per distinct character."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype(
        np.intp
    )
    lookup = np.bincount(code_points).astype(np.uint32)
    distinct_code_points = np.flatnonzero(lookup)
    lookup[distinct_code_points] = [
        to_symbol(chr(cp)) for cp in distinct_code_points.tolist()
    ]
    return lookup[code_points], lengths_to_offsets([len(text) for text in texts])


def is_word_character(character: str) -> bool:
    """Return true for Unicode letters and the combining marks that many scripts attach to them."""
    return unicodedata.category(character)[0] in "LM"


def fold_case(character: str) -> str:
    folded = character.casefold()
    return folded if len(folded) == 1 else character.lower()[0]
