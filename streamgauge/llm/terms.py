"""Term extraction for lexical search and license scanning.

A term is a run of ASCII letters, ASCII digits and non-ASCII characters. Only A-Z are lowercased, so
terms don't depend on the Unicode version and can be extracted directly from UTF-8 bytes.
"""

import re

import numpy as np
import pyarrow as pa

from streamgauge.llm import batches

TERM_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")

_SPACE = ord(" ")
# Byte translation table that lowercases term bytes and maps all other bytes to a space.
_CASE_FOLD_TABLE = bytes(
    byte if TERM_PATTERN.match(chr(byte)) else _SPACE for byte in range(256)
).lower()


def normalize_terms(text: str) -> str:
    """Return the terms of `text` joined by single spaces."""
    return b" ".join(text.encode().translate(_CASE_FOLD_TABLE).split()).decode()


def extract_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the terms of all `texts` in order as binary strings, and the term count per text."""
    data, offsets = batches.flatten_to_bytes(texts)
    folded = np.frombuffer(data.tobytes().translate(_CASE_FOLD_TABLE), np.uint8)
    padded = np.insert(folded, offsets, _SPACE)
    is_term_byte = padded != _SPACE
    boundaries = np.flatnonzero(is_term_byte[1:] != is_term_byte[:-1])
    starts, ends = boundaries[::2], boundaries[1::2]
    counts = np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets))))
    return (
        batches.bytes_to_strings(
            padded[is_term_byte], batches.lengths_to_offsets(ends - starts)
        ),
        counts,
    )
