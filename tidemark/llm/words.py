"""Word-level hashing of whole texts, a column of texts at a time.

A word is a run of characters other than blank, tab, newline, vertical tab, form feed and
carriage return.  Those six are single bytes in UTF-8 and never part of another character, so
words are found and hashed on the bytes with numpy, without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLANKS = b" \t\n\x0b\x0c\r"
PIECE_BYTES = 1 << 20  # texts handled at once; bounds a task's memory whatever the batch size

_seeded = np.random.default_rng(20_231)
_BYTE = _seeded.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE[list(BLANKS)] = 0
_FOLDED = _BYTE.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_PLACE = np.cumprod(np.full(1 << 16, 0x9E3779B97F4A7C15, np.uint64))
_IS_BLANK = np.isin(np.arange(256), list(BLANKS))


def mixed(values: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(29))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts hold about ``most`` bytes.

    A longer single text forms a batch of its own; no text is cut.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // most
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), len(sizes)]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


@dataclass
class Words:
    """The words of some texts in order; those of text ``i`` are ``first[i]:first[i + 1]``."""

    data: np.ndarray  # the texts' bytes, a newline before, between and after them
    text_at: np.ndarray  # where each text begins in data; one more entry for the end
    first: np.ndarray
    hashes: np.ndarray

    def count_bytes(self, wanted: np.ndarray) -> np.ndarray:
        """Per text, how many of its bytes ``wanted`` (one boolean per byte) marks."""
        upto = np.concatenate([[0], np.cumsum(wanted)])[self.text_at]
        return np.diff(upto)


def words_of(texts: pa.Array, fold_case: bool = False) -> Words:
    """Find and hash the words of every text; a null text has none.

    ``fold_case`` treats A-Z as a-z.
    """
    raw = [b"" if t is None else t for t in texts.cast(pa.binary()).to_pylist()]
    data = np.frombuffer(b"\n" + b"\n".join(raw) + b"\n", np.uint8)
    text_at = np.concatenate([[1], 1 + np.cumsum([len(t) + 1 for t in raw], dtype=np.int64)])
    blank = _IS_BLANK[data]
    starts = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
    first = np.searchsorted(starts, text_at)
    if not len(starts):
        return Words(data, text_at, first, np.empty(0, np.uint64))
    spans = np.diff(np.append(starts, len(data)))
    place = (np.arange(starts[0], len(data)) - np.repeat(starts, spans)) & 0xFFFF
    values = (_FOLDED if fold_case else _BYTE)[data[starts[0] :]] * _PLACE[place]
    return Words(data, text_at, first, mixed(np.add.reduceat(values, starts - starts[0])))


def runs_of(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for every run of ``length`` consecutive words; none if there are fewer words."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(length):
        total = total * np.uint64(0xD6E8FEB86659FD93) + hashes[i : i + n]
    return mixed(total)
