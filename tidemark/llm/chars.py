"""Texts as arrays of lower-cased code points, so that character n-grams are array arithmetic."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_TABLED = 0x20000  # code points above are rare ideographs: letters without case
_points = [chr(c) for c in range(_TABLED)]
_LOWER = np.array([ord(x) if len(x := c.lower()) == 1 else ord(c) for c in _points], np.uint32)
IS_LETTER = np.array([c.isalpha() for c in _points] + [True])
IS_SPACE = np.array([c.isspace() for c in _points] + [False])
del _points


@dataclass
class Characters:
    """Code points of some texts, two zeros before, between and after them."""

    codes: np.ndarray
    text_at: np.ndarray  # where each text begins
    lengths: np.ndarray

    def small(self) -> np.ndarray:
        """Code points for looking up ``IS_LETTER`` and ``IS_SPACE``."""
        return np.minimum(self.codes, _TABLED)


def characters_of(texts: pa.Array) -> Characters:
    """Lower-cased code points of every text; a null text is empty.  Length is kept."""
    rows = [t or "" for t in texts.to_pylist()]
    lengths = np.array([len(t) for t in rows], np.int64)
    text_at = 2 + np.concatenate([[0], np.cumsum(lengths + 2)])[:-1]
    joined = "\0\0" + "\0\0".join(rows) + "\0\0"
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    tabled = codes < _TABLED
    return Characters(np.where(tabled, _LOWER[np.where(tabled, codes, 0)], codes), text_at.astype(np.int64), lengths)
