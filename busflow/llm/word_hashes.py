"""Split and hash the words of an Arrow text column with numpy, a whole batch at a time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTES = np.arange(256)
#: ASCII white space; bytes of longer UTF-8 characters never fall in this range.
SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
#: Everything in ASCII but letters, digits and the underscore.
NOT_WORD = (_BYTES < 128) & ~np.array([chr(b).isalnum() or b == 95 for b in _BYTES])
#: A random number for each byte, the same for A-Z as for a-z.
_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_VALUES[65:91] = _VALUES[97:123]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hashed_words(column: pa.Array, separators: np.ndarray = SPACE, prefix: int = 0,
                 block: int = 1 << 20) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, A-Z folded, and where each text's words begin (one more at the end).

    With ``prefix``, a second column has the hashes of each word's first so many bytes. Null texts count as empty. Texts are taken whole, in blocks of about
    ``block`` bytes; a longer text is a block of its own.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    hashes, counts, first = [], [np.zeros(1, np.int64)], 0
    powers = inverses = np.ones(0, np.uint64)
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block, "right")) - 1)
        b = data[offsets[first]:offsets[last]]
        at = offsets[first:last + 1] - offsets[first]
        if len(b) > len(powers):
            powers, inverses = (np.cumprod(np.full(max(len(b), block), m, np.uint64)) for m in (_MULTIPLIER, _INVERSE))
        gap = separators[b]
        begins, ends = np.ones(len(b) + 1, bool), np.ones(len(b) + 1, bool)
        begins[1:], ends[:-1] = gap, gap
        begins[at] = ends[at] = True
        starts = np.flatnonzero(begins[:-1] & ~gap)
        stops = np.flatnonzero(ends[1:] & ~gap) + 1
        sums = np.zeros(len(b) + 1, np.uint64)
        np.cumsum(_VALUES[b] * powers[:len(b)], out=sums[1:])
        ends_at = np.column_stack([stops, np.minimum(stops, starts + prefix)]).T if prefix else stops
        hashes.append(mix((sums[ends_at] - sums[starts]) * inverses[starts]).T)
        counts.append(np.diff(np.searchsorted(starts, at)))
        first = last
    return (np.concatenate(hashes) if hashes else np.zeros((0, 2) if prefix else 0, np.uint64)), np.cumsum(np.concatenate(counts))
