"""Words and long shared runs of many texts at once, as numpy arrays.

Finding runs of ``window`` equal symbols by shipping every window of a corpus
would shuffle many times the corpus.  Instead every window elects one *anchor*,
the ``gram``-symbol string with the smallest hash inside it.  The choice depends
on content alone, so equal windows elect equal anchors at the same offset.
Consecutive windows that elect the same anchor form one *segment*.  A window
whose anchor string occurs once in the corpus cannot occur twice itself, so
only segments with a repeated anchor need a closer look.

Symbols are bytes or words, each a random-looking 64-bit value.  Documents lie
one after the other in one array; ``ends`` holds where each of them ends, and no
window crosses an end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from ..shipping import ship_by_value

MULTIPLIER = 0x9E3779B97F4A7C15
#: Bytes of text that are worked on at once; a longer document is worked on alone.
SLICE = 1 << 20


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    for _ in range(2):
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def byte_values(lower: bool = False) -> np.ndarray:
    """A 64-bit value for each byte; with ``lower``, A to Z count as a to z."""
    codes = np.arange(256, dtype=np.uint64)
    if lower:
        codes[65:91] += np.uint64(32)
    return mixed(codes + np.uint64(MULTIPLIER))


def slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The bytes of ``texts`` in slices of whole documents: first row, bytes, and ends.

    A null text has no bytes.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE, "right")) - 1)
        yield row, data[offsets[row]:offsets[stop]], offsets[row + 1:stop + 1] - offsets[row]
        row = stop


class RollingHash:
    """Rabin-Karp hashes of any ranges of one symbol array, from prefix sums."""

    def __init__(self, symbols: np.ndarray):
        n = len(symbols) + 1
        up, self.down = (np.full(n, base, np.uint64) for base in (MULTIPLIER, pow(MULTIPLIER, -1, 1 << 64)))
        for steps in (up, self.down):
            steps[0] = 1
            np.multiply.accumulate(steps, out=steps)
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(symbols * up[:-1], out=self.sums[1:])

    def ranges(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.down[start])

    def windows(self, size: int) -> np.ndarray:
        """The hash of every run of ``size`` symbols, by start."""
        n = max(0, len(self.sums) - size)
        return mixed((self.sums[size:] - self.sums[:n]) * self.down[:n])


def words(data: np.ndarray, ends: np.ndarray, lower: bool = False) -> tuple[np.ndarray, ...]:
    """Words of documents: hashes, first and past-the-last byte of each, and how many lie before each end."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none.view(np.uint64), none, none, np.zeros(len(ends), np.int64)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    fresh = np.zeros(len(data) + 1, bool)  # where a document begins or the data end
    fresh[0] = True
    fresh[ends] = True
    inside = ~space
    start = np.flatnonzero(inside & (fresh[:-1] | np.concatenate([[True], space[:-1]])))
    end = np.flatnonzero(inside & (fresh[1:] | np.concatenate([space[1:], [True]]))) + 1
    hashes = RollingHash(byte_values(lower)[data]).ranges(start, end)
    return hashes, start, end, np.searchsorted(start, ends)


def sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """The minimum of every run of ``size`` values, from running minima of blocks."""
    n = len(values)
    padded = np.full(-(-n // size) * size, np.iinfo(values.dtype).max, values.dtype)
    padded[:n] = values
    blocks = padded.reshape(-1, size)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n - size + 1], ahead[size - 1:n])


def cut_segments(symbols: np.ndarray, ends: np.ndarray, window: int, gram: int) -> dict[str, np.ndarray]:
    """The segments of all documents, with one entry per segment in each array.

    ``doc`` is the index in ``ends``.  ``first`` and ``last`` are the first and last window
    start, and ``at`` is where the anchor starts, all counted from the document's
    start.  ``anchor`` and ``content`` are hashes of the anchor and of all symbols
    from ``first`` to ``last + window``, the latter with the anchor's place in it.
    """
    if len(symbols) < window:
        return {k: np.zeros(0, np.int64) for k in ("doc", "first", "last", "at", "anchor", "content")}
    rolling = RollingHash(symbols)
    grams = rolling.windows(gram)
    # The upper half ranks the anchors; the position below it lets the leftmost win a tie.
    rank = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    at = (sliding_minimum(rank, window - gram + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    begins = np.concatenate([[0], ends[:-1]])
    change = np.flatnonzero(at[1:] != at[:-1]) + 1
    # Cut at document starts and after each document's last whole window too.
    cuts = np.unique(np.concatenate([[0], change, begins, np.maximum(ends - window + 1, begins)]))
    cuts = cuts[cuts < len(at)]
    first, last = cuts, np.concatenate([cuts[1:], [len(at)]]) - 1
    doc = np.searchsorted(ends, first, side="right")
    whole = first + window <= ends[doc]
    doc, first, last = doc[whole], first[whole], last[whole]
    at = at[first]
    content = mixed(rolling.ranges(first, last + window) + (at - first).astype(np.uint64))
    begin = begins[doc]
    return {"doc": doc, "first": first - begin, "last": last - begin, "at": at - begin,
            "anchor": grams[at].view(np.int64), "content": content.view(np.int64)}


ship_by_value(__name__)
