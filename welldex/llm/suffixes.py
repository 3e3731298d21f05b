"""Remove long strings that occur more than once, found with enhanced suffix arrays.

Texts that share a long string share an anchor in it (see ``segments``).  For each
anchor, the strings that follow it in its segments are sorted: a suffix array of
the places where it occurs, enhanced by the lengths of common prefixes.  One scan with
a stack lists the intervals of this array, the nodes of the tree of common
prefixes.  In each of them the strings before the anchor are scanned the same
way, which splits its members wherever their left extensions differ.  Each group
that remains is a maximal repeat with all its occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..shipping import ship_by_value
from .groups import in_block_pairs, whole_blocks
from .repeats import covered, keyed, read_again, repeated_contents, segment_table, spans, with_spans
from .segments import byte_values, cut_segments, slices


def common_prefixes(strings: list[bytes]) -> list[int]:
    """The length of the common prefix of each string and the next."""
    size = max(map(len, strings), default=0)
    numbers = [int.from_bytes(s.ljust(size, b"\0"), "big") for s in strings]
    return [min(size - ((a ^ b).bit_length() + 7) // 8, len(s), len(t))
            for a, b, s, t in zip(numbers, numbers[1:], strings, strings[1:])]


def prefix_intervals(common: list[int], least: int) -> Iterator[tuple[int, int, int]]:
    """The intervals (depth, first, last) of sorted strings that share a prefix of ``depth``, ``least`` or more.

    ``common`` holds the common prefix of each string and the next.  An interval is as
    long as it can be, and within it two strings differ after the prefix.
    """
    stack: list[tuple[int, int]] = []
    for at, depth in enumerate([*common, -1]):
        first = at
        while stack and stack[-1][0] > depth:
            deeper, first = stack.pop()
            if deeper >= least:
                yield deeper, first, at
        if depth >= 0 and (not stack or stack[-1][0] < depth):
            stack.append((depth, first))


def maximal_repeats(texts: list[bytes], at: list[int], least: int) -> Iterator[tuple[int, int, list[int]]]:
    """Strings of ``least`` bytes or more around the anchor that several ``texts`` hold, and which texts do.

    ``at`` is where each text has the anchor.  Yields the bytes before the anchor, those from
    it on, and all texts with this string there.  Neither side can be made longer.
    """
    before = [t[:a][::-1] for t, a in zip(texts, at)]
    after = [t[a:] for t, a in zip(texts, at)]
    suffixes = sorted(range(len(texts)), key=after.__getitem__)
    longest = max(map(len, before))
    lengths = common_prefixes([after[i] for i in suffixes])
    by_left = sorted(range(len(texts)), key=before.__getitem__)
    left_place = np.empty(len(texts), np.int64)
    left_place[by_left] = np.arange(len(texts))
    left_common = np.array([*common_prefixes([before[i] for i in by_left]), 0])
    right_place = np.empty(len(texts), np.int64)
    right_place[suffixes] = np.arange(len(texts))
    depths = np.array(lengths)
    for right, first, last in prefix_intervals(lengths, least - longest):
        places = np.sort(left_place[suffixes[first:last + 1]])
        shared = np.minimum.reduceat(left_common, places)[:-1]
        if shared.max() + right < least:
            continue
        for left, low, high in prefix_intervals(shared.tolist(), least - right):
            group = [by_left[p] for p in places[low:high + 1]]
            span = right_place[group]
            if depths[span.min():span.max()].min() == right:  # else a deeper interval has the group
                yield left, right, group


def repeated_starts(texts: list[bytes], at: list[int], least: int) -> list[int]:
    """For each text, the starts of its repeated strings of ``least`` bytes, as bits of a number."""
    starts = [0] * len(texts)
    for left, right, group in maximal_repeats(texts, at, least):
        bits = (1 << (left + right - least + 1)) - 1
        for i in group:
            starts[i] |= bits << (at[i] - left)
    return starts


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text: str = "text", length: int = 400,
                            limit: int = 20_000) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts anywhere else.

    The other place may lie in the same document and overlap the first.  Strings are
    judged on the input, so no copy of a repeated string stays.  Returns one row per input row:
    ``id_col``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed stretches) and ``kept`` (binary, the
    other bytes, which may split a character).  A null text has no bytes.  Equal rows count as
    two places.  ``limit`` bounds the segments of one anchor that a task compares.
    """
    gram = min(32, length)
    cut = lambda data, ends: cut_segments(byte_values()[data], ends, length, gram)

    def strings(data, ends, found, mine, low) -> Iterator[pa.RecordBatch]:
        raw = data.tobytes()
        first, last = found["first"][mine], found["last"][mine]
        yield pa.RecordBatch.from_arrays(
            [pa.array(found["anchor"][mine]), pa.array(found["content"][mine]),
             pa.array((found["at"][mine] - first).astype(np.int32)),
             pa.array([raw[a:b + length] for a, b in zip(first.tolist(), last.tolist())], pa.binary())],
            ["anchor", "content", "at", "string"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_blocks(batches):
            blocks = table["block"].to_numpy()
            texts, at = table["string"].to_pylist(), table["at"].to_pylist()
            cuts = [0, *(np.flatnonzero(blocks[1:] != blocks[:-1]) + 1).tolist(), len(blocks)]
            rows, begins, ends = [], [], []
            for low, high in zip(cuts, cuts[1:]):
                for row, bits in enumerate(repeated_starts(texts[low:high], at[low:high], length), low):
                    start = 0
                    while bits:
                        skip = (bits & -bits).bit_length() - 1
                        bits >>= skip
                        run = (~bits & (bits + 1)).bit_length() - 1
                        rows.append(row)
                        begins.append(start + skip)
                        ends.append(start + skip + run - 1)
                        start, bits = start + skip + run, bits >> run
            own = table.select(["content"]).take(pa.array(rows, pa.int64())).combine_chunks()
            yield from own.append_column("begin", pa.array(begins, pa.int32())).append_column("end", pa.array(ends, pa.int32())).to_batches()

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, gone, runs, kept = [], [], [], []
            for row, data, ends in slices(batch["text"]):
                begin = 0
                for k, end in enumerate(ends.tolist()):
                    out = covered(batch["spans"][row + k], length, end - begin)
                    size.append(end - begin)
                    gone.append(int(out.sum()))
                    runs.append(int(out[:1].sum() + (out[1:] & ~out[:-1]).sum()))
                    kept.append(data[begin:end][~out].tobytes())
                    begin = end
            yield pa.RecordBatch.from_arrays(
                [batch["id"], *(pa.array(x, pa.int64()) for x in (size, gone, runs)), pa.array(kept, pa.binary())],
                [id_col, "n_bytes", "n_removed", "n_spans", "kept"])

    body = keyed(docs, id_col, text)
    segments = segment_table(body, cut)
    contents = repeated_contents(segments)
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = read_again(body, contents.where("open and alone"), cut, strings, "anchor long, content long, at int, string binary")
    parts = (in_block_pairs(parts, "anchor", "content", limit).repartition(n, "block").sortWithinPartitions("block", "content")
             .mapInArrow(compare, "content long, begin int, end int"))
    whole = contents.where("n > 1").select("content", F.lit(0).alias("begin"), (F.col("width") - 1).alias("end"))
    found = spans(segments, whole.union(parts))
    return with_spans(body, found).mapInArrow(
        remove, f"{id_col} long, n_bytes long, n_removed long, n_spans long, kept binary")


ship_by_value(__name__)
