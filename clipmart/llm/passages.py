"""Passages that repeat anywhere in a corpus, found by suffix order and the Burrows-Wheeler transform.

Texts are cut so that strings that may be equal meet in one task: each string of LENGTH bytes belongs to the anchor it
holds, and only around anchors that occur again with different surroundings is there anything to search. There the
lengths that neighbouring suffixes share are found by increasing value, up to LENGTH.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipmart.llm.arrowtext import SLICE_BYTES, mix, powers, prefix_hashes, range_hashes, slices, text_bytes
from clipmart.llm.cell_tables import cells_of, marked
from clipmart.llm.storage import saved

LENGTH = 200
ANCHOR = 64
MOST_TOGETHER = 1024  # different surroundings of an anchor that are searched in one task; of more, windows are counted by hash
PLACE_BITS = 28
STEP = 17  # windows of a frame are judged together if their distances to the anchor differ by less


def frames(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into frames: runs of windows (strings of LENGTH bytes) that have the same anchor.

    A window's anchor is the string of ANCHOR bytes in it with the lowest hash, the first of equal ones. So equal windows
    have equal anchors at equal distances. Returns each frame's first window, the number of its windows, the place of its
    anchor, and the running hashes of the bytes.
    """
    sums = prefix_hashes(data)
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none, none, none, sums
    order = (sums[ANCHOR:] - sums[:-ANCHOR]) * powers(len(sums))[1][: len(data) - ANCHOR + 1]
    order = order >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | np.arange(len(order), dtype=np.uint64)
    # lowest of each `size` in a row, from running minima to both sides within blocks of that size
    size = LENGTH - ANCHOR + 1
    blocks = np.pad(order, (0, -len(order) % size), constant_values=np.uint64(2**64 - 1)).reshape(-1, size)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    windows = len(data) - LENGTH + 1
    anchors = (np.minimum(back[:windows], ahead[size - 1 : size - 1 + windows]) & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    inside = np.ones(windows, bool)
    # a window that begins within LENGTH - 1 bytes of a text's end is no string of that text
    edges = np.zeros(windows + 1, np.int64)
    np.add.at(edges, np.clip(np.maximum(offsets[1:] - LENGTH + 1, offsets[:-1]), 0, windows), 1)
    np.add.at(edges, np.clip(offsets[1:], 0, windows), -1)
    inside = np.cumsum(edges[:-1]) == 0
    new = inside.copy()
    new[1:] &= (anchors[1:] != anchors[:-1]) | ~inside[:-1]
    first = np.flatnonzero(new)
    ends = inside.copy()
    ends[:-1] &= (anchors[1:] != anchors[:-1]) | ~inside[1:]
    return first, np.flatnonzero(ends) + 1 - first, anchors[first], sums


def sort_suffixes(text: np.ndarray, breaks: np.ndarray) -> np.ndarray:
    """Suffixes by their first LENGTH bytes at least; each break sorts before all bytes and differs from the others.

    Ranks by the first bytes are refined by the rank of what follows, twice as far each time, where suffixes still tie.
    """
    n, step = len(text), 7  # as many bytes as one number holds
    wide = np.concatenate([np.where(breaks, 0, text.astype(np.int64) + 1), np.zeros(step, np.int64)])
    code, stop = np.zeros(n, np.int64), np.zeros(n, np.int64)
    for k in range(step):
        code *= 257
        code += wide[k : n + k]
    ends = np.flatnonzero(breaks)
    for k in reversed(range(step)):  # nothing after a break counts
        at = ends[ends >= k] - k
        code[at] -= code[at] % 257 ** (step - k)
        stop[at] = np.arange(len(ends) - len(at), len(ends)) + 1
    order = np.argsort(code)
    heads = np.ones(n, bool)
    heads[1:] = np.diff(code[order]) != 0
    near = np.flatnonzero(stop[order])  # suffixes with a break among their first bytes tie with such ones only
    some = order[near]
    order[near] = some[np.lexsort((stop[some], code[some]))]
    heads[near] = True
    ranks = np.zeros(n + 1, np.int64)
    at = np.arange(n)
    while True:
        ranks[order[at]] = np.maximum.accumulate(np.where(heads, at, 0))
        tied = ~heads
        tied[:-1] |= ~heads[1:]
        at = at[tied]
        if step >= LENGTH or not len(at):
            return order
        some = order[at]
        pair = ranks[some] * (n + 1) + ranks[np.minimum(some + step, n)]
        sub = np.argsort(pair)
        order[at] = some[sub]
        heads = np.ones(len(at), bool)
        heads[1:] = np.diff(pair[sub]) != 0
        step *= 2


def repeated_starts(text: np.ndarray, breaks: np.ndarray) -> np.ndarray:
    """Which strings of LENGTH bytes, by their start, occur again; none holds a break.

    Intervals of suffixes that begin with the same string are extended backwards through the Burrows-Wheeler transform,
    breadth first. The round in which an interval's end is first met is the length that the suffixes on its two sides
    have in common, so the ends that no round before LENGTH meets lie between suffixes that share LENGTH bytes.
    """
    n, order = len(text), sort_suffixes(text, breaks)
    before = order - 1
    stopped = breaks[before] | (order == 0)
    letters = np.where(stopped, 0, text[before].astype(np.int16) + 1)
    back = np.empty(n, np.int32)
    sorted_ = np.argsort(letters, kind="stable")
    back[sorted_] = np.arange(n, dtype=np.int32)
    front = letters[sorted_]
    met = np.zeros(n + 1, bool)
    ends = np.arange(int(breaks.sum()) + 1)  # suffixes that begin with a break come first
    met[ends] = met[n] = True
    low, high = np.array([0]), np.array([n])
    owners = np.full(n, -1, np.int32)
    for length in range(LENGTH):
        wide = high - low
        last = np.cumsum(wide)
        at = np.repeat(low - last + wide, wide) + np.arange(last[-1])
        owner = np.repeat(np.arange(len(low), dtype=np.int32), wide)
        keep = ~stopped[at]
        to, owner = back[at[keep]], owner[keep]
        if len(to) * 8 > n:
            owners[to] = owner
            to = np.flatnonzero(owners >= 0)
            owner = owners[to]
            owners[to] = -1
        else:
            pair = np.sort(to.astype(np.int64) << 32 | owner)
            to, owner = pair >> 32, pair & 0xFFFFFFFF
        new = np.ones(len(to), bool)
        new[1:] = (np.diff(to) != 1) | (np.diff(owner) != 0) | (np.diff(front[to]) != 0)
        starts = np.flatnonzero(new)
        low, high = to[starts], to[np.append(starts[1:], len(to)) - 1] + 1 if len(to) else to
        fresh = ~met[high]
        met[high] = True
        low, high = low[fresh], high[fresh]
        if not length:
            low, high = np.concatenate([ends[:-1], low]), np.concatenate([ends[1:], high])
        if not len(low):
            break
    alike = np.flatnonzero(~met)
    found = np.zeros(n, bool)
    found[order[alike]] = found[order[alike - 1]] = True
    return found


def common_parts(held: pa.Array, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """What neighbouring windows of a frame have in common; windows can only be equal if these strings are.

    `held` has the bytes of each frame and `places` where its anchor is. Returns hashes of the strings, each one's frame,
    and the range of the windows it stands for.
    """
    data, offsets = text_bytes(held)
    sums, windows, found = prefix_hashes(data), np.diff(offsets) - LENGTH + 1, []
    for near in range(0, LENGTH - ANCHOR + 1, STEP):
        far = min(near + STEP - 1, LENGTH - ANCHOR)
        low, high = np.maximum(places - far, 0), np.minimum(places - near + 1, windows)
        row = np.flatnonzero(low < high)
        at = offsets[row] + places[row]
        found.append((mix(range_hashes(sums, at - near, at - far + LENGTH) + np.uint64(near)), row, low[row], high[row]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _runs(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate([[False], found, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


FRAME = "doc bigint, start bigint, windows int, anchor bigint, content bigint, mark int, place int, bytes binary"


def _frames(docs: DataFrame, marks: np.ndarray | None) -> DataFrame:
    """Anchor and content of every frame; with marks, all of FRAME for frames whose anchor is marked."""
    table = docs.sparkSession.sparkContext.broadcast(marks)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            first, windows, anchors, sums = frames(data, offsets)
            anchor = mix(range_hashes(sums, anchors, anchors + ANCHOR))
            content = mix(range_hashes(sums, first, first + windows + LENGTH - 1) + anchor * np.uint64(2) + (anchors - first).astype(np.uint64)).view(np.int64)
            if table.value is None:
                yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), pa.array(content)], names=["anchor", "content"])
                continue
            mark = table.value[cells_of(anchor, len(table.value))]
            at = np.flatnonzero(mark)
            first, windows, mark, places = first[at], windows[at], mark[at], (anchors - first)[at]
            row = np.searchsorted(offsets, first, "right") - 1
            held = [data[a : a + w + LENGTH - 1].tobytes() if m > 1 else None for a, w, m in zip(first.tolist(), windows.tolist(), mark.tolist())]
            columns = [batch.column("doc").take(pa.array(row)), pa.array(first - offsets[row]), pa.array(windows.astype(np.int32)), pa.array(anchor[at].view(np.int64)), pa.array(content[at]), pa.array(mark.astype(np.int32)), pa.array(places.astype(np.int32)), pa.array(held, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc", "start", "windows", "anchor", "content", "mark", "place", "bytes"])

    return docs.mapInArrow(run, "anchor bigint, content bigint" if marks is None else FRAME)


def _repeated_in_part(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows of frames that come sorted by anchor; frames of one anchor are searched together."""

    def search(contents: list[int], places: list[int], held: list[bytes]) -> pa.RecordBatch:
        parts, row, low, high = common_parts(pa.array(held, pa.binary()), np.array(places))
        order = np.argsort(parts)
        equal = np.flatnonzero(np.diff(parts[order].view(np.int64)) == 0)
        again = np.unique(order[np.concatenate([equal, equal + 1])])
        first, last = np.full(len(held), LENGTH), np.zeros(len(held), np.int64)
        np.minimum.at(first, row[again], low[again])
        np.maximum.at(last, row[again], high[again])
        some = np.flatnonzero(first < last)
        held = [held[i][a : b + LENGTH - 1] for i, a, b in zip(some.tolist(), first[some].tolist(), last[some].tolist())]
        text = np.frombuffer(b"\0".join([*held, b""]), np.uint8)
        sizes = np.array([len(x) + 1 for x in held], np.int64)
        ends = np.cumsum(sizes)
        breaks = np.zeros(len(text), bool)
        breaks[ends - 1] = True
        low, high = _runs(repeated_starts(text, breaks) if len(text) else breaks)
        owner = np.searchsorted(ends, low, "right")
        start = (ends - sizes - first[some])[owner]
        return pa.RecordBatch.from_arrays([pa.array(np.array(contents, np.int64)[some[owner]]), pa.array((low - start).astype(np.int32)), pa.array((high - start).astype(np.int32))], names=["content", "low", "high"])

    contents, places, held, size, last = [], [], [], 0, None
    for batch in batches:
        for anchor, content, place, value in zip(*(batch.column(c).to_pylist() for c in ("anchor", "content", "place", "bytes"))):
            if size > SLICE_BYTES and anchor != last:
                yield search(contents, places, held)
                contents, places, held, size = [], [], [], 0
            contents.append(content)
            places.append(place)
            held.append(value)
            size, last = size + len(value), anchor
    if held:
        yield search(contents, places, held)


def _part_hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "bytes"):
        parts, row, low, high = common_parts(batch.column("bytes"), batch.column("place").to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(parts.view(np.int64)), batch.column("content").take(pa.array(row)), pa.array(low.astype(np.int32)), pa.array(high.astype(np.int32))], names=["part", "content", "low", "high"])


def _window_hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "bytes"):
        data, offsets = text_bytes(batch.column("bytes"))
        sums = prefix_hashes(data)
        counts = np.diff(offsets) - LENGTH + 1
        row = np.repeat(np.arange(len(counts)), counts)
        within = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        starts, low = offsets[row] + within, batch.column("low").to_numpy()[row] + within
        yield pa.RecordBatch.from_arrays([pa.array(mix(range_hashes(sums, starts, starts + LENGTH)).view(np.int64)), batch.column("content").take(pa.array(row)), pa.array(low.astype(np.int32))], names=["window", "content", "low"])


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """`doc_id`, `n_bytes`, `n_removed`, `n_spans` and the `kept` bytes of every row.

    A byte goes if any string of LENGTH bytes that covers it, within its document, also starts anywhere else in the
    corpus. Strings are compared as they were, not as they are left. A null text is empty. A row that repeats another
    with id and text is a copy like any other. What is kept may end or start within a character, so it is binary.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.withColumn("doc", F.xxhash64("doc_id", "text"))
    anchors = _frames(rows.select("doc", "text"), None).groupBy("anchor", "content").agg(F.count("*").alias("copies"))
    anchors = anchors.groupBy("anchor").agg(F.count("*").alias("contents"), F.sum("copies").alias("copies")).where("copies > 1")
    # 1: equal frames only, 2: different ones too, 3: too many different ones for one task
    marks = marked(anchors.select("anchor", F.expr(f"if(contents > {MOST_TOGETHER}, 3, if(contents > 1, 2, 1))").alias("mark")))

    found = saved(_frames(rows.select("doc", "text"), marks), "passages")
    whole = found.groupBy("content").agg(F.count("*").alias("copies"), F.first("windows").alias("high")).where("copies > 1").select("content", F.lit(0).alias("low"), "high")
    different = found.where("mark = 2").select("anchor", "content", "place", "bytes").dropDuplicates(["anchor", "content"])
    parts = different.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_repeated_in_part, "content bigint, low int, high int")
    many = found.where("mark = 3").select("content", "place", "bytes").dropDuplicates(["content"])
    common = many.mapInArrow(_part_hashes, "part bigint, content bigint, low int, high int")
    met = common.groupBy("part").agg(F.min("content").alias("a"), F.max("content").alias("b")).where("a <> b").select("part")
    near = common.join(met, "part", "left_semi").groupBy("content").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    near = many.join(near, "content").select("content", "low", F.expr(f"substring(bytes, low + 1, high - low + {LENGTH - 1})").alias("bytes"))
    windows = near.mapInArrow(_window_hashes, "window bigint, content bigint, low int")
    again = windows.groupBy("window").agg(F.min("content").alias("a"), F.max("content").alias("b")).where("a <> b").select("window")
    single = windows.join(again, "window", "left_semi").select("content", "low", (F.col("low") + 1).alias("high"))
    ranges = whole.union(parts).union(single)

    spans = found.select("doc", "start", "content").join(ranges, "content")
    spans = spans.groupBy("doc").agg(F.collect_set(F.struct((F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high") + LENGTH - 1).alias("high"))).alias("spans"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            edges = np.zeros(len(data) + 1, np.int64)
            spans = batch.column("spans").combine_chunks() if isinstance(batch.column("spans"), pa.ChunkedArray) else batch.column("spans")
            flat, row = spans.flatten(), np.repeat(np.arange(batch.num_rows), np.nan_to_num(spans.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64))
            np.add.at(edges, offsets[row] + flat.field("low").to_numpy(), 1)
            np.add.at(edges, offsets[row] + flat.field("high").to_numpy(), -1)
            gone = np.cumsum(edges[:-1]) > 0
            kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
            runs = [len(_runs(gone[a:b])[0]) for a, b in zip(offsets[:-1], offsets[1:])]
            sizes = np.diff(offsets)
            columns = [batch.column("doc_id"), pa.array(sizes), pa.array(sizes - np.array([len(k) for k in kept], np.int64)), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.join(spans, "doc", "left").select("doc_id", "text", "spans").mapInArrow(cut, f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
