"""Similarity join of documents on their word shingles, by adaptive multi-match prefixes.

All documents order their shingles alike, from the rarest on. Of two sets whose Jaccard coefficient reaches the threshold,
prefixes that leave out few enough shingles share at least one, and prefixes that are longer by k - 1 share at least k. A
document picks its k by the estimated cost of its candidates. Positions in the order bound what two sets can still share,
which spares most candidates their verification. Small sketches of the sets then rule out most of the others, so that
nearly only sets that do link are shuffled whole.

Groups of near copies never form all of their pairs: each shared shingle first ties its documents to the one in which the
fewest rarer shingles come before it, usually the original, and only documents that this leaves in different components
are then compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clipmart.llm.arrowtext import SMALL_SLICE_BYTES, mix, shingle_hashes, slices, word_hashes
from clipmart.llm.cell_tables import COUNTED, MARKED, add_counts, cells_of, count, marked, merge_tables, table_rows
from clipmart.llm.components import components
from clipmart.llm.storage import discard, saved

SHINGLE_WORDS = 5
PERCENT = 75  # least Jaccard coefficient
MOST_MATCHES = 3
PLACE_BITS = 30  # of a shingle's place in its set


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each row in one array, each one's row, and the size of each row's set."""
    values, rows = shingle_hashes(*word_hashes(column), SHINGLE_WORDS)
    order = np.lexsort((values, rows))
    values, rows = values[order], rows[order]
    new = np.ones(len(values), bool)
    new[1:] = (np.diff(values) != 0) | (np.diff(rows) != 0)
    return values[new], rows[new], np.bincount(rows[new], minlength=len(column))


def signatures(values: np.ndarray, rows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A hash of each row's set; equal sets have equal ones."""
    starts = np.cumsum(sizes) - sizes
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values), dtype=np.uint64)])
    return mix(sums[starts + sizes] - sums[starts] + sizes.astype(np.uint64)).view(np.int64)


def sketches(values: np.ndarray, rows: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """For each row's set a string of bits, two or more for each shingle: whether an odd number of its shingles has that
    place. Sets differ in as many shingles as their sketches do in bits, or more."""
    bits = 1 << np.maximum(np.ceil(np.log2(np.maximum(2 * sizes, 1))).astype(np.int64), 6)
    ends = np.cumsum(bits)
    at = (ends - bits)[rows] + ((values >> np.uint64(32)).astype(np.int64) & (bits - 1)[rows])
    odd = np.bincount(at, minlength=bits.sum()).astype(np.uint8) & 1
    offsets = np.concatenate([[0], ends // 8]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(np.packbits(odd, bitorder="little"))])


def least_difference(a: bytes, b: bytes) -> int:
    """How many shingles are in only one of two sets, at least, by their sketches. The longer one is folded."""
    a, b = sorted((a, b), key=len)
    folded = int.from_bytes(a, "little")
    for start in range(0, len(b), len(a)):
        folded ^= int.from_bytes(b[start : start + len(a)], "little")
    return folded.bit_count()


def _profile(docs: DataFrame) -> tuple[DataFrame, Broadcast]:
    """Set size, signature and sketch of every document, and how many documents have shingles of each cell."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, kind = np.zeros(COUNTED, np.uint16), pa.null()
        for batch in slices(batches, "text", SMALL_SLICE_BYTES):
            values, rows, sizes = shingle_sets(batch.column("text"))
            count(table, values)
            none = pa.nulls(batch.num_rows)
            found = [batch.column("doc_id"), batch.column("key"), pa.array(sizes, pa.int64()), pa.array(signatures(values, rows, sizes)), sketches(values, rows, sizes)]
            kind = batch.column("doc_id").type
            yield pa.RecordBatch.from_arrays([*found, none.cast(pa.int32()), none.cast(pa.binary())], names=schema.names)
        none = pa.nulls(1, pa.int64())
        for part, cells in table_rows(table):
            yield pa.RecordBatch.from_arrays([pa.nulls(1, kind), none, none, none, pa.nulls(1, pa.binary()), pa.array([part], pa.int32()), pa.array([cells], pa.binary())], names=schema.names)

    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL("key bigint, size bigint, signature bigint, sketch binary, part int, cells binary").fields])
    rows = saved(docs.withColumn("key", F.xxhash64("doc_id", "text")).mapInArrow(run, schema), "shingles")
    frequency = merge_tables(rows.where("part is not null").select("part", "cells"), add_counts, COUNTED, np.uint16)
    return rows.where("part is null").select("doc_id", "key", "size", "signature", "sketch"), docs.sparkSession.sparkContext.broadcast(frequency)


def _prefixes(docs: DataFrame, table: Broadcast) -> DataFrame:
    """The shingles of each distinct set's prefix: `token`, `set` and `shape`, which packs the set's size, the shingle's
    place in the order and the set's k, so that a row is small when it is shuffled."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency = table.value
        known: set[int] = set()
        for batch in slices(batches, "text", SMALL_SLICE_BYTES):
            values, rows, sizes = shingle_sets(batch.column("text"))
            owners = signatures(values, rows, sizes)
            new = np.zeros(len(owners), bool)
            for i, owner in enumerate(owners.tolist()):
                new[i] = owner not in known
                known.add(owner)
            keep = new[rows]
            values, rows = values[keep], rows[keep]
            often = frequency[cells_of(values, COUNTED)].astype(np.int64)
            order = np.lexsort((values, often, rows))
            values, often = values[order], often[order]
            sizes = np.where(new, sizes, 0)
            starts = np.cumsum(sizes) - sizes
            place = np.arange(len(values)) - starts[rows]
            least = sizes - (PERCENT * sizes + 99) // 100 + 1  # length of the prefix that shares one
            # rows to join, and sets to verify if each needs k of them
            sums = np.concatenate([[0], np.cumsum(often)])
            costs = np.stack([(sums[starts + np.minimum(least + k, sizes)] - sums[starts]) * (1 + sizes / 8 / (k + 1)) for k in range(MOST_MATCHES)])
            matches = costs.argmin(0) + 1
            matches = np.minimum(matches, np.maximum((PERCENT * sizes + 99) // 100, 1))
            keep = place < (least + matches - 1)[rows]
            at = rows[keep]
            shape = sizes[at] << PLACE_BITS + 2 | place[keep] << 2 | matches[at]
            yield pa.RecordBatch.from_arrays([pa.array(values[keep].view(np.int64)), pa.array(owners[at]), pa.array(shape)], names=["token", "set", "shape"])

    return docs.select("text").mapInArrow(run, "token bigint, set bigint, shape bigint")


def _size(shape: str) -> Column:
    return F.shiftright(shape, PLACE_BITS + 2)


def _place(shape: str) -> Column:
    return F.shiftright(shape, 2).bitwiseAND((1 << PLACE_BITS) - 1)


def _matches(a: str, b: str) -> Column:
    """How many shingles the prefixes of two sets must share: the lower k of the two."""
    return F.least(*(F.col(x).bitwiseAND(3) for x in (a, b)))


def _can_link(a: str, b: str) -> Column:
    """Whether two sets can reach the threshold if this is one of the first shingles that they share, by their shapes."""
    left = F.least(*(_size(x) - _place(x) - 1 for x in (a, b)))
    return (left + _matches(a, b)) * (100 + PERCENT) >= PERCENT * (_size(a) + _size(b))


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("a").alias("signature")).union(pairs.select("b")).distinct()


def _joined(pairs: DataFrame, sets: DataFrame, column: str) -> DataFrame:
    """The pairs (a, b) with a column of both sets, as x and y."""
    x, y = (sets.select(F.col("signature").alias(end), F.col(column).alias(name)) for end, name in (("a", "x"), ("b", "y")))
    return pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y")


def _possible(pairs: DataFrame, profile: DataFrame) -> DataFrame:
    """The pairs (a, b) of sets that can reach the threshold by their sketches, which are far smaller than the sets."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist()):
                sizes = x["size"] + y["size"]
                both = min(x["size"], y["size"], (sizes - least_difference(x["sketch"], y["sketch"])) // 2)
                keep.append(100 * both >= PERCENT * (sizes - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    sets = profile.join(_ends(pairs), "signature", "left_semi").select("signature", F.struct("size", "sketch").alias("set"))
    return _joined(pairs, sets.dropDuplicates(["signature"]), "set").mapInArrow(run, "a bigint, b bigint")


def _verified(pairs: DataFrame, docs: DataFrame, profile: DataFrame) -> DataFrame:
    """The pairs (a, b) of sets that reach the threshold. Only the texts of one document for each set are read again."""
    found = saved(pairs, "shingles")
    pairs = saved(_possible(found, profile), "shingles")
    ends = _ends(pairs)
    wanted = profile.join(ends, "signature").groupBy("signature").agg(F.min("doc_id").alias("doc_id")).select(F.xxhash64("doc_id"))
    table = docs.sparkSession.sparkContext.broadcast(marked(wanted))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(table.value[cells_of(batch.column("key").to_numpy().view(np.uint64), MARKED)] > 0))
            for part in slices([batch], "text", SMALL_SLICE_BYTES):
                values, rows, sizes = shingle_sets(part.column("text"))
                texts = [x.tobytes() for x in np.split(values, np.cumsum(sizes)[:-1])]
                yield pa.RecordBatch.from_arrays([pa.array(signatures(values, rows, sizes)), pa.array(texts, pa.binary())], names=["signature", "shingles"])

    keyed = docs.select(F.xxhash64("doc_id").alias("key"), "text")
    sets = keyed.mapInArrow(run, "signature bigint, shingles binary").join(ends, "signature", "left_semi").dropDuplicates(["signature"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= PERCENT * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    links = saved(_joined(pairs, sets, "shingles").mapInArrow(compare, "a bigint, b bigint"), "shingles")
    table.destroy()
    discard(found, pairs)
    return links


def _components(docs: DataFrame) -> DataFrame:
    """`doc_id`, `key` (a hash of id and text), set `size` and `component` of every row; null for rows without words."""
    profile, frequency = _profile(docs)
    profile = profile.withColumn("signature", F.when(F.col("size") > 0, F.col("signature")))
    # One shuffle brings the sets that share a shingle together; shingles of one set only end here.
    tokens = _prefixes(docs, frequency).repartition("token")
    center = F.min(F.struct((_place("shape") / _size("shape")).alias("before"), "set", "shape")).alias("c")
    centers = tokens.groupBy("token").agg(center, F.min("set").alias("low"), F.max("set").alias("high")).where("low <> high")
    centers = centers.select("token", F.col("c.set").alias("center"), F.col("c.shape").alias("center_shape"))
    shared = saved(tokens.join(centers, "token"), "shingles")
    frequency.destroy()
    stars = shared.where((F.col("set") != F.col("center")) & _can_link("shape", "center_shape"))
    links = _verified(stars.select(F.least("set", "center").alias("a"), F.greatest("set", "center").alias("b")).distinct(), docs, profile)

    # Sets that are still apart: of each two that share a shingle, one at least is not with that shingle's center.
    groups = components(links)
    own = groups.select(F.col("node").alias("set"), "component")
    homes = groups.select(F.col("node").alias("center"), F.col("component").alias("home"))
    grouped = shared.join(own, "set", "left").join(homes, "center", "left")
    grouped = grouped.select("token", "set", "shape", F.coalesce("component", "set").alias("component"), F.coalesce("home", "center").alias("home"))
    away = saved(grouped.where("component <> home"), "shingles")
    others = grouped.join(away.select("token").distinct(), "token", "left_semi")
    x, y = (df.select("token", *[F.col(c).alias(f"{c}_{side}") for c in ("set", "shape", "component", "home")]) for df, side in ((away, "x"), (others, "y")))
    apart = F.expr("component_x <> component_y and (set_x < set_y or component_y = home_y)")
    pairs = x.join(y, "token").where(apart & _can_link("shape_x", "shape_y"))
    pairs = pairs.select(F.least("set_x", "set_y").alias("a"), F.greatest("set_x", "set_y").alias("b"), _matches("shape_x", "shape_y").alias("needed"), "token").distinct()
    pairs = pairs.groupBy("a", "b").agg(F.count("*").alias("met"), F.first("needed").alias("needed")).where("met >= needed").select("a", "b")
    more = _verified(pairs, docs, profile)
    discard(shared, away)
    groups = components(more.union(groups))

    groups = groups.select(F.col("node").alias("signature"), "component")
    return profile.join(groups, "signature", "left").select("doc_id", "key", "size", F.coalesce("component", "signature").alias("component"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """`doc_id`, `n_shingles` and `component_id`, the lowest id reachable by links, for every row.

    Documents link when their sets of shingles have a Jaccard coefficient of PERCENT hundredths or more. Words are
    runs without white space, A-Z lower-cased; a text of fewer words than a shingle is one shingle, and one without
    words is an empty set that links with nothing. Documents with equal sets are one in the join. Ids may be numbers or
    texts. Rows with a null id take part and get the lowest id of their component, null if none has one.
    """
    found = _components(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")))
    lowest = found.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return found.join(lowest, "component", "left").select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of docs without those that link to a row of a lower id, directly or through others.

    Rows with one id and different texts are different documents; of rows with equal id and text one stays. Documents
    without words all stay. A row without an id stays only if no row of its group has one. Columns are as in docs.
    """
    found = _components(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")).alias("first")
    kept = found.where("component is not null").groupBy("component").agg(first).select("first.key")
    kept = kept.union(found.where("component is null").select("key")).distinct()
    rows = docs.select(F.xxhash64(doc_id, text).alias("key"), F.struct(*docs.columns).alias("row"))
    return rows.join(kept, "key").dropDuplicates(["key"]).select("row.*")
