"""Near-duplicate embeddings by navigable small-world graphs, one hierarchy of graphs for each shard.

Every vector is looked up in every shard's graph; of two shards only one searches the other, as links are mutual. Beams
widen until an audit against all of the shard finds the wanted recall, and a beam that is full of links gives way to an
exact scan, so that groups of any size keep all links.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipmart.llm.components import components
from clipmart.llm.storage import saved

LEAST_COSINE = 0.95
LEAST_SHARDS, SHARD_ROWS = 16, 32_768
DEGREE = 16
FIRST_BEAM, LAST_BEAM = 16, 256
LEAST_RECALL, AUDITED = 0.98, 16  # one query in so many is audited
BLOCK = 1024
SLACK = 1e-4  # single precision proposes, double precision decides


def search(points: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The `beam` best points met for each query, and their cosines; -1 where there are fewer. Layers go from the top."""
    ids = np.zeros((len(queries), 1), np.int32)
    for depth, graph in enumerate(layers):
        ids, cosines = _search_layer(points, graph, queries, ids, beam if depth == len(layers) - 1 else 4)
    return ids, cosines


def _search_layer(points: np.ndarray, graph: np.ndarray, queries: np.ndarray, entry: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    n = len(queries)
    ids = np.full((n, beam), -1, np.int32)
    best = np.full((n, beam), -2, np.float32)
    ids[:, : entry.shape[1]] = entry[:, :beam]
    best[:, : entry.shape[1]] = np.where(ids[:, : entry.shape[1]] >= 0, np.einsum("qed,qd->qe", points[ids[:, : entry.shape[1]]], queries), -2)
    open_ = ids >= 0
    seen = np.zeros((n, len(points) + 1), bool)  # the last column stands for no point
    seen[np.arange(n)[:, None], ids] = True
    seen[:, -1] = True
    while len(rows := np.flatnonzero(open_.any(1))):
        pick = np.where(open_[rows], best[rows], -3).argmax(1)
        open_[rows, pick] = False
        near = graph[ids[rows, pick]]
        new = ~seen[rows[:, None], near]
        seen[rows[:, None], near] = True
        cosines = np.where(new, np.einsum("qed,qd->qe", points[near], queries[rows]), -2)
        all_best = np.concatenate([best[rows], cosines], 1)
        top = np.argpartition(-all_best, beam - 1, 1)[:, :beam]
        best[rows] = np.take_along_axis(all_best, top, 1)
        ids[rows] = np.where(best[rows] > -2, np.take_along_axis(np.concatenate([ids[rows], near], 1), top, 1), -1)
        open_[rows] = np.take_along_axis(np.concatenate([open_[rows], new], 1), top, 1) & (best[rows] > -2)
    return ids, best


def _diverse(points: np.ndarray, of: np.ndarray, near: np.ndarray, cosines: np.ndarray) -> np.ndarray:
    """Up to DEGREE neighbours of each point: the nearest that are nearer to it than to one picked before, then the rest
    by nearness."""
    order = np.argsort(-cosines, 1, kind="stable")
    near, cosines = np.take_along_axis(near, order, 1), np.take_along_axis(cosines, order, 1)
    valid = (near >= 0) & (near != of[:, None])
    among = np.einsum("qad,qbd->qab", points[near], points[near])
    picked = np.zeros(near.shape, bool)
    for k in range(near.shape[1]):
        hidden = (picked & (among[:, k] > cosines[:, k, None])).any(1)
        picked[:, k] = valid[:, k] & ~hidden
    rank = np.where(picked, 0, np.where(valid, 1, 2))
    order = np.argsort(rank, 1, kind="stable")[:, :DEGREE]
    out = np.where(np.take_along_axis(valid, order, 1), np.take_along_axis(near, order, 1), -1)
    return np.pad(out, ((0, 0), (0, DEGREE - out.shape[1])), constant_values=-1)


def build(points: np.ndarray) -> list[np.ndarray]:
    """Layers of a navigable small world, from the top. A layer holds the first points, DEGREE times as many as the one
    above, so the points' order must be random."""
    sizes = [len(points)]
    while sizes[-1] > DEGREE * 4:
        sizes.append(-(-sizes[-1] // DEGREE))
    layers: list[np.ndarray] = []
    for size in reversed(sizes):
        graph = np.full((len(points), 2 * DEGREE), -1, np.int32)
        done = 0
        while done < size:
            end = min(size, done + (max(64, min(BLOCK, done))))
            new = np.arange(done, end)
            inside = points[new] @ points[new].T
            np.fill_diagonal(inside, -2)
            k = min(DEGREE, len(new))
            top = np.argpartition(-inside, k - 1, 1)[:, :k]
            near, cosines = [new[top]], [np.take_along_axis(inside, top, 1)]
            if done:
                found = search(points, [*layers, graph], points[new], 2 * DEGREE)
                near.append(found[0])
                cosines.append(found[1])
            near, cosines = np.concatenate(near, 1), np.concatenate(cosines, 1)
            graph[new, :DEGREE] = _diverse(points, new, np.where(cosines > -2, near, -1), cosines)
            _link_back(points, graph, new)
            done = end
        layers.append(graph)
    return layers


def _link_back(points: np.ndarray, graph: np.ndarray, new: np.ndarray) -> None:
    """Let the neighbours of new points point back; the free half of a full list is picked anew."""
    source, target = np.repeat(new, DEGREE), graph[new, :DEGREE].ravel()
    source, target = source[target >= 0], target[target >= 0]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    starts = np.flatnonzero(np.diff(target, prepend=-1))
    within = np.arange(len(target)) - np.repeat(starts, np.diff(starts, append=len(target)))
    for part in range(0, int(within.max(initial=-1)) + 1, DEGREE):
        chosen = (within >= part) & (within < part + DEGREE)
        hit = np.unique(target[chosen])
        more = np.full((len(hit), DEGREE), -1, np.int32)
        more[np.searchsorted(hit, target[chosen]), within[chosen] - part] = source[chosen]
        near = np.concatenate([graph[hit, DEGREE:], more], 1)
        near[(near[:, :, None] == graph[hit, None, :DEGREE]).any(2)] = -1
        cosines = np.where(near >= 0, np.einsum("qed,qd->qe", points[near], points[hit]), -2)
        graph[hit, DEGREE:] = _diverse(points, hit, near, cosines)


def linked(points: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (query, point) with a cosine of `least` or more, a block of queries at a time. All are double-precision
    unit vectors."""
    single, beam = points.astype(np.float32), FIRST_BEAM

    def confirmed(rows: np.ndarray, ids: np.ndarray) -> np.ndarray:
        return np.einsum("pd,pd->p", queries[rows], points[ids]) >= least

    def found_by(rows: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        ids, cosines = search(single, layers, queries[rows].astype(np.float32), beam)
        full = (cosines >= least - SLACK).all(1)
        a, b = np.nonzero(~full[:, None] & (cosines >= least - SLACK))
        pairs = [(rows[a], ids[a, b])]
        if full.any():
            rest = rows[full]
            pairs.append(found_by(rest, 2 * beam) if 2 * beam <= min(LAST_BEAM, len(points)) else scanned(rest))
        return np.concatenate([p[0] for p in pairs]), np.concatenate([p[1] for p in pairs])

    def scanned(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        a, b = np.nonzero(queries[rows].astype(np.float32) @ single.T >= least - SLACK)
        return rows[a], b

    for start in range(0, len(queries), BLOCK):
        rows = np.arange(start, min(start + BLOCK, len(queries)))
        truth = scanned(rows[rows % AUDITED == 0])
        while True:
            pairs = found_by(rows, beam) if beam <= min(LAST_BEAM, len(points)) else scanned(rows)
            audited = (pairs[0] % AUDITED == 0).sum()
            if audited >= LEAST_RECALL * len(truth[0]) or beam > min(LAST_BEAM, len(points)):
                break
            beam *= 2
        keep = confirmed(*pairs)
        yield pairs[0][keep], pairs[1][keep]


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked nodes, and all that have their labels, the lowest label."""
    while len(a):
        x, y = labels[a], labels[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        if len(a):
            to = np.arange(len(labels))
            np.minimum.at(to, np.maximum(x, y), np.minimum(x, y))
            while (to != to[to]).any():
                to = to[to]
            labels[:] = to[labels]


def near_duplicates(vectors: DataFrame, least: float = LEAST_COSINE, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """`vec_id`, `n_links`, `component_id` and `kept` of every row.

    Links join vectors whose cosine, in double precision, is `least` or more. A vector that is null, empty or zero, or
    has null or non-finite components, links with nothing, nor do vectors of different lengths. Equal vectors are looked
    up once, and count each. Rows are told apart by vec_id; rows that repeat one are links like any other.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(embedding).cast("array<double>").alias("v"))
    sound = F.expr("size(v) > 0 and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(v, x -> x <> 0)")
    rows = rows.withColumn("class", F.when(F.coalesce(sound, F.lit(False)), F.xxhash64("v")))
    classes = saved(rows.where("class is not null").groupBy("class").agg(F.first("v").alias("v"), F.count("*").alias("copies"), F.min("vec_id").alias("lowest")), "vectors")
    shards = max(LEAST_SHARDS, -(-classes.count() // SHARD_ROWS))

    def index(group: pa.Table) -> pa.Table:
        group = group.sort_by("class")
        points = np.stack(group.column("v").to_numpy())
        points = points / np.abs(points).max(1, keepdims=True)
        points /= np.linalg.norm(points, axis=1, keepdims=True)
        layers = build(points.astype(np.float32))
        pack = lambda x: pa.array([np.ascontiguousarray(x).tobytes()], pa.binary())
        head = [pa.array([group.column(c)[0].as_py()], t) for c, t in (("size", pa.int32()), ("shard", pa.int32()))]
        return pa.table([*head, pack(group.column("class").to_numpy()), pack(group.column("copies").to_numpy()), pack(points), pack(np.stack(layers))], names=["size", "shard", "classes", "copies", "points", "layers"])

    split = classes.select(F.size("v").alias("size"), F.pmod("class", F.lit(shards)).cast("int").alias("shard"), "class", "copies", "v")
    indexes = saved(split.groupBy("size", "shard").applyInArrow(index, "size int, shard int, classes binary, copies binary, points binary, layers binary"), "vectors")
    # shard i searches i, i + 1, ... around the ring, half of all, so each two shards meet once
    steps = F.sequence(F.lit(0), F.lit(shards // 2))
    asking = indexes.select("size", F.col("shard").alias("asking"), F.col("classes").alias("q_classes"), F.col("copies").alias("q_copies"), F.col("points").alias("q_points"), F.explode(steps).alias("step"))
    asking = asking.where(F.lit(shards % 2 == 1) | (F.col("step") < shards // 2) | (F.col("asking") < shards // 2)).withColumn("shard", F.pmod(F.col("asking") + F.col("step"), F.lit(shards)))

    def look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for i in range(b.num_rows) for r in b.slice(i, 1).to_pylist()):
            size = row["size"]
            points, queries = (np.frombuffer(row[c]).reshape(-1, size) for c in ("points", "q_points"))
            layers = list(np.frombuffer(row["layers"], np.int32).reshape(-1, len(points), 2 * DEGREE))
            own = row["asking"] == row["shard"]
            copies, q_copies, ids, q_ids = (np.frombuffer(row[c], np.int64) for c in ("copies", "q_copies", "classes", "q_classes"))
            links, shift = np.zeros(len(ids) + len(q_ids) * (not own), np.int64), 0 if own else len(ids)
            labels = np.arange(len(links))
            for a, b in linked(points, layers, queries, least):
                if own:
                    a, b = a[a != b], b[a != b]
                else:
                    np.add.at(links, b, q_copies[a])
                np.add.at(links, a + shift, copies[b])
                _merge(labels, a + shift, b)
            all_ids, at = ids if own else np.concatenate([ids, q_ids]), np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays([pa.array(all_ids[at]), pa.array(links[at]), pa.array(all_ids[labels[at]])], names=["class", "links", "root"])

    found = saved(asking.join(indexes, ["size", "shard"]).mapInArrow(look_up, "class bigint, links bigint, root bigint"), "vectors")
    lowest = classes.select("class", "copies", "lowest")
    groups = components(found.select(F.col("class").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "class")
    groups = groups.join(lowest, "class")
    of_group = groups.groupBy("component").agg(F.min("lowest").alias("component_id"))
    groups = groups.join(of_group, "component").select("class", "component_id")
    result = lowest.join(found.groupBy("class").agg(F.sum("links").alias("links")), "class", "left").join(groups, "class", "left")
    result = result.select("class", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "lowest").alias("component_id"))
    out = rows.select("vec_id", "class").join(result, "class", "left")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")).withColumn("kept", F.expr("vec_id <=> component_id"))
