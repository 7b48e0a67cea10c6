"""The best documents for each query text, found through posting lists whose blocks hold similar documents.

Each task indexes its documents shard by shard. A term's posting list is cut into blocks of documents that are near each
other, and each block keeps a summary: of every term, the highest impact that it has in any document of the block. No
document of a block can score more for a query than the summary does, so a block is skipped only if its summary scores less
than the query's documents found so far; all others are scored in full. A list is left unread when its term and all lighter
ones of the query can't lift a document that far.

Scores are whole numbers, so they don't depend on the order in which terms are added.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from clipmart.llm.arrowtext import gather, mix, prefix_hashes, range_hashes, slices, text_bytes
from clipmart.llm.storage import saved

BEST = 20
QUERY_BYTES = 4_000_000  # of query texts that are searched for at once
SHARD_ENTRIES = 1_500_000  # terms of documents that are indexed together
BLOCK = 16  # documents of a block
NEAR = 12  # bits of a document's place among similar ones

# Letters and digits of ASCII and all other characters make up terms; A-Z are lower-cased.
_TERM_BYTES = np.zeros(256, np.uint8)
for _first, _last in ((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)):
    _TERM_BYTES[_first : _last + 1] = np.arange(_first, _last + 1)
_TERM_BYTES[0x41:0x5B] = _TERM_BYTES[0x61:0x7B]


def terms_of(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the terms of a text column, and the index of each row's first term."""
    data, offsets = text_bytes(column)
    data = _TERM_BYTES[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = False
    edge[offsets] = True
    inside = data != 0
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    stops[:-1] &= ~inside[1:] | edge[1:-1]
    starts = np.flatnonzero(begins)
    return mix(range_hashes(prefix_hashes(data), starts, np.flatnonzero(stops) + 1)), np.searchsorted(starts, offsets)


def counted_terms(column: pa.Array | pa.ChunkedArray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For the given sorted terms only: row, term number and count of each entry, by row and term; and all rows' lengths."""
    found, first = terms_of(column)
    lengths = np.diff(first)
    at = np.minimum(np.searchsorted(terms, found), max(len(terms) - 1, 0))
    hit = np.flatnonzero(terms[at] == found) if len(terms) else np.zeros(0, np.int64)
    keys, counts = np.unique(np.repeat(np.arange(len(lengths)), lengths)[hit] * max(len(terms), 1) + at[hit], return_counts=True)
    return keys // max(len(terms), 1), keys % max(len(terms), 1), counts, lengths


@dataclass
class Shard:
    """Some documents by their terms' impacts, and the blocks of the posting lists that have been asked for."""

    first: np.ndarray  # entry of each document, then the number of entries
    terms: np.ndarray
    impacts: np.ndarray
    size: int  # number of all terms
    blocks: dict[int, tuple[np.ndarray, ...]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        owner = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
        # Documents whose heaviest terms agree in sign along random directions are near each other.
        sides = np.random.default_rng(1).choice([-1.0, 1.0], (NEAR, self.size))
        code = np.zeros(len(self.first) - 1, np.int64)
        for side in sides:
            code = code * 2 + (np.bincount(owner, side[self.terms] * self.impacts, len(code)) > 0)
        near = np.empty(len(code), np.int64)
        near[np.argsort(code, kind="stable")] = np.arange(len(code))
        order = np.lexsort((near[owner], self.terms))
        self.postings = owner[order]
        self.opens = np.searchsorted(self.terms[order], np.arange(self.size + 1))
        self.highest = np.zeros(self.size, np.int64)
        np.maximum.at(self.highest, self.terms, self.impacts)

    def entries(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Terms and impacts of some documents one after the other, and where each one's begin."""
        lengths = self.first[docs + 1] - self.first[docs]
        return gather(self.terms, self.first[docs], lengths), gather(self.impacts, self.first[docs], lengths), np.cumsum(lengths) - lengths

    def summaries(self, term: int) -> tuple[np.ndarray, ...]:
        """Documents of a posting list, and for each of its blocks the highest impact of each term: terms, impacts, begins."""
        if term not in self.blocks:
            docs = self.postings[self.opens[term] : self.opens[term + 1]]
            terms, impacts, begins = self.entries(docs)
            block = np.repeat(np.arange(len(docs)) // BLOCK, np.diff(begins, append=len(terms)))
            order = np.argsort(block * self.size + terms, kind="stable")
            keys = (block * self.size + terms)[order]
            opens = np.flatnonzero(np.diff(keys, prepend=-1))
            keys = keys[opens]
            self.blocks[term] = docs, keys % self.size, np.maximum.reduceat(impacts[order], opens), np.searchsorted(keys, np.arange(0, len(docs), BLOCK) // BLOCK * self.size)
        return self.blocks[term]

    def search(self, terms: np.ndarray, weights: np.ndarray, worst: int, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The BEST documents with a score of `worst` or more for a query, and their scores; `rank` orders equal ones."""
        of_term = np.zeros(self.size, np.int64)
        of_term[terms] = weights
        most = weights * self.highest[terms]
        order = np.argsort(-most, kind="stable")
        left = np.cumsum(most[order][::-1])[::-1]
        seen = np.zeros(len(rank), bool)
        docs, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for term, bound in zip(terms[order], left):
            if bound < max(worst, 1):
                break
            members, summary_terms, summary_impacts, begins = self.summaries(term)
            bounds = np.add.reduceat(of_term[summary_terms] * summary_impacts, begins)
            blocks = np.argsort(-bounds, kind="stable")
            done, take = 0, 4
            while done < len(blocks) and bounds[blocks[done]] >= max(worst, 1):
                some = blocks[done : done + take]
                some = some[bounds[some] >= worst]
                done, take = done + take, take * 4
                at = (some[:, None] * BLOCK + np.arange(BLOCK)).ravel()
                new = members[at[at < len(members)]]
                new = new[~seen[new]]
                if not len(new):
                    continue
                seen[new] = True
                doc_terms, impacts, starts = self.entries(new)
                docs, scores = np.concatenate([docs, new]), np.concatenate([scores, np.add.reduceat(of_term[doc_terms] * impacts, starts)])
                best = np.lexsort((rank[docs], -scores))[:BEST]
                docs, scores = docs[best], scores[best]
                if len(docs) == BEST:
                    worst = max(worst, int(scores[-1]))
        good = scores >= max(worst, 1)
        return docs[good], scores[good]


def _sorted(found: pa.Table) -> pa.Table:
    return found.take(pc.sort_indices(found, sort_keys=[("query", "ascending"), ("score", "descending"), ("doc", "ascending")], null_placement="at_start"))


def _best(found: pa.Table) -> pa.Table:
    """The BEST rows of each query."""
    found = _sorted(found)
    query = found.column("query").to_numpy()
    return found.filter(pa.array(np.arange(len(query)) - np.searchsorted(query, query) < BEST))


def _statistics(docs: DataFrame, terms: np.ndarray) -> tuple[int, int, np.ndarray]:
    """How many documents have a term, how many terms they have with repeats, and how many documents hold each given term."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, filled, total = np.zeros(len(shared.value), np.int64), 0, 0
        for batch in slices(batches, "text"):
            _, found, _, lengths = counted_terms(batch.column("text"), shared.value)
            holding += np.bincount(found, minlength=len(holding))
            filled, total = filled + int((lengths > 0).sum()), total + int(lengths.sum())
        at = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(at, [-1, -2])), pa.array(np.append(holding[at], [filled, total]))], names=["term", "n"])

    counts = docs.select("text").mapInArrow(run, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    known = dict(zip(counts.column("term").to_pylist(), counts.column("n").to_pylist()))
    return known.get(-1, 0), known.get(-2, 0), np.array([known.get(i, 0) for i in range(len(terms))], np.int64)


def _search(docs: DataFrame, queries: pa.Table, query_id: str, id_field: StructField) -> DataFrame:
    """Search for a bounded number of queries; they and their terms are sent to all tasks."""
    spark = docs.sparkSession
    found, first = terms_of(queries.column("text"))
    terms = np.unique(found)
    filled, total, holding = _statistics(docs, terms)
    weights = np.floor(1000 * np.log((2 * filled + 2) / (2 * holding + 1))).astype(np.int64)
    wanted = []
    for a, b in zip(first, first[1:]):
        at, repeats = np.unique(np.searchsorted(terms, found[a:b]), return_counts=True)
        wanted.append((at, weights[at] * repeats))
    shared = spark.sparkContext.broadcast((terms, wanted, queries.column(query_id).combine_chunks()))
    doc_field = docs.schema["doc"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, wanted, names = shared.value
        best, worst, parts = None, np.zeros(len(wanted), np.int64), []

        def index() -> None:
            """Search the documents gathered so far and keep the best of all."""
            nonlocal best
            ids = pa.chunked_array([p[0] for p in parts])
            rank = np.empty(len(ids), np.int64)
            rank[pc.sort_indices(ids, null_placement="at_start").to_numpy()] = np.arange(len(ids))
            counts = np.concatenate([p[1] for p in parts])
            shard = Shard(np.concatenate([[0], np.cumsum(counts)]), *(np.concatenate([p[k] for p in parts]) for k in (2, 3)), len(terms))
            hits = [shard.search(*w, low, rank) for w, low in zip(wanted, worst.tolist())]
            docs, scores = (np.concatenate([h[k] for h in hits]) for k in (0, 1))
            new = pa.table({"query": np.repeat(np.arange(len(hits)), [len(h[0]) for h in hits]), "score": scores, "doc": ids.take(pa.array(docs))})
            best = _best(new if best is None else pa.concat_tables([best, new]))
            query = best.column("query").to_numpy()
            full = np.bincount(query, minlength=len(wanted)) == BEST
            last = np.searchsorted(query, np.arange(len(wanted)), side="right") - 1
            worst[full] = best.column("score").to_numpy()[last[full]]
            parts.clear()

        entries = 0
        for batch in slices(batches, "text"):
            rows, found, counts, lengths = counted_terms(batch.column("text"), terms)
            if len(found):
                damping = 75 + (25 * lengths * filled) // total
                impacts = (1_000_000_000 * counts) // (1000 * counts + 12 * damping[rows])
                held = np.bincount(rows, minlength=batch.num_rows)
                parts.append((batch.column("doc").filter(pa.array(held > 0)), held[held > 0], found, impacts))
                entries += len(found)
            if entries >= SHARD_ENTRIES:
                index()
                entries = 0
        if parts:
            index()
        if best is not None:
            best = best.combine_chunks()
            yield from pa.table([names.take(best.column("query").combine_chunks()), best.column("doc"), best.column("score"), best.column("query")], names=["item", "doc", "score", "query"]).to_batches()

    schema = StructType([StructField("item", id_field.dataType), StructField("doc", doc_field.dataType), StructField("score", LongType()), StructField("query", LongType())])
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_first("doc"))
    return docs.mapInArrow(run, schema).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= BEST)


def search(docs: DataFrame, queries: DataFrame, doc_id: str = "doc_id", query_id: str = "item_id", text: str = "text") -> DataFrame:
    """The BEST documents for each query as `item_id`, `rank` (from 1), `doc_id` and `score`, with the names given for the ids.

    Terms are runs of letters and digits and of characters beyond ASCII, A-Z lower-cased. A term weighs the more the fewer
    documents hold it, and counts for less the more often it occurs in a document and the longer that is. Documents of
    equal score are in order of their ids; those without a common term have no rank, nor has anything for queries without
    terms. Null texts have no terms. Each distinct pair of query id and text is one query; ids may be of any type and null.

    Queries are searched for in blocks of about QUERY_BYTES, each with a pass over all documents.
    """
    docs = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    queries = queries.select(query_id, F.col(text).alias("text")).where(F.col("text").isNotNull()).distinct()
    blocks = 1 + (queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES
    queries = queries.withColumn("block", F.pmod(F.xxhash64(query_id, "text"), F.lit(blocks)))
    out = None
    for k in range(blocks):
        block = queries.where(F.col("block") == k).drop("block").toArrow()
        found = _search(docs, block, query_id, queries.schema[query_id])
        found = found.select(F.col("item").alias(query_id), F.col("rank").cast("int").alias("rank"), F.col("doc").alias(doc_id), "score")
        found = found if blocks == 1 else saved(found, "found")
        out = found if out is None else out.union(found)
    return out
