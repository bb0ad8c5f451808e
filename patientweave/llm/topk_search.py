"""Exact top-k search by inner product, one term at a time.

Queries and candidates are dealt into the cells of a grid, where every block of queries meets
every block of candidates once. Within a cell the candidates pass in chunks. Every component
(term) of a chunk has its postings: the vectors where it isn't zero, with their weights. A query
adds ``its weight * posting weights`` for each of its terms to one array of scores, from which
the best are selected and merged with those of the chunks before. The best of all cells are
merged at the end. Every query meets every candidate, so the result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK_ROWS = 8192


def fixed_point(vector: Column, scale: int) -> Column:
    """floor(scale * x) of every component; null if the vector or a component is null or not finite."""
    x = F.transform(vector, lambda x: x.cast("double"))
    whole = F.forall(x, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(whole, F.transform(x, lambda x: F.floor(F.lit(float(scale)) * x)))


class Postings:
    """The postings of one chunk of vectors."""

    def __init__(self, ids: np.ndarray, values: np.ndarray, lengths: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids = ids[order]
        rows = np.empty(len(ids), dtype=np.int64)
        rows[order] = np.arange(len(ids))
        row = np.repeat(rows, lengths)
        term = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        kept = np.flatnonzero(values)
        kept = kept[np.argsort(term[kept], kind="stable")]
        bounds = np.searchsorted(term[kept], np.arange(lengths.max(initial=0) + 1))
        self.terms = [(row[kept[a:b]], values[kept[a:b]]) for a, b in zip(bounds, bounds[1:])]

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Identifiers and scores of the best k, ties to the smaller identifier."""
        scores = np.zeros(len(self.ids), dtype=np.int64)
        for term in np.flatnonzero(query[: len(self.terms)]).tolist():
            rows, weights = self.terms[term]
            scores[rows] += query[term] * weights
        others = np.flatnonzero(self.ids != query_id)
        return best_of(self.ids[others], scores[others], k)


def best_of(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores with their identifiers, ties to the smaller identifier."""
    if len(ids) > k:
        kept = scores >= np.partition(scores, len(ids) - k)[len(ids) - k]
        ids, scores = ids[kept], scores[kept]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


class Cell:
    """The queries of one cell, and the best that they have met so far."""

    def __init__(self, k: int):
        self.k, self.queries, self.best = k, [], {}
        self.waiting, self.n_waiting = [], 0

    def ask(self, ids: np.ndarray, values: np.ndarray, lengths: np.ndarray) -> None:
        ends = np.cumsum(lengths)
        for i, start, end in zip(ids.tolist(), (ends - lengths).tolist(), ends.tolist()):
            query = values[start:end]
            small = np.min_scalar_type(~int(max(query.max(initial=0), ~query.min(initial=0))))  # held in as few bytes as it needs
            self.queries.append((i, query.astype(small)))

    def meet(self, *candidates: np.ndarray) -> None:
        self.waiting.append(candidates)
        self.n_waiting += len(candidates[0])
        if self.n_waiting >= CHUNK_ROWS:
            self.search()

    def search(self) -> None:
        if not self.waiting or not self.queries:
            return
        postings = Postings(*map(np.concatenate, zip(*self.waiting)))
        self.waiting, self.n_waiting = [], 0
        for i, query in self.queries:
            found = postings.search(i, query.astype(np.int64), self.k)
            if i in self.best:
                found = best_of(*map(np.concatenate, zip(self.best[i], found)), self.k)
            self.best[i] = found

    def results(self) -> Iterator[pa.RecordBatch]:
        self.search()
        found = list(self.best.items())
        for at in range(0, len(found), CHUNK_ROWS):
            part = found[at : at + CHUNK_ROWS]
            query_ids = np.repeat([i for i, _ in part], [len(ids) for _, (ids, _) in part])
            columns = (query_ids, np.concatenate([ids for _, (ids, _) in part]), np.concatenate([scores for _, (_, scores) in part]))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])


def _search(k: int):
    """Reads cells one after another: first the queries of each, then its candidates."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, cell = None, Cell(k)
        for batch in batches:
            where = batch.column(0).to_numpy() * 2 + batch.column(1).to_numpy()  # cell, then queries or candidates
            edges = [0, *(np.flatnonzero(np.diff(where)) + 1).tolist(), len(where)]
            for a, b in zip(edges, edges[1:]):
                if a == b:
                    continue
                if where[a] // 2 != number:
                    yield from cell.results()
                    number, cell = where[a] // 2, Cell(k)
                vectors = batch.column(3).slice(a, b - a)
                rows = batch.column(2).slice(a, b - a).to_numpy(), vectors.flatten().to_numpy(), np.diff(vectors.offsets.to_numpy())
                if where[a] % 2 == 0:
                    cell.ask(*rows)
                elif cell.queries:
                    cell.meet(*rows)
        yield from cell.results()

    return run


def grid(queries: int, candidates: int) -> tuple[int, int]:
    """Into how many blocks to deal queries and candidates.

    A cell compares as many pairs as all queries make with one chunk. Its two sides are about equally long,
    which copies the fewest rows: they grow with the square root of the queries, not with their number.
    """
    query_blocks = max(1, round(math.sqrt(queries / CHUNK_ROWS)))
    return query_blocks, max(1, -(-candidates // (CHUNK_ROWS * query_blocks)))


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 1024) -> DataFrame:
    """Each query's k highest inner products with all other vectors, over floor(scale * x).

    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller vec_id, and a
    query has fewer rows if there are fewer candidates. Vectors that are null or hold a
    null, NaN or infinite component take no part, nor do rows without an identifier. A
    component that a shorter vector lacks counts as zero. Rows that share the query's
    identifier are the query's own; a query given in several rows is searched once, with
    the least of its vectors. Candidates given twice are found twice. Other columns are
    ignored. Scores are 64-bit integers.
    """
    usable = vectors.select(F.col(id_col).cast("long").alias("id"), fixed_point(F.col(vector_col), scale).alias("v"), is_query.alias("asks"))
    usable = usable.where(F.col("id").isNotNull() & F.col("v").isNotNull())
    size = usable.agg(F.count_if("asks").alias("queries"), F.count("*").alias("candidates")).first()
    across, down = grid(size["queries"], size["candidates"])
    every = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    # numbering the rows deals them out evenly, whatever their identifiers
    candidates = usable.select((F.monotonically_increasing_id() % down).alias("row"), every(across).alias("column"), F.lit(1).alias("side"), "id", "v")
    queries = usable.where("asks").groupBy("id").agg(F.min("v").alias("v"))
    queries = queries.select(every(down).alias("row"), F.pmod(F.xxhash64("id"), F.lit(across)).alias("column"), F.lit(0).alias("side"), "id", "v")
    met = candidates.unionByName(queries).select((F.col("row") * across + F.col("column")).alias("cell"), "side", "id", "v")
    met = met.repartition("cell").sortWithinPartitions("cell", "side")
    found = met.mapInArrow(_search(k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
