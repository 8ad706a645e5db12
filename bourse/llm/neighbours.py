"""Nearest neighbours of a set of query vectors among all vectors, as a blocked matrix join.

Vectors are coded as 8-bit whole numbers. The product of a block of query codes with a tile of vector codes gives
approximate distances, and the lengths of the rounding errors bound how far off each can be. Only pairs that may
still be among the nearest are measured again on the original vectors and go through a heap for each query. Every
task returns its few best per query, which are then ranked together.
"""

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from bourse.llm.tables import read_table

QUERY_BLOCK = 2048
TILE_ROWS = 2048


class Coded(NamedTuple):
    """Vectors with their codes: ``scales * codes`` is off from the vector by ``errors`` at most."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    squares: np.ndarray
    errors: np.ndarray


def encode(ids: np.ndarray, vectors: np.ndarray) -> Coded:
    scales = np.abs(vectors).max(axis=1) / 127
    codes = np.rint(vectors / scales[:, None])
    errors = np.sqrt(((vectors - codes * scales[:, None]) ** 2).sum(axis=1))
    # held as int8; products run on 32-bit floats, which hold sums of such products exactly
    return Coded(ids, vectors, codes.astype(np.int8), scales, (codes ** 2).sum(axis=1) * scales ** 2, errors)


def tile_bounds(queries: Coded, tile: Coded) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of all distances between a query block and a tile."""
    products = queries.codes.astype(np.float32) @ tile.codes.astype(np.float32).T
    squares = queries.squares[:, None] + tile.squares - 2 * products * (queries.scales[:, None] * tile.scales)
    near = np.sqrt(np.maximum(squares, 0))
    slack = queries.errors[:, None] + tile.errors + 1e-6 * (1 + near)
    return near - slack, near + slack


def usable(column: str) -> Column:
    """Whether a vector has components, all of them finite numbers, and isn't zero."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(column, lambda x: x != 0), F.lit(False))


def _by_length(batch: pa.RecordBatch) -> Iterator[Coded]:
    """The batch's vectors in tiles of one vector length each."""
    ids, vectors = batch["id"].to_numpy(), batch["vector"]
    flat, starts, sizes = vectors.values.to_numpy(), vectors.offsets.to_numpy()[:-1], np.diff(vectors.offsets.to_numpy())
    for size in np.unique(sizes):
        own = np.flatnonzero(sizes == size)
        for part in range(0, len(own), TILE_ROWS):
            rows = own[part:part + TILE_ROWS]
            yield encode(ids[rows], flat[starts[rows][:, None] + np.arange(size)])


def _search(blocks, count: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: dict[int, list[tuple[float, int]]] = {}
        for batch in batches:
            for tile in _by_length(batch):
                for queries in blocks.value:
                    if queries.vectors.shape[1] == tile.vectors.shape[1]:
                        _merge(queries, tile, heaps, count)
        rows = [(query, -vec_id, -score) for query, heap in heaps.items() for score, vec_id in heap]
        ids = np.array([row[:2] for row in rows], np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([pa.array(ids[:, 0]), pa.array(ids[:, 1]),
                                          pa.array([row[2] for row in rows], pa.float64())],
                                         names=["query_id", "vec_id", "score"])
    return run


def _merge(queries: Coded, tile: Coded, heaps: dict[int, list[tuple[float, int]]], count: int) -> None:
    """Put the tile's vectors that may be among the nearest into the heaps, farthest first."""
    low, high = tile_bounds(queries, tile)
    own = queries.ids[:, None] == tile.ids
    low[own] = high[own] = np.inf
    worst = np.array([-heaps[q][0][0] if len(heaps.get(q, ())) == count else np.inf for q in queries.ids.tolist()])
    if high.shape[1] > count:
        worst = np.minimum(worst, np.partition(high, count - 1, axis=1)[:, count - 1])
    q, v = np.nonzero((low <= worst[:, None]) & ~own)
    for part in range(0, len(q), 100_000):
        a, b = q[part:part + 100_000], v[part:part + 100_000]
        scores = np.sqrt(((queries.vectors[a] - tile.vectors[b]) ** 2).sum(axis=1))
        for query, vec_id, score in zip(queries.ids[a].tolist(), tile.ids[b].tolist(), scores.tolist()):
            heap = heaps.setdefault(query, [])
            if len(heap) < count:
                heapq.heappush(heap, (-score, -vec_id))
            elif (-score, -vec_id) > heap[0]:
                heapq.heapreplace(heap, (-score, -vec_id))


def nearest(vectors: DataFrame, queries: DataFrame, count: int = 10) -> DataFrame:
    """The ``count`` nearest vectors of each query: query_id, rank from 1, vec_id and the Euclidean distance.

    Both tables have vec_id and embedding. The result is exact; equal distances rank by the smaller vec_id. A row
    isn't its own neighbour. Vectors that are null, empty or zero or hold null or non-finite components take no
    part, nor do rows with a null vec_id, and only vectors of one length are compared. A repeated query row counts
    once, a repeated vector as often as it occurs. The queries are read in blocks of a fixed size, and each block
    is one pass over the vectors.
    """
    def clean(rows: DataFrame) -> DataFrame:
        return rows.filter("vec_id is not null").filter(usable("embedding")).select(
            F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("vector"))

    vectors, queries = clean(vectors), clean(queries).dropDuplicates(["id"])
    spark = vectors.sparkSession
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    found = None
    for block in range(blocks):
        own = queries.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow()
        shared = spark.sparkContext.broadcast(
            [coded for batch in own.combine_chunks().to_batches() for coded in _by_length(batch)])
        part = vectors.mapInArrow(_search(shared, count), "query_id bigint, vec_id bigint, score double")
        found = part if found is None else found.union(part)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest(vectors, vectors.filter("vec_id % 100 = 0"))
