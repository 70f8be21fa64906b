"""Nearest vectors by the order in which they see a set of pivots.

Every vector is represented by its nearest pivots, nearest first.  Similar
vectors see the pivots in a similar order, so the sum of the differences in
position (the footrule distance) ranks candidates without touching their
components.  A block of vectors keeps one inverted file per pivot: who has it
among its nearest, and at which position.  A query adds up the files of its own
pivots, the best-ranked share of the block is compared exactly, and the best of
all blocks are merged.

Queries meet vectors block by block, both of bounded size.  The share is measured: in every
block it is wide enough for the true neighbours of some of the queries, so recall holds in
many dimensions and without any structure too.

Defined results: vectors that are null, zero, hold null or non-finite components or do not have
the commonest length take no part, nor do null ids; rows that repeat an id are one candidate each but never their own
neighbours; equal scores go by the smaller id; an empty table gives an empty result.  Only the
columns named are read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.llm.batches import DOUBLE, LONG
from panelkit.session import ship_package

PIVOTS = 256             # the vectors with the least hashed ids
NEAREST_PIVOTS = 96      # posted for every vector
RERANKED = 0.1           # share of a block that is compared exactly
LEAST_RERANKED = 200
CHECKED = 16             # queries of a block that are also compared with all of it
AIMED_RECALL, WIDER = 0.97, 1.2   # the share grows until it holds this many of their neighbours, and some more
BLOCK, QUERY_BLOCK = 8192, 4096

FOUND = "query_id long, vec_id long, score double"


def usable(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(id, vector)`` of the rows whose vector has a direction."""
    named = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    return of_common_length(named.where(F.col("id").isNotNull() & has_direction("vector")), "vector")


def of_common_length(rows: DataFrame, name: str) -> DataFrame:
    """The rows whose array ``name`` has the length that most have, the smaller on a tie."""
    common = rows.groupBy(F.size(name).alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.where(F.size(name) == (common["length"] if common else 0))


def has_direction(name: str) -> Column:
    """Whether every component is a finite number and one of them is not zero."""
    return F.forall(name, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) \
        & F.exists(name, lambda x: x != 0)


def matrix_of(column: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long vectors as a matrix."""
    values = column.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def directions(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length one; scaled first, so that squares neither overflow nor vanish."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def pivot_positions(vectors: np.ndarray, pivots: np.ndarray, nearest: int) -> np.ndarray:
    """The ``nearest`` pivots of each vector, nearest first."""
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :nearest]


class PivotFiles:
    """Inverted files of one block: for every pivot, the vectors near it and its position for each."""

    def __init__(self, orders: np.ndarray, n_pivots: int):
        n, self._nearest = orders.shape
        self._n = n
        pivot = orders.ravel()
        by_pivot = np.argsort(pivot, kind="stable")
        self._vector = (by_pivot // self._nearest).astype(np.int32)
        self._position = (by_pivot % self._nearest).astype(np.int32)
        self._starts = np.searchsorted(pivot[by_pivot], np.arange(n_pivots + 1))

    def footrule(self, order: np.ndarray) -> np.ndarray:
        """Distance of every vector from a query; a pivot that one of them lacks counts as just past the last."""
        k = self._nearest
        total = np.full(self._n, k * (k + 1), np.int32)
        for place, pivot in enumerate(order.tolist()):
            low, high = self._starts[pivot], self._starts[pivot + 1]
            at = self._position[low:high]
            total[self._vector[low:high]] += np.abs(at - place) - (k - at) - (k - place)
        return total


def nearest_in_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                     pivots: np.ndarray, k: int) -> tuple[list, list, list]:
    """The best ``k`` of a block for each query: query ids, vector ids, cosines."""
    nearest = min(NEAREST_PIVOTS, len(pivots))
    files = PivotFiles(pivot_positions(vectors, pivots, nearest), len(pivots))
    most = max(LEAST_RERANKED, int(RERANKED * len(ids)))
    orders = pivot_positions(queries, pivots, nearest)
    # how far down the footrule order the true neighbours of some queries lie
    places = []
    for i in np.unique(np.linspace(0, len(queries) - 1, CHECKED).astype(int)):
        near = np.where(ids == query_ids[i], -2.0, vectors @ queries[i])
        distance = files.footrule(orders[i])
        true = distance[np.argpartition(-near, min(k, len(ids)) - 1)[:k]]
        places += np.searchsorted(np.sort(distance), true, side="right").tolist()
    most = max(most, int(WIDER * np.quantile(places, AIMED_RECALL)))
    out: tuple[list, list, list] = ([], [], [])
    for query_id, query, order in zip(query_ids.tolist(), queries, orders, strict=True):
        distance = files.footrule(order)
        some = np.flatnonzero(distance <= np.partition(distance, most - 1)[most - 1]) if most < len(ids) \
            else np.arange(len(ids))
        some = some[ids[some] != query_id]
        scores = (vectors[some] * query).sum(axis=1)
        best = np.lexsort((ids[some], -scores))[:k]
        out[0].extend([query_id] * len(best))
        out[1].extend(ids[some][best].tolist())
        out[2].extend(scores[best].tolist())
    return out


def search(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest vectors by cosine of every query row.

    ``is_query`` is a condition on the column ``id``.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    known = usable(vectors, id_col, vector_col)
    chosen = known.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).collect()
    if not chosen:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    pivots = directions(np.array([r["vector"] for r in chosen]))
    n, n_queries = known.count(), known.where(is_query).count()
    blocks, query_blocks = -(-n // BLOCK), max(1, -(-n_queries // QUERY_BLOCK))

    def look(table: pa.Table, queries: pa.Table) -> pa.Table:
        found = ([], [], [])
        if len(table) and len(queries):
            found = nearest_in_block(table["id"].to_numpy(), directions(matrix_of(table["vector"])),
                                     queries["id"].to_numpy(), directions(matrix_of(queries["vector"])), pivots, k)
        return pa.table({"query_id": pa.array(found[0], LONG), "vec_id": pa.array(found[1], LONG),
                         "score": pa.array(found[2], DOUBLE)})

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    placed = known.select("*", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int").alias("block")) \
        .select("*", every(query_blocks).alias("part"))
    asked = known.where(is_query).dropDuplicates(["id"]) \
        .select("*", F.pmod(F.xxhash64("id", F.lit(2)), F.lit(query_blocks)).cast("int").alias("part")) \
        .select("*", every(blocks).alias("block"))
    found = placed.groupBy("block", "part").cogroup(asked.groupBy("block", "part")).applyInArrow(look, FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
