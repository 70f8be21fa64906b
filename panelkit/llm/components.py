"""Connected components of a graph that is too large for one machine.

Large-star and small-star steps alternate: the first links every neighbour
above a node to the smallest node around it, the second does so for the
neighbours below.  Both keep the components and shorten all paths, so after a
number of rounds that grows with the logarithm of the graph every node is
linked to the smallest node of its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """One star step over edges ``(a, b)`` with ``a > b``.

    The smallest neighbour is joined back instead of collecting neighbours, so a node
    with very many links is an ordinary skewed join.
    """
    down = edges.select(F.col("a").alias("node"), F.col("b").alias("near"))
    seen = down.unionByName(edges.select(F.col("b").alias("node"), F.col("a").alias("near"))) if large else down
    least = seen.groupBy("node").agg(F.min("near").alias("least")) \
        .withColumn("least", F.least("node", "least"))
    if large:
        moved = seen.where("near > node").join(least, "node").select(F.col("near").alias("a"), F.col("least").alias("b"))
    else:
        moved = seen.join(least, "node").select(F.col("near").alias("a"), F.col("least").alias("b")) \
            .unionByName(least.select(F.col("node").alias("a"), F.col("least").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame, work_dir: str) -> DataFrame:
    """``(id, component_id)`` of every id in ``links(a, b)``: the smallest id it can reach.

    Links may repeat, run both ways or join an id to itself; null ends are ignored.
    Every round is written under ``work_dir``, so a lost executor costs no earlier round.
    """
    spark = links.sparkSession
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")) \
        .where("a <> b").distinct()
    before, step = None, 0
    while True:
        seen = Observation()
        path = f"{work_dir}/stars-{step}"
        _star(_star(edges, large=True), large=False).observe(
            seen, F.count(F.lit(1)).alias("n"),
            F.expr("coalesce(bit_xor(xxhash64(a, b)), 0L)").alias("digest")).write.parquet(path)
        edges = spark.read.schema("a long, b long").parquet(path)
        if seen.get == before or not seen.get["n"]:
            break
        before, step = seen.get, step + 1
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id")).unionByName(roots)
