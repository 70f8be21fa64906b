"""Whitening of embeddings: principal components of unit variance, from exact statistics.

Entries are rounded down to multiples of ``1 / scale``, so sums and products are whole
numbers.  Each task adds up its vectors' products, Spark adds up the tasks' sums, and
the scatter matrix ``n * sum x x' - S S'`` (``n^2`` times the covariance) is exact however
the rows are dealt.  Only this matrix, a few thousand numbers, reaches the driver.
Its spectrum comes from :mod:`panelkit.llm.exact_spectrum`: one task per share of the
primes, then one per share of the components.  The components therefore do not depend on
the order of rows or on the machine.

Defined results: vectors that are null or empty, hold null or non-finite entries or entries
beyond 2^52 once scaled, or do not have the commonest length take no part and have no
row.  Repeated rows count each time.  A component without variance cannot have unit
variance and is left out, so equal vectors, or a single one, give no rows.  A null id is
returned as it is.  A deviation too large for 64 bits is null.  Other columns are not read.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm import exact_spectrum as exact
from panelkit.llm.permutation_index import of_common_length
from panelkit.session import kernel_partitions, ship_package

AT_ONCE = 1024     # vectors multiplied at once: sums of as many products of 26-bit numbers fit 64 bits
HALF = 26

SUMS = "i int, j int, total decimal(38,0)"
WHITE = "id long, deviation long, whitened array<double>"


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``(id, x)``: scaled and rounded entries of the vectors that take part."""
    entries = F.transform(F.col(vector_col), lambda c: F.floor(c.cast("double") * scale))
    fine = F.forall(F.col(vector_col), lambda c: F.coalesce(F.abs(c.cast("double")) < float(2 ** (2 * HALF) // scale), F.lit(False)))
    rows = vectors.where(F.col(vector_col).isNotNull() & (F.size(vector_col) > 0) & fine) \
        .select(F.col(id_col).cast("long").alias("id"), entries.alias("x"))
    return of_common_length(rows, "x")


def _products(x: np.ndarray) -> np.ndarray:
    """``x' x`` in whole numbers of any size."""
    low = x & ((1 << HALF) - 1)
    high = (x - low) >> HALF
    total = (low.T @ low).astype(object)
    if high.any():
        mixed = (high.T @ low).astype(object)
        total = total + ((mixed + mixed.T) << HALF) + ((high.T @ high).astype(object) << (2 * HALF))
    return total


def scatter(rows: DataFrame) -> tuple[int, list[int], np.ndarray]:
    """Number of vectors, sum of each dimension, and ``n * sum x x' - S S'``, all exact."""
    def add(batches):
        n, sums, products = 0, 0, 0
        for rows_ in batches:
            x = np.array(rows_["x"].tolist(), dtype=np.int64).reshape(len(rows_), -1)
            for part in (x[at:at + AT_ONCE] for at in range(0, len(x), AT_ONCE)):
                n, sums, products = n + len(part), sums + part.sum(axis=0).astype(object), products + _products(part)
        if n:
            i, j = np.triu_indices(len(sums))
            yield pd.DataFrame({"i": [-1, *[-1] * len(sums), *i], "j": [-1, *range(len(sums)), *j],
                                "total": [Decimal(int(v)) for v in (n, *sums, *products[i, j])]})

    totals = {(r.i, r.j): int(r.total) for r in
              rows.select("x").mapInPandas(add, SUMS).groupBy("i", "j").agg(F.sum("total").alias("total")).collect()}
    n, d = totals.get((-1, -1), 0), max((j for _, j in totals), default=-1) + 1
    sums = [totals[-1, j] for j in range(d)]
    whole = np.array([[n * totals[min(i, j), max(i, j)] - sums[i] * sums[j] for j in range(d)] for i in range(d)],
                     dtype=object).reshape(d, d)
    return n, sums, whole


def principal_components(spark, matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues above 0, at most ``most``, and their unit eigenvectors, one per column."""
    d, tasks = len(matrix), kernel_partitions(spark)
    primes = exact.primes_below(1 << 31, exact.coefficient_bits(matrix) // 30 + 1)

    def reduce(batches):
        for rows in batches:
            yield pd.DataFrame([(primes[i], exact.polynomial_modulo(matrix, primes[i])) for i in rows["id"]],
                               columns=["prime", "residues"])

    residues = spark.range(0, len(primes), 1, tasks).mapInPandas(reduce, "prime long, residues array<long>").collect()
    polynomial = exact.combine_residues({r.prime: r.residues for r in residues})

    def solve(batches):
        for rows in batches:
            out = []
            for rank in (int(i) for i in rows["id"]):
                root, place, size = exact.root_of_rank(polynomial, rank)
                if root > 0:
                    vector = exact.null_space(matrix, root, size)[:, place]
                    out.append((rank, root / 2 ** exact.BITS, vector.tolist()))
            yield pd.DataFrame(out, columns=["rank", "value", "vector"])

    found = sorted(spark.range(1, min(most, d) + 1, 1, tasks)
                   .mapInPandas(solve, "rank int, value double, vector array<double>").collect(), key=lambda r: r["rank"])
    return np.array([r.value for r in found]), np.array([r.vector for r in found]).reshape(len(found), d).T


def whiten(vectors: DataFrame, work_dir: str, id_col: str = "vec_id", vector_col: str = "embedding",
           scale: int = 64, most: int = 32) -> tuple[DataFrame, dict]:
    """``(id, deviation, whitened)`` of every vector that takes part, and the fit.

    ``whitened`` holds the vector's components, largest variance first.  ``deviation`` is the
    squared distance from the mean times ``n^2``, in scaled units.  The fit gives ``n``,
    ``explained`` (each component's share of the variance) and ``identity_error``, the largest
    difference between the covariance of the whitened rows, as written, and the identity.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = usable_vectors(vectors, id_col, vector_col, scale)
    n, sums, matrix = scatter(rows)
    values, basis = principal_components(spark, matrix, most) if n else (np.zeros(0), np.zeros((0, 0)))
    mean, to_white = np.array([s / n for s in sums]), basis * (n / np.sqrt(values))

    def project(batches):
        for rows_ in batches:
            x = np.array(rows_["x"].tolist(), dtype=np.int64).reshape(len(rows_), -1)
            apart = x.astype(object) * n - np.array(sums, dtype=object) if _wide(x, n, sums) else x * n - np.array(sums, np.int64)
            far = [int(v) if v < 2 ** 63 else None for v in (apart * apart).sum(axis=1)]
            yield pd.DataFrame({"id": rows_["id"], "deviation": pd.array(far, dtype="Int64"),
                                "whitened": list((x - mean) @ to_white)})

    rows.mapInPandas(project, WHITE).write.parquet(f"{work_dir}/whitened")
    written = spark.read.parquet(f"{work_dir}/whitened")
    fit = {"n": n, "explained": [], "identity_error": None}
    if len(values):
        trace = int(sum(matrix[i, i] for i in range(len(matrix))))
        fit = {"n": n, "explained": (values / trace).tolist(), "identity_error": identity_error(written, len(values), n)}
    return written, fit


def _wide(x: np.ndarray, n: int, sums: list[int]) -> bool:
    """Whether squared distances from the mean may need more than 63 bits."""
    largest = max(int(np.abs(x).max(initial=0)) * n, max(map(abs, sums), default=0))
    return 4 * largest * largest * max(len(sums), 1) >= 2 ** 63


def identity_error(whitened: DataFrame, size: int, n: int) -> float:
    """The largest entry, sign aside, of the whitened rows' covariance less the identity."""
    def add(batches):
        total = np.zeros((size + 1, size + 1))
        for rows in batches:
            x = np.column_stack([np.ones(len(rows)), np.array(rows["whitened"].tolist()).reshape(len(rows), size)])
            total += x.T @ x
        i, j = np.indices(total.shape)
        yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "total": total.ravel()})

    total = np.zeros((size + 1, size + 1))
    for r in whitened.select("whitened").mapInPandas(add, "i int, j int, total double") \
            .groupBy("i", "j").agg(F.sum("total").alias("total")).collect():
        total[r.i, r.j] = r.total / n
    return float(np.abs(total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:]) - np.eye(size)).max())
