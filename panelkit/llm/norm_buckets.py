"""Ranked lexical search: the highest-scoring documents of a corpus for every query text.

Terms are runs of letters and digits, and of any characters beyond ASCII; only A-Z are lower-cased.  With
``N`` documents that have a term, ``L`` terms in all of them, ``df`` documents with a
term, and ``tf`` and ``n`` for its count and all terms in one document::

    w = floor(1000 ln((2 N + 2) / (2 df + 1)))        m = 50 + (50 n N) div L
    score = sum over the query's terms of  w * ((10^9 tf) div (1000 tf + 20 m))

A score is an inner product: the query's vector holds ``sqrt(w)``, the document's impact
vector ``sqrt(w) * impact``.  As in LEMP, impact vectors are put in order of length and
dealt into buckets of similar length.  Against the score that a document must beat,

1. the Cauchy-Schwarz inequality passes over all vectors that are too short,
2. the exact part of a few rare terms plus Cauchy-Schwarz for the rest passes over most others,
3. what survives is scored exactly in whole numbers.

The longest vectors are searched first.  Their scores are what the rest must beat from
the start, and each task raises that mark as it finds better ones.  No document can be
missed: both bounds hold for every score, and a document is only passed over if it cannot
reach the mark.

Texts are read once; afterwards only the counts of the queries' terms travel.  Queries
are taken in blocks of bounded size, so there may be any number of them.

Defined results: null texts have no terms.  Documents with a null id count in the statistics
but are never returned; rows that repeat an id are documents of their own.  Queries repeated
with id and text are answered once; a null query id is an id like any other.  Documents with score 0 are left out,
so a query may have fewer rows or none.  Equal scores are ranked by ascending id.  Other columns
are not read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.llm.batches import BYTES, DOUBLE, INT, LONG, batch
from panelkit.plans.tables import publish
from panelkit.session import kernel_partitions, ship_package

BLOCK_TERMS = 200_000     # terms of the queries searched in one pass over the counts
FOCUS = 6                 # rare terms of a query whose part of the score is computed first
FIRST_SHARE = 0.02        # the longest impact vectors, which set the first marks
AT_ONCE = 8192            # documents compared at once
SLACK = 1 + 1e-9          # rounding of lengths never costs a document

_SEPARATE = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))

COUNTS = "doc_id long, n long, terms binary, counts binary"
VECTORS = "doc_id long, length double, terms binary, impacts binary"
FOUND = "query int, doc_id long, score long"


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order."""
    return text.encode("utf-8", "replace").translate(_SEPARATE).split() if text else []


def count_terms(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """Every document's number of terms, and how often it has each term of the vocabulary."""
    def count(batches):
        number = {term: i for i, term in enumerate(vocabulary)}
        for rows in batches:
            sizes, terms, counts = [], [], []
            for text in rows["text"].to_pylist():
                words = terms_of(text)
                known = np.fromiter((number.get(w, -1) for w in words), np.int32, len(words))
                found, times = np.unique(known[known >= 0], return_counts=True)
                sizes.append(len(words))
                terms.append(found.astype(np.int32).tobytes())
                counts.append(times.astype(np.int32).tobytes())
            yield batch(doc_id=(LONG, rows["doc_id"]), n=(LONG, sizes), terms=(BYTES, terms), counts=(BYTES, counts))

    return docs.mapInArrow(count, COUNTS)


def term_weights(counts: DataFrame, size: int) -> tuple[int, int, np.ndarray]:
    """``N``, ``L`` and the weight of every vocabulary term."""
    def add(batches):
        total = np.zeros(size, np.int64)
        for rows in batches:
            for terms in rows["terms"].to_pylist():
                total[np.frombuffer(terms, np.int32)] += 1
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"term": pa.array(seen, INT), "df": pa.array(total[seen], LONG)})

    total = counts.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    df = np.zeros(size, np.int64)
    for row in counts.select("terms").mapInArrow(add, "term int, df long").groupBy("term").agg(F.sum("df").alias("df")) \
            .toLocalIterator():
        df[row.term] = row.df
    weights = [math.floor(1000 * math.log((2 * total[0] + 2) / (2 * int(d) + 1))) for d in df]
    return total[0], total[1], np.array(weights, np.int64)


def impact_vectors(counts: DataFrame, n_docs: int, n_terms: int, weights: np.ndarray) -> DataFrame:
    """The impact of every vocabulary term in every document, and the length of the weighted vector."""
    def weigh(batches):
        for rows in batches:
            lengths, impacts = [], []
            for n, terms, times in zip(rows["n"].to_pylist(), rows["terms"].to_pylist(), rows["counts"].to_pylist(), strict=True):
                tf = np.frombuffer(times, np.int32).astype(np.int64)
                impact = 1_000_000_000 * tf // (1000 * tf + 20 * (50 + 50 * n * n_docs // n_terms))
                lengths.append(math.sqrt(float(weights[np.frombuffer(terms, np.int32)] @ (impact.astype(float) ** 2))))
                impacts.append(impact.astype(np.int32).tobytes())
            yield batch(doc_id=(LONG, rows["doc_id"]), length=(DOUBLE, lengths), terms=(BYTES, rows["terms"]), impacts=(BYTES, impacts))

    return counts.where("doc_id is not null and length(terms) > 0").mapInArrow(weigh, VECTORS)


class _Bucket:
    """Impact vectors of similar length, longest first, with their entries by term."""

    def __init__(self, rows: pd.DataFrame):
        rows = rows.sort_values("length", ascending=False)
        self.ids, self.length = rows["doc_id"].to_numpy(), rows["length"].to_numpy()
        terms = np.frombuffer(b"".join(rows["terms"]), np.int32)
        place = np.repeat(np.arange(len(rows), dtype=np.int32), [len(t) // 4 for t in rows["terms"]])
        order = np.argsort(terms, kind="stable")
        self.place, self.impact = place[order], np.frombuffer(b"".join(rows["impacts"]), np.int32)[order].astype(np.int64)
        known, starts = np.unique(terms[order], return_index=True)
        self.span = dict(zip(known.tolist(), zip(starts.tolist(), [*starts[1:].tolist(), len(order)], strict=True), strict=True))

    def entries(self, term: int, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and impacts of a term among the ``size`` longest vectors."""
        low, high = self.span.get(term, (0, 0))
        high = low + int(np.searchsorted(self.place[low:high], size))
        return self.place[low:high], self.impact[low:high]

    def search(self, terms: np.ndarray, weights: np.ndarray, mark: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and exact scores of all documents that reach ``mark``; ``terms`` go from rare to common."""
        w = weights[terms]
        reach = math.sqrt(float(w.sum())) * self.length * SLACK
        size = int(np.searchsorted(-reach, -mark, side="right"))  # shorter vectors cannot reach the mark
        score, part = np.zeros(size, np.int64), np.zeros(size)
        for i, term in enumerate(terms.tolist()):
            if i == FOCUS:
                rest = np.sqrt(np.maximum(self.length[:size] ** 2 * SLACK - part, 0.0))
                able = score + math.sqrt(float(w[i:].sum())) * rest * SLACK >= mark
                if not able.any():
                    return self.ids[:0], score[:0]
            place, impact = self.entries(term, size)
            if i >= FOCUS:
                alive = able[place]
                place, impact = place[alive], impact[alive]
            else:
                part[place] += float(w[i]) * impact.astype(float) ** 2
            score[place] += w[i] * impact
        hits = np.flatnonzero((score >= max(mark, 1)) & (able if len(terms) > FOCUS else True))
        return self.ids[hits], score[hits]


def best_documents(vectors: DataFrame, queries: list[np.ndarray], weights: np.ndarray, marks: np.ndarray, top: int) -> DataFrame:
    """``(query, doc_id, score)``: for each query the ``top`` best of every part of ``vectors``, if they reach its mark."""
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
        for rows in batches:
            for at in range(0, len(rows), AT_ONCE):
                bucket = _Bucket(rows.iloc[at:at + AT_ONCE])
                for q, terms in enumerate(queries):
                    ids, scores = best[q]
                    mark = max(int(marks[q]), int(scores[top - 1]) if len(scores) >= top else 0)
                    found = bucket.search(terms, weights, mark)
                    if len(found[0]):
                        ids, scores = np.concatenate([ids, found[0]]), np.concatenate([scores, found[1]])
                        order = np.lexsort((ids, -scores))[:top]
                        best[q] = ids[order], scores[order]
        for q, (ids, scores) in enumerate(best):
            if len(ids):
                yield pd.DataFrame({"query": q, "doc_id": ids, "score": scores})

    found = vectors.mapInPandas(search, FOUND)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _blocks(queries: DataFrame) -> Iterator[list[tuple[int, list[bytes]]]]:
    """The queries with their distinct terms, in blocks of about :data:`BLOCK_TERMS` terms."""
    block, size = [], 0
    for row in queries.dropDuplicates(["item_id", "text"]).toLocalIterator():
        terms = sorted(set(terms_of(row.text)))
        if not terms:
            continue
        block.append((row.item_id, terms))
        size += len(terms)
        if size >= BLOCK_TERMS:
            yield block
            block, size = [], 0
    if block:
        yield block


def rank_documents(docs: DataFrame, queries: DataFrame, work_dir: str, top: int = 50, id_col: str = "doc_id",
                   text_col: str = "text", query_id_col: str = "item_id", query_col: str = "text") -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``top`` documents of every query, best first."""
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    asked = queries.select(F.col(query_id_col).cast("long").alias("item_id"), F.col(query_col).cast("string").alias("text"))
    ranked = []
    for step, block in enumerate(_blocks(asked)):
        folder = f"{work_dir}/block-{step}"
        vocabulary = sorted({t for _, terms in block for t in terms})
        count_terms(texts, vocabulary).write.parquet(f"{folder}/counts")
        counts = spark.read.parquet(f"{folder}/counts")
        n_docs, n_terms, weights = term_weights(counts, len(vocabulary))
        if not n_docs:
            break
        # the id takes part in the order, so that very many equal documents can be split
        impact_vectors(counts, n_docs, n_terms, weights) \
            .repartitionByRange(kernel_partitions(spark), F.desc("length"), "doc_id").write.parquet(f"{folder}/vectors")
        vectors = spark.read.parquet(f"{folder}/vectors")
        number = {t: i for i, t in enumerate(vocabulary)}
        rare_first = [sorted((number[t] for t in terms), key=lambda i: -weights[i]) for _, terms in block]
        sought = [np.array(terms, np.int32) for terms in rare_first]
        cut = vectors.agg(F.percentile_approx("length", 1 - FIRST_SHARE).alias("cut")).first()["cut"]
        first = best_documents(vectors.where(F.col("length") >= F.lit(cut)), sought, weights, np.zeros(len(block), np.int64), top)
        marks = np.zeros(len(block), np.int64)
        for row in first.where(F.col("rank") == top).collect():
            marks[row["query"]] = row["score"]
        ids = F.array(*(F.lit(item).cast("long") for item, _ in block))
        ranked.append(publish(best_documents(vectors, sought, weights, marks, top).select(
            F.get(ids, F.col("query")).alias("item_id"), "rank", "doc_id", "score"), f"{folder}/ranked"))
    nothing = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, ranked, nothing)
