"""Near-duplicate documents: MinHash bands, checked links, components.

A document is the set of its word shingles.  Its sketch holds the minima of
many universal hash functions over that set; documents whose minima agree in
a whole band meet in a bucket.  Documents with equal sets are first reduced to
one of them.  A bucket is never expanded into all its pairs: its members stand in
a random order and each meets the next, which holds most groups together.  Where a
bucket still has more than one component, those outside its largest one are compared
with all others block by block, and only similar pairs leave a block.  Links are
confirmed on the full shingle sets.  Components come from alternating star steps.

The comparison by blocks is the one step whose time can grow with the square of a
group: it takes place among texts that are alike but mostly below the threshold.

With 30 bands of 5 rows a pair at similarity 0.85 meets with probability
1 - 2e-8, at 0.8 with 1 - 7e-6.

Defined results: a document without text or words has no shingles, links with
nothing and is kept; one with fewer words than a shingle has its whole word
sequence as its only shingle; rows with a null id are returned, kept, with a null
component; rows that repeat an id each keep their row and share the smallest component.  Only the columns named
are read.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.llm.batches import BYTES, FLAG, LONG, batch, in_parts
from panelkit.llm.components import connected_components
from panelkit.llm.words import WordHashes, mixed, sequence_hashes
from panelkit.plans.tables import publish
from panelkit.session import ship_package

BANDS, ROWS = 30, 5
MINIMA = BANDS * ROWS
SLACK = 0.15  # over four standard deviations of the similarity that a sketch estimates

BLOCK_SETS, BLOCK_SHINGLES = 1024, 1_000_000  # compared with as many others at a time
PARTS = 16    # of a group while its members learn their blocks

SKETCHES = "doc_id long, n_shingles long, same binary, sketch binary, bands array<long>"


@lru_cache(maxsize=1)
def _functions() -> tuple[np.ndarray, np.ndarray]:
    """Multiplier and addend of every universal hash function."""
    random = np.random.default_rng(20240229)
    return (random.integers(0, 2**64, MINIMA, np.uint64) | np.uint64(1),
            random.integers(0, 2**64, MINIMA, np.uint64))


def lower_words(text: str | None) -> list[bytes]:
    """A text's words with A-Z in lower case; other letters stay as they are."""
    return [] if text is None else text.encode("utf-8", "replace").lower().split()


def shingle_hashes(hashes: np.ndarray, words: int) -> np.ndarray:
    """The distinct shingles of a word sequence, as hashes."""
    length = min(words, len(hashes))
    return np.unique(sequence_hashes(hashes, length)) if length else hashes


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of every hash function (upper 32 bits of a*x + b) over a set."""
    a, b = _functions()
    least = np.full(MINIMA, 2**64 - 1, np.uint64)
    for at in range(0, len(shingles), 1024):
        values = shingles[at:at + 1024, None] * a
        values += b
        np.minimum(least, values.min(axis=0), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    def sketch(batches):
        known, band_no = WordHashes(), np.arange(BANDS, dtype=np.uint64)
        for rows in in_parts(batches):
            n, same, sketches, bands = [], [], bytearray(), bytearray()
            for text in rows["text"].to_pylist():
                shingles = shingle_hashes(known.of(lower_words(text)), words)
                n.append(len(shingles))
                same.append(np.array([shingles.sum(), mixed(shingles ^ np.uint64(77)).sum(), len(shingles)],
                                     np.uint64).tobytes())
                least = minima(shingles)
                sketches += least.astype(np.uint8).tobytes()
                keys = mixed(least.reshape(BANDS, ROWS)[:, 0].astype(np.uint64) + band_no * np.uint64(2**32))
                for i in range(1, ROWS):
                    keys = mixed(keys + least.reshape(BANDS, ROWS)[:, i])
                bands += keys.tobytes()
            sizes = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * BANDS)
            lists = pa.ListArray.from_arrays(sizes, pa.array(np.frombuffer(bands, np.int64)))
            yield batch(doc_id=(LONG, rows["doc_id"]), n_shingles=(LONG, n), same=(BYTES, same),
                        sketch=(BYTES, [bytes(sketches[i:i + MINIMA]) for i in range(0, len(sketches), MINIMA)]),
                        bands=(lists.type, lists))

    return docs.mapInArrow(sketch, SKETCHES)


def _similar_sketches(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` whose sketches agree about as often as their sets would, with that share."""
    least = percent / 100 - SLACK

    def compare(batches):
        for rows in batches:
            left, right = (np.frombuffer(b"".join(rows[c].to_pylist()), np.uint8).reshape(-1, MINIMA)
                           for c in ("sketch_a", "sketch_b"))
            share = (left == right).mean(axis=1)
            passed = pa.array(share >= least)
            yield batch(a=(LONG, rows["a"].filter(passed)), b=(LONG, rows["b"].filter(passed)),
                        share=(pa.float64(), share[share >= least]))

    of = sketches.select("doc_id", "sketch")
    joined = (pairs.join(of.toDF("a", "sketch_a"), "a").join(of.toDF("b", "sketch_b"), "b"))
    return joined.select("a", "b", "sketch_a", "sketch_b").mapInArrow(compare, "a long, b long, share double")


def similar_sets(left: str, right: str, words: int, percent: int) -> bool:
    """Whether two texts' full shingle sets share at least ``percent`` of their union."""
    sets = []
    for text in (left, right):
        found = lower_words(text)
        k = min(words, len(found))
        sets.append(set(zip(*(found[i:] for i in range(k)), strict=False)))
    both = len(sets[0] & sets[1])
    return both > 0 and 100 * both >= percent * (len(sets[0]) + len(sets[1]) - both)


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    def confirm(batches):
        for rows in in_parts(batches):
            good = [similar_sets(x, y, words, percent) for x, y in
                    zip(rows["text_a"].to_pylist(), rows["text_b"].to_pylist(), strict=True)]
            yield batch(a=(LONG, rows["a"]), b=(LONG, rows["b"]), linked=(FLAG, good))

    joined = pairs.select("a", "b").join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return joined.select("a", "b", "text_a", "text_b").mapInArrow(confirm, "a long, b long, linked boolean")


def _neighbours(buckets: DataFrame) -> DataFrame:
    """Pairs of members that are next to each other in a bucket."""
    nexts = buckets.where("place < size").select("bucket", F.col("id").alias("a"), (F.col("place") + 1).alias("place"))
    met = nexts.join(buckets.select("bucket", "place", F.col("id").alias("b")), ["bucket", "place"])
    return met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _unsettled(buckets: DataFrame, of: DataFrame) -> DataFrame:
    """``(id, component_id, asks, first)`` of the members of buckets that hold several components.

    Two members in different components cannot both be in a bucket's largest one, so
    only those outside it ask for partners.  ``first`` is the bucket's smallest member.
    """
    named = buckets.where("size > 2").join(of, "id", "left") \
        .withColumn("component_id", F.coalesce("component_id", "id"))
    parts = named.groupBy("bucket", "component_id").agg(F.count("*").alias("n"), F.min("id").alias("first")) \
        .groupBy("bucket").agg(F.max(F.struct("n", "component_id")).alias("largest"), F.min("first").alias("first"),
                               F.count("*").alias("parts")).where("parts > 1")
    return named.join(parts, "bucket").select(
        "id", "component_id", (F.col("component_id") != F.col("largest.component_id")).alias("asks"), "first")


def _shingle_sets(texts: DataFrame, words: int) -> DataFrame:
    def sets_of(batches):
        known = WordHashes()
        for rows in in_parts(batches):
            sets = [shingle_hashes(known.of(lower_words(t)), words) for t in rows["text"].to_pylist()]
            yield batch(id=(LONG, rows["doc_id"]), n=(LONG, [len(x) for x in sets]), shingles=(BYTES, [x.tobytes() for x in sets]))

    return texts.select("doc_id", "text").mapInArrow(sets_of, "id long, n long, shingles binary")


def _cells(members: DataFrame, percent: int) -> DataFrame:
    """Members dealt into cells in which every asking one meets all that could be similar.

    Sets of similar size meet: a size class is so wide that partners are at most one class
    apart.  Both sides of a class are cut into blocks of bounded size, and a cell holds one block of
    each, so a very large group becomes many cells and never one large task.
    """
    wide = -np.log((percent - 0.5) / 100)
    sized = members.withColumn("class", F.floor(F.log("n") / wide))
    asking = sized.where("asks")
    asked = sized.withColumn("class", F.explode(F.array(*(F.col("class") + i for i in (-1, 0, 1))))) \
        .withColumn("asks", F.lit(False))

    def blocks(side: DataFrame, name: str) -> DataFrame:
        return side.groupBy("cluster", "class").agg(
            F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("n") / BLOCK_SHINGLES)).alias(name))

    # joined in parts: else a group's members would meet in one task, and Spark would compare all its cells there
    grid = blocks(asking, "rows").join(blocks(asked, "columns"), ["cluster", "class"]) \
        .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long"))))

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        placed = side.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(PARTS))).join(grid, ["cluster", "class", "part"])
        return placed.select("cluster", "class", "id", "component_id", "asks", "shingles",
                             F.pmod(F.xxhash64("id"), own).alias(own[:-1]),
                             F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(other[:-1]))

    return dealt(asking, "rows", "columns").unionByName(dealt(asked, "columns", "rows"))


def similar_in_cell(cell: pa.Table, percent: int) -> pa.Table:
    """For every asking set the most similar partner in each other component, if similar enough."""
    asks = cell["asks"].to_numpy()
    ids, component = cell["id"].to_numpy(), cell["component_id"].to_numpy()
    sets = [np.frombuffer(x, np.uint64) for x in cell["shingles"].to_pylist()]
    ends = np.cumsum([len(x) for x in sets])
    codes = np.split(np.unique(np.concatenate(sets), return_inverse=True)[1], ends[:-1])
    others = np.flatnonzero(~asks)
    found: list[tuple[int, int, float]] = []
    if len(others):
        flat = np.concatenate([codes[i] for i in others])
        sizes = np.array([len(codes[i]) for i in others])
        starts, has = np.cumsum(sizes) - sizes, np.zeros(ends[-1], np.int32)
        for i in np.flatnonzero(asks):
            has[codes[i]] = 1
            both = np.add.reduceat(has[flat], starts)
            has[codes[i]] = 0
            either = len(codes[i]) + sizes - both
            good = np.flatnonzero((100 * both >= percent * either) & (component[others] != component[i]))
            good = good[np.argsort(-both[good] / either[good], kind="stable")]
            for j in good[np.unique(component[others[good]], return_index=True)[1]]:
                found.append((ids[i], ids[others[j]], both[j] / either[j]))
    a, b, share = zip(*found, strict=True) if found else ((), (), ())
    return pa.table({"a": pa.array(a, LONG), "b": pa.array(b, LONG), "share": pa.array(share, pa.float64())})


def _between_components(unsettled: DataFrame, texts: DataFrame, words: int, percent: int, work_dir: str) -> DataFrame:
    """Pairs ``(a, b, share)`` that join every two components which a similar pair connects.

    Buckets that share members form a cluster.  Sets are compared inside the cells of their
    cluster, and only pairs that are similar leave a cell.
    """
    clusters = connected_components(unsettled.select(F.col("id").alias("a"), F.col("first").alias("b")),
                                    f"{work_dir}/clusters").withColumnRenamed("component_id", "cluster")
    members = unsettled.groupBy("id", "component_id").agg(F.max("asks").alias("asks")).join(clusters, "id")
    met = texts.join(members.select(F.col("id").alias("doc_id")).hint("shuffle_hash"), "doc_id", "left_semi")
    sets = publish(_shingle_sets(met, words).join(members, "id"), f"{work_dir}/sets")
    return _cells(sets, percent).groupBy("cluster", "class", "row", "column").applyInArrow(
        lambda cell: similar_in_cell(cell, percent), "a long, b long, share double")


def _across(pairs: DataFrame, of: DataFrame) -> DataFrame:
    """The pairs whose ends are not yet in one component."""
    ends = pairs.join(of.toDF("a", "of_a"), "a", "left").join(of.toDF("b", "of_b"), "b", "left")
    return ends.where(F.coalesce("of_a", "a") != F.coalesce("of_b", "b")).select(pairs.columns)


def _join_candidates(pairs: DataFrame, of: DataFrame, texts: DataFrame, words: int, percent: int,
                     work_dir: str) -> DataFrame:
    """Components after confirming every candidate that could join two of them.

    Every document tries its likeliest partner first, as most groups hold together after that;
    of the other candidates only those between different components are left to confirm.
    """
    likeliest = Window.partitionBy("a").orderBy(F.desc("share"), "b")
    ranked = pairs.withColumn("nth", F.row_number().over(likeliest))
    for step, tried in enumerate(("nth = 1", "nth > 1")):
        some = ranked.where(tried)
        tested = publish(_confirmed(_across(some, of) if step else some, texts, words, percent),
                         f"{work_dir}/tested-{step}")
        links = tested.where("linked").select("a", "b")
        if not links.isEmpty():
            of = connected_components(of.toDF("a", "b").unionByName(links), f"{work_dir}/components-{step}")
    return of


def near_duplicates(docs: DataFrame, work_dir: str, words: int = 5, percent: int = 80,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)``: one document of each group is kept.

    Documents are linked if their sets of ``words``-word shingles share at least
    ``percent`` % of their union.  Intermediate tables are written under ``work_dir``.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    sketches = publish(_sketches(texts, words), f"{work_dir}/sketches")
    some = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = some.groupBy("same").agg(F.min("doc_id").alias("first"))

    # buckets of representatives, in a random order that differs from band to band
    order = Window.partitionBy("bucket").orderBy(F.xxhash64("id", "bucket"), "id")
    first = some.join(classes, (some["same"] == classes["same"]) & (some["doc_id"] == classes["first"]), "left_semi")
    buckets = (first.select(F.col("doc_id").alias("id"), F.explode("bands").alias("bucket")).distinct()
               .withColumn("place", F.row_number().over(order))
               .withColumn("size", F.count("*").over(Window.partitionBy("bucket")))
               .where("size > 1"))
    buckets = publish(buckets, f"{work_dir}/buckets")
    met = buckets.select("id").distinct()
    sketches_met = publish(some.join(met, some["doc_id"] == met["id"], "left_semi")
                           .select("doc_id", "sketch").dropDuplicates(["doc_id"]), f"{work_dir}/met")
    texts_met = publish(texts.join(met.hint("shuffle_hash"), texts["doc_id"] == met["id"], "left_semi")
                        .dropDuplicates(["doc_id"]), f"{work_dir}/texts")

    of = spark.createDataFrame([], "id long, component_id long")
    pairs = publish(_similar_sketches(_neighbours(buckets), sketches_met, percent), f"{work_dir}/neighbours")
    of = _join_candidates(pairs, of, texts_met, words, percent, f"{work_dir}/near")
    unsettled = publish(_unsettled(buckets, of), f"{work_dir}/unsettled")
    if not unsettled.isEmpty():
        pairs = publish(_between_components(unsettled, texts_met, words, percent, work_dir), f"{work_dir}/between")
        of = _join_candidates(pairs, of, texts_met, words, percent, f"{work_dir}/far")

    groups = some.select("same", "doc_id").join(classes, "same").join(
        of.withColumnRenamed("id", "first"), "first", "left") \
        .groupBy("doc_id").agg(F.min(F.coalesce("component_id", "first")).alias("component_id"))
    return (sketches.select("doc_id", "n_shingles").join(groups, "doc_id", "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
