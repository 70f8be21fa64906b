"""Near-duplicate vectors by range search on robust-pruned neighbour graphs.

A vector lives in the shard of its nearest centre and also looks for neighbours in every
shard whose border is near.  How near is measured: a sample of vectors is compared with all
rows, and the margin is wide enough for every link found there, with some to spare.  Two ends of
a link are never farther from a border between them than from each other, so a margin as wide
as the longest link misses nothing.

Every block of a shard becomes a flat graph: a vector keeps the close
neighbours that no kept neighbour is much closer to, and a few far ones.  A greedy search from the
block's medoid walks towards each vector; once it meets vectors in range it expands all
of these, so it finds the whole neighbourhood.  Links are verified in double
precision.  In every block the recall is audited against exact comparison on a
sample of its queries, and a block that misses links is compared exactly.

Equal vectors are reduced to one first.  A shard with very many vectors is split into
blocks of bounded size, and its queries visit all of them.  Links are counted where they are
found and never sent as pairs: the vector that looks counts a link, and so does the one found
if it does not look in the other's shard itself.

Defined results: vectors that are null, zero, hold null or non-finite components or do not have the
commonest length link with nothing and are kept; rows with a null id too, without a component; rows that repeat an id each
keep their row; an empty table gives an empty result.  Only the columns named are read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.llm.batches import DOUBLE, INT, LONG, batch
from panelkit.llm.components import connected_components
from panelkit.llm.permutation_index import directions, has_direction, matrix_of, of_common_length
from panelkit.plans.tables import publish
from panelkit.session import ship_package

SHARD = 1024             # vectors per centre, on average
MOST_CENTRES = 4096
CENTRE_SAMPLE = 20_000   # vectors that the centres are fitted on
MARGIN_SAMPLE = 2048     # vectors compared with all rows to find the margin
LEAST_MARGIN, SPARE = 0.05, 1.5
BLOCK = 2048
ASKED = 8 * BLOCK        # queries that one task holds for a block
CLOSE, FAR = 40, 8       # candidates for a vector's list
DEGREE = 16
SLACK = 1.2              # of the pruning rule
BEAM = 8
MOST_VISITED = 200_000   # pairs that a search looks at in one go
MOST_LINKS = 200_000     # links that one search is expected to find: many near copies take fewer queries
AUDITED = 64
LEAST_RECALL = 0.995


def fit_centres(vectors: np.ndarray, count: int, rounds: int = 6) -> np.ndarray:
    """Centres of a bounded sample of directions, by a few rounds of k-means."""
    centres = vectors[np.random.default_rng(5).choice(len(vectors), count, replace=False)]
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        size = np.sqrt((sums * sums).sum(axis=1, keepdims=True))
        centres = np.where(size > 1e-9, sums / np.maximum(size, 1e-9), centres)
    return centres


def border_distances(vectors: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's distance from the border of every centre's shard, and the shard it lives in."""
    near = vectors @ centres.T
    home = near.argmax(axis=1)
    apart = np.sqrt(np.maximum(2 - 2 * centres[home] @ centres.T, 1e-12))
    distance = (near.max(axis=1, keepdims=True) - near) / apart
    distance[np.arange(len(home)), home] = 0
    return distance, home


def pruned_lists(vectors: np.ndarray) -> np.ndarray:
    """Neighbour lists of one block, padded with -1: close ones that do not hide each other, and far ones."""
    n = len(vectors)
    if n == 1:
        return np.full((1, 1), -1)
    near = vectors @ vectors.T
    np.fill_diagonal(near, -2)
    close = min(CLOSE, n - 1)
    some = np.argpartition(-near, close - 1, axis=1)[:, :close]
    far = np.random.default_rng(n).integers(0, n, (n, FAR))
    some = np.concatenate([some, far], axis=1)
    order = np.argsort(-np.take_along_axis(near, some, axis=1), axis=1, kind="stable")
    some = np.take_along_axis(some, order, axis=1)
    distance = np.sqrt(np.maximum(0, 2 - 2 * np.take_along_axis(near, some, axis=1)))
    alive, lists, kept = some != np.arange(n)[:, None], np.full((n, DEGREE), -1), np.zeros(n, int)
    for j in range(some.shape[1]):
        take = np.flatnonzero(alive[:, j] & (kept < DEGREE))
        lists[take, kept[take]] = some[take, j]
        kept[take] += 1
        between = np.sqrt(np.maximum(0, 2 - 2 * near[some[take, j][:, None], some[take]]))
        between[some[take] == some[take, j][:, None]] = 0
        alive[take] &= SLACK * between > distance[take]
    return lists


def _both_ways(n: int, ends: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Padded lists of a graph's edges in both directions."""
    edges = np.unique(np.concatenate([ends * n + near, near * n + ends]))
    low, high = edges // n, edges % n
    place = np.arange(len(low)) - np.searchsorted(low, low)
    lists = np.full((n, max(1, int(place.max(initial=0)) + 1)), -1)
    lists[low, place] = high
    return lists


def range_search(vectors: np.ndarray, lists: np.ndarray, queries: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs ``(query, vector)`` with a cosine of ``least`` or more that the graph leads to."""
    n, q = len(vectors), len(queries)
    seen = np.zeros((q, n), bool)
    medoid = int((vectors @ vectors.mean(axis=0)).argmax())
    beam = np.full((q, BEAM), medoid)
    score = np.full((q, BEAM), -2.0)
    score[:, 0] = queries @ vectors[medoid]
    done = np.ones((q, BEAM), bool)
    done[:, 0] = False
    seen[:, medoid] = True
    found: list[tuple[np.ndarray, np.ndarray]] = []
    active = np.arange(q)

    def visit(who: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The unseen neighbours of some vectors for some queries, and how near they are."""
        near = lists[at]
        ask, new = np.repeat(who, near.shape[1]), near.ravel()
        fresh = (new >= 0) & ~seen[ask, new]
        pair = np.unique(ask[fresh] * n + new[fresh])
        ask, new = pair // n, pair % n
        seen[ask, new] = True
        return ask, new, np.einsum("ij,ij->i", queries[ask], vectors[new])

    first = np.flatnonzero(score[:, 0] >= least)
    found.append((first, np.full(len(first), medoid)))
    while len(active):  # greedy walk: every query expands the best vector it has not expanded yet
        open_score = np.where(done[active], -3.0, score[active])
        best = open_score.argmax(axis=1)
        active, best = active[open_score.max(axis=1) > -3], best[open_score.max(axis=1) > -3]
        if not len(active):
            break
        done[active, best] = True
        ask, new, near = visit(active, beam[active, best])
        hit = near >= least
        found.append((ask[hit], new[hit]))
        order = np.lexsort((-near, ask))
        ask, new, near = ask[order], new[order], near[order]
        place = np.arange(len(ask)) - np.searchsorted(ask, ask)
        top = place < BEAM
        more, more_score = np.zeros((q, BEAM), int), np.full((q, BEAM), -2.0)
        more[ask[top], place[top]], more_score[ask[top], place[top]] = new[top], near[top]
        both = np.concatenate([score[active], more_score[active]], axis=1)
        keep = np.argsort(-both, axis=1, kind="stable")[:, :BEAM]
        ids = np.concatenate([beam[active], more[active]], axis=1)
        old = np.concatenate([done[active], more_score[active] <= -2], axis=1)
        beam[active], score[active], done[active] = (np.take_along_axis(x, keep, axis=1) for x in (ids, both, old))
    ask, at = (np.concatenate(x) for x in zip(*found, strict=True))
    result = [(ask, at)]
    while len(ask):  # everything in range is expanded until nothing new is in range
        step = max(1, MOST_VISITED // lists.shape[1])
        new = [visit(ask[i:i + step], at[i:i + step]) for i in range(0, len(ask), step)]
        ask, at = (np.concatenate([x[side][x[2] >= least] for x in new]) for side in (0, 1))
        result.append((ask, at))
    ask, at = (np.concatenate(x) for x in zip(*result, strict=True))
    return ask, at


def _together(queries: np.ndarray, vectors: np.ndarray, least: float) -> list[slice]:
    """The queries in parts that find a bounded number of links each, judged by some of them."""
    some = queries[np.linspace(0, len(queries) - 1, min(AUDITED, len(queries))).astype(int)]
    each = max(1.0, float((some @ vectors.T >= least).sum(axis=1).mean()))
    size = max(AUDITED, int(MOST_LINKS / each))
    return [slice(at, at + size) for at in range(0, len(queries), size)]


def _links(vectors: np.ndarray, lists: np.ndarray, queries: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Links found by the graph, or by exact comparison if an audit shows that it misses some."""
    margin = least - 1e-9
    ask, at = range_search(vectors, lists, queries, margin)
    audited = np.linspace(0, len(queries) - 1, min(AUDITED, len(queries))).astype(int)
    true = int((queries[audited] @ vectors.T >= margin).sum())
    if np.isin(ask, audited).sum() < LEAST_RECALL * true:
        ask, at = np.nonzero(queries @ vectors.T >= margin)
    return ask, at


def _least_reachable(n: int, a: np.ndarray, b: np.ndarray, label: np.ndarray) -> np.ndarray:
    """The least label that each of ``n`` nodes reaches over links."""
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        np.minimum.at(new, b, label[a])
        if (new == label).all():
            return label
        label = new


def near_duplicate_vectors(vectors: DataFrame, work_dir: str, least: float = 0.9, id_col: str = "vec_id",
                           vector_col: str = "embedding") -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` of every row, linking cosines of ``least`` or more.

    Intermediate tables are written under ``work_dir``.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    usable = of_common_length(rows.where(F.col("id").isNotNull() & has_direction("vector")), "vector")
    classes = publish(usable.groupBy("vector").agg(F.min("id").alias("first"), F.count_distinct("id").alias("copies"))
                      .select("first", "copies", "vector"), f"{work_dir}/classes")
    n = classes.count()
    if n:
        found = publish(_search_shards(classes, n, work_dir, least), f"{work_dir}/found")
        links = found.where("id <> root").select(F.col("id").alias("a"), F.col("root").alias("b"))
        of = connected_components(links, f"{work_dir}/components")
        counts = found.groupBy("id").agg(F.sum("links").alias("links"))
        named = classes.join(counts.withColumnRenamed("id", "first"), "first", "left") \
            .join(of.withColumnRenamed("id", "first"), "first", "left")
        members = usable.join(named, "vector").groupBy("id").agg(
            F.max(F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.min(F.coalesce("component_id", "first")).alias("component_id"))
    else:
        members = spark.createDataFrame([], "id long, n_links long, component_id long")
    return (rows.select("id").join(members, "id", "left")
            .select(F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def _slices(batches):
    """Bounded parts of Arrow batches with their directions."""
    for rows in batches:
        for at in range(0, len(rows), BLOCK):
            some = rows.slice(at, BLOCK)
            yield some, directions(matrix_of(pa.chunked_array([some["vector"]])))


def _margin(classes: DataFrame, sample: np.ndarray, centres: np.ndarray, least: float) -> float:
    """The distance from a border within which vectors have to look behind it."""

    def widest(batches):
        distance, home = border_distances(sample, centres)
        needed = 0.0
        for _, vectors in _slices(batches):
            a, b = np.nonzero(vectors @ sample.T >= least - 1e-9)
            if len(a):
                other_distance, other_home = border_distances(vectors, centres)
                # one end has to look where the other lives
                needed = max(needed, np.minimum(other_distance[a, home[b]], distance[b, other_home[a]]).max())
        yield batch(needed=(DOUBLE, [needed]))

    needed = classes.select("vector").mapInArrow(widest, "needed double").agg(F.max("needed")).first()[0]
    longest = np.sqrt(max(0.0, 2 - 2 * least)) + 1e-6
    return float(min(longest, max(LEAST_MARGIN, SPARE * needed)))


def _search_shards(classes: DataFrame, n: int, work_dir: str, least: float) -> DataFrame:
    """``(id, links, root)``: links counted and the least id reached, per vector and block."""
    sample = classes.orderBy(F.xxhash64("first")).limit(CENTRE_SAMPLE).select("vector").toArrow()
    sample = directions(matrix_of(sample["vector"]))
    centres = fit_centres(sample, max(1, min(MOST_CENTRES, len(sample), n // SHARD)))
    margin = _margin(classes, sample[:MARGIN_SAMPLE], centres, least) if len(centres) > 1 else 0.0

    def assign(batches):
        for some, vectors in _slices(batches):
            distance, home = border_distances(vectors, centres)
            yield batch(id=(LONG, some["first"]), copies=(LONG, some["copies"]), vector=(None, some["vector"]),
                        home=(INT, home), visits=(pa.list_(INT), [np.flatnonzero(x) for x in distance <= margin]))

    placed = publish(classes.mapInArrow(assign, "id long, copies long, vector array<double>, home int, visits array<int>"),
                     f"{work_dir}/placed")
    sizes = placed.select("home", F.explode("visits").alias("shard")).groupBy("shard") \
        .agg(F.ceil(F.count_if(F.col("home") == F.col("shard")) / BLOCK).cast("int").alias("blocks"),
             F.ceil(F.count("*") / ASKED).cast("int").alias("parts")).where("blocks > 0")
    publish(sizes, f"{work_dir}/sizes")

    def with_sizes(shard: Column) -> DataFrame:
        """The placed vectors, read anew so that both sides of the search have their own columns."""
        return classes.sparkSession.read.parquet(f"{work_dir}/placed").withColumn("shard", shard) \
            .join(F.broadcast(classes.sparkSession.read.parquet(f"{work_dir}/sizes")), "shard")

    own = F.xxhash64("id")
    nodes = with_sizes(F.col("home")).withColumn("block", F.pmod(own, "blocks").cast("int")) \
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    queries = with_sizes(F.explode("visits")).drop("visits").withColumn("part", F.pmod(own, "parts").cast("int")) \
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))

    def look(key, table: pa.Table, asked: pa.Table) -> pa.Table:
        if not len(table) or not len(asked):
            return pa.table({k: pa.array([], LONG) for k in ("id", "links", "root")})
        shard, ids = key[0].as_py(), table["id"].to_numpy()
        vectors, copies = directions(matrix_of(table["vector"])), table["copies"].to_numpy()
        lists = pruned_lists(vectors)
        lists = _both_ways(len(ids), np.nonzero(lists >= 0)[0], lists[lists >= 0])
        visits = table["visits"].combine_chunks()
        looks_in = pc.list_parent_indices(visits).to_numpy() * MOST_CENTRES + pc.list_flatten(visits).to_numpy()
        out = []
        asked_in, asked_ids = directions(matrix_of(asked["vector"])), asked["id"].to_numpy()
        homes, times = asked["home"].to_numpy(), asked["copies"].to_numpy()
        for block in range(0, len(asked), BLOCK):
            for part in _together(asked_in[block:block + BLOCK], vectors, least):
                some = np.arange(len(asked))[block:block + BLOCK][part]
                queries_in, query_ids = asked_in[some], asked_ids[some]
                a, b = _links(vectors, lists, queries_in, least)
                exact = np.concatenate([(queries_in[a[i:i + 100_000]] * vectors[b[i:i + 100_000]]).sum(axis=1)
                                        for i in range(0, len(a), 100_000)] or [np.zeros(0)])
                keep = (exact >= least) & (query_ids[a] != ids[b])
                a, b = a[keep], b[keep]
                links = np.bincount(a, copies[b], len(some)).astype(np.int64)
                # a vector that does not look in the other's shard has its link counted here
                home = homes[some][a]
                away = np.flatnonzero(home != shard)
                away = away[~np.isin(b[away] * MOST_CENTRES + home[away], looks_in)]
                found_links = np.bincount(b[away], times[some][a[away]], len(ids)).astype(np.int64)
                m = len(some)
                root = _least_reachable(m + len(ids), a, b + m, np.concatenate([query_ids, ids]))
                changed = np.flatnonzero((links > 0) | (root[:m] != query_ids))
                linked = np.flatnonzero((found_links > 0) | (root[m:] != ids))
                out.append(pa.table({
                    "id": np.concatenate([query_ids[changed], ids[linked]]),
                    "links": np.concatenate([links[changed], found_links[linked]]),
                    "root": np.concatenate([root[:m][changed], root[m:][linked]])}))
        return pa.concat_tables(out)

    keys = ("shard", "block", "part")
    return nodes.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(look, "id long, links long, root long")
