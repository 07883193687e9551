"""Approximate nearest neighbours by inner product, with an adaptive dimension scan.

Vectors are grouped into lists around centroids, and each query probes the
nearest lists. Within a list, rotated vectors are scanned one block of columns
after the other. After each block a hypothesis test compares the distance so
far with the best found, and candidates that are most likely farther are
abandoned. Survivors are scored in double precision on the original vectors.

Each query searches its nearest list first. What it finds there bounds the search
of its other lists: those that lie beyond the bound are skipped, and the rest
give only candidates within it.

One more coordinate makes all vectors equally long, so that the largest inner
product is the smallest distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tillroll.llm.common import fixed_rows, read_table, written

FIT_VECTORS = 20_000
"""Vectors that centroids are fitted on at most; every vector is indexed."""
ASKED = 200
"""Vectors whose true neighbours among all others set the number of probed lists."""
LIST_VECTORS = 1000
MOST_LISTS = 4096
PART_VECTORS = 4000
"""Vectors of a list that one task scans at a time; a larger list is split."""
COLUMNS = 16
CAUTION = 2.1
"""Standard deviations by which a partial distance must be too large."""
RECALL = 0.95
"""Share of true neighbours that the probed lists must hold."""
DENSE = 1 / 8
"""Share of pairs still alive from which on a block is computed for all pairs, as one matrix product."""
PAIRS = 4_000_000
"""Pairs of a query and a vector that are compared at a time."""


@dataclass(frozen=True)
class Index:
    rotation: np.ndarray
    centroids: np.ndarray
    radius: float
    probes: int

    def rotated(self, vectors: np.ndarray, queries: bool = False) -> np.ndarray:
        """Vectors with the coordinate that makes them equally long; queries have 0 there."""
        square = (vectors.astype(float) ** 2).sum(1)
        more = np.zeros(len(vectors)) if queries else np.sqrt(np.maximum(self.radius**2 - square, 0))
        return (np.c_[vectors, more] @ self.rotation).astype(np.float32)

    def nearest_lists(self, rotated: np.ndarray, n: int) -> np.ndarray:
        distance = (self.centroids**2).sum(1) - 2 * rotated @ self.centroids.T
        return np.argsort(distance, 1, kind="stable")[:, :n] if n > 1 else distance.argmin(1)[:, None]


def fit(sample: np.ndarray, radius: float, lists: int, seed: int = 5) -> Index:
    """Rotation, and centroids by k-means."""
    random = np.random.default_rng(seed)
    rotation = np.linalg.qr(random.normal(size=(sample.shape[1] + 1,) * 2))[0]
    index = Index(rotation, np.zeros((1, sample.shape[1] + 1), np.float32), radius, 1)
    points = index.rotated(sample)
    centroids = points[random.choice(len(points), max(1, min(lists, len(points))), replace=False)]
    for _ in range(8):
        own = Index(rotation, centroids, radius, 1).nearest_lists(points, 1)[:, 0]
        order = np.argsort(own, kind="stable")
        used, first = np.unique(own[order], return_index=True)
        centroids = centroids.copy()
        centroids[used] = np.add.reduceat(points[order], first) / np.diff(np.append(first, len(order)))[:, None]
    return Index(rotation, centroids, radius, 1)


def scan(queries: np.ndarray, points: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a rotated query and a point that may lie within the query's bound, a squared distance.

    A pair is dropped as soon as its distance over the columns so far, taken for
    all columns, exceeds the bound with some certainty.
    """
    width, partial, asked, found = points.shape[1], np.zeros((len(queries), len(points)), np.float32), None, None
    for start in range(0, width, COLUMNS):
        end = min(start + COLUMNS, width)
        q, p = queries[:, start:end], points[:, start:end]
        limit = bounds * ((1 + CAUTION / np.sqrt(end)) ** 2 * end / width if end < width else 1 + 1e-4) + 1e-6
        if asked is None:
            partial += (q**2).sum(1)[:, None] + (p**2).sum(1) - 2 * q @ p.T
            alive = partial <= limit[:, None]
            if end == width or np.count_nonzero(alive) < DENSE * alive.size:
                asked, found = np.nonzero(alive)
                partial = partial[alive]
        else:
            partial = partial + ((p[found] - q[asked]) ** 2).sum(1)
            alive = partial <= limit[asked]
            asked, found, partial = asked[alive], found[alive], partial[alive]
    return asked, found


def best_of(queries: pd.DataFrame, points: pd.DataFrame, index: Index, k: int) -> pd.DataFrame:
    """The k best points for each query among those of one list, by their exact scores.

    Queries have ``floor``, the score that a point must reach, or NaN: then the first points give a bound.
    """
    points = points.sort_values("vec_id")
    ids, exact, asked_ids, own = points["vec_id"].to_numpy(), np.stack(points["v"]), queries["vec_id"].to_numpy(), np.stack(queries["v"])
    turned, rotated, floors = index.rotated(exact), index.rotated(own, queries=True), queries["floor"].to_numpy(float)
    first = min(len(points), 4 * (k + 1))
    guess = -np.partition(-(own @ exact[:first].T), min(k, first - 1), 1)[:, min(k, first - 1)]
    bounds = index.radius**2 + (own**2).sum(1) - 2 * np.where(np.isnan(floors), guess, floors)
    out, step = [], max(1, PAIRS // len(points))
    for start in range(0, len(queries), step):
        asked, found = scan(rotated[start:start + step], turned, bounds[start:start + step])
        asked = asked + start
        scores = np.concatenate([(exact[found[i:i + PAIRS // 64]] * own[asked[i:i + PAIRS // 64]]).sum(1) for i in range(0, len(found), PAIRS // 64)] or [np.zeros(0)])
        good = (ids[found] != asked_ids[asked]) & ~(scores < floors[asked])
        asked, found, scores = asked[good], found[good], scores[good]
        order = np.lexsort((ids[found], -scores, asked))
        asked, found, scores = asked[order], found[order], scores[order]
        begins = np.flatnonzero(np.diff(asked, prepend=-1))
        place = np.arange(len(asked)) - np.repeat(begins, np.diff(np.append(begins, len(asked))))
        top = place < k
        out.append(pd.DataFrame({"query_id": asked_ids[asked[top]], "vec_id": ids[found[top]], "score": scores[top]}))
    return pd.concat(out)


def nearest(vectors: DataFrame, every: int, k: int = 20) -> DataFrame:
    """The k nearest other vectors of each row whose ``vec_id`` is divisible by ``every``.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``, the inner product;
    ties go to the smaller id. Rows without id, and vectors that are null, zero,
    of another length than most, or not finite throughout, take no part. Rows
    that share an id count as one.
    """
    spark, value = vectors.sparkSession, F.col("embedding").cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), value.alias("v")).where(
        F.col("vec_id").isNotNull() & finite & F.exists(value, lambda x: x != 0))
    square = F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)
    sizes = good.groupBy(F.size("v").alias("width")).agg(F.count("*").alias("n"), F.sqrt(F.max(square)).alias("radius"))
    usual = sizes.orderBy(F.desc("n"), "width").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if usual is None:
        return spark.createDataFrame([], schema)
    good = good.where(F.size("v") == usual["width"]).dropDuplicates(["vec_id"])
    sample = drawn(good, usual["n"], FIT_VECTORS, 1).select("v").toPandas()["v"]
    lists = min(MOST_LISTS, max(1, usual["n"] // LIST_VECTORS))
    index = fit(np.stack(sample).astype(np.float32), usual["radius"], lists)
    fitted = spark.sparkContext.broadcast(index)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                points = fitted.value.rotated(np.stack(batch["v"]))
                lists = fitted.value.nearest_lists(points, 1)[:, 0]
                yield batch.assign(list=lists, far=np.sqrt(((points - fitted.value.centroids[lists]) ** 2).sum(1)).astype(float))

    stored = written(good.mapInPandas(assign, "vec_id long, v array<double>, list long, far double"), "neighbours-lists")
    shape = stored.groupBy("list").agg(F.count("*").alias("n"), F.max("far").alias("far")).collect()
    reach = np.full(len(index.centroids), -np.inf)
    reach[[r["list"] for r in shape]] = [r["far"] for r in shape]
    probes = _probes(stored, drawn(stored, usual["n"], ASKED, 3), index, k)
    sizes = fixed_rows(spark, [(r["list"], -(-r["n"] // PART_VECTORS)) for r in shape], "list long, parts long")
    stored = stored.drop("far").join(F.broadcast(sizes), "list").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts"))

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The nearest list of queries without floor; for others the next lists that reach within it."""
        for batch in batches:
            if len(batch):
                own, floor = np.stack(batch["v"]), batch["floor"].to_numpy(float)
                rotated = fitted.value.rotated(own, queries=True)
                lists = fitted.value.nearest_lists(rotated, probes).reshape(len(batch), -1)
                bound = np.sqrt(np.maximum(fitted.value.radius**2 + (own**2).sum(1) - 2 * np.where(np.isnan(floor), -np.inf, floor), 0))
                yield batch.assign(lists=[
                    near[:1] if first else [x for x in near[1:] if np.sqrt(((q - fitted.value.centroids[x]) ** 2).sum()) - reach[x] <= b * (1 + 1e-4)]
                    for near, first, q, b in zip(lists.astype(np.int64), batch["first"], rotated, bound)])

    def search(queries: pd.DataFrame, points: pd.DataFrame) -> pd.DataFrame:
        if len(queries) and len(points):
            return best_of(queries, points, fitted.value, k)
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    def searched(queries: DataFrame) -> DataFrame:
        asked = queries.mapInPandas(probe, "vec_id long, v array<double>, floor double, first boolean, lists array<long>")
        asked = (asked.select("vec_id", "v", "floor", F.explode("lists").alias("list")).join(F.broadcast(sizes), "list")
                 .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))))
        return asked.groupBy("list", "part").cogroup(stored.groupBy("list", "part")).applyInPandas(search, "query_id long, vec_id long, score double")

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def ranked(found: DataFrame) -> DataFrame:
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    queries = stored.where(F.col("vec_id") % every == 0).select("vec_id", "v")
    near = written(ranked(searched(queries.select("*", F.lit(None).cast("double").alias("floor"), F.lit(True).alias("first")))), "neighbours-near")
    floors = near.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("floor"))
    others = searched(queries.join(floors, "vec_id", "left").withColumn("first", F.lit(False)))
    return ranked(near.drop("rank").unionByName(others)).select("query_id", "rank", "vec_id", "score")


def drawn(vectors: DataFrame, rows: int, most: int, seed: int) -> DataFrame:
    """At most ``most`` of about ``rows`` vectors, by a hash of their id; nearly as many pass the bound on the hash as are taken."""
    highest = -2**63 + (2**64 - 1) * min(rows, most + most // 10 + 100) // rows
    place = F.xxhash64(F.lit(seed), "vec_id")
    return vectors.where(place <= F.lit(highest)).orderBy(place, "vec_id").limit(most)


def _probes(stored: DataFrame, asked: DataFrame, index: Index, k: int) -> int:
    """How many lists a query must probe for RECALL, from the true neighbours of ``asked`` among all vectors."""
    asked = asked.select("vec_id", "v").toPandas()
    ids, own = asked["vec_id"].to_numpy(), np.stack(asked["v"])

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                scores = own @ np.stack(batch["v"]).T
                scores[ids[:, None] == batch["vec_id"].to_numpy()] = -np.inf
                top = np.argsort(-scores, 1)[:, :k]
                yield pd.DataFrame({"asked": np.repeat(np.arange(len(own)), top.shape[1]), "list": batch["list"].to_numpy()[top].ravel(),
                                    "score": np.take_along_axis(scores, top, 1).ravel()})

    order = Window.partitionBy("asked").orderBy(F.desc("score"))
    true = (stored.select("vec_id", "v", "list").mapInPandas(best, "asked long, list long, score double").where("score > double('-Infinity')")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).toPandas())
    if true.empty:
        return 1
    lists = len(index.centroids)
    ranks = np.argsort(index.nearest_lists(index.rotated(own, queries=True), lists).reshape(len(own), -1), 1)
    needed = ranks[true["asked"].to_numpy(), true["list"].to_numpy()] + 1
    return int(np.quantile(needed, RECALL, method="higher"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all."""
    return nearest(read_table(spark, folder, "embeddings"), every=20)
