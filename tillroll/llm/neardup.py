"""Near-duplicate documents by min-max hashing.

A document is its set of 4-word shingles. Each of PERMUTATIONS hash functions
gives two signature values, the minimum and the maximum over the set, so that
130 values cost 65 hash evaluations. Signatures are cut into bands; documents
that share a band are candidates, and links are confirmed on the full sets.

No group is expanded into all its pairs. Equal sets are one node. In a bucket
of candidates, nodes are compared with two hubs, the smallest and the largest
id; only nodes that are still unconnected after that are compared with each
other. The result is the connected components of the links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import by_id, read_table, small_side, written

SHINGLE = 4
PERMUTATIONS = 65
BAND_ROWS = 5
BANDS = 2 * PERMUTATIONS // BAND_ROWS
LINK_PERCENT = 80
LISTED = 16
"""Nodes of a bucket whose pairs are listed one by one."""
COLUMNS = 8192
BLOCK = 256
"""Nodes of a larger bucket that meet as one block."""

_RANDOM = np.random.default_rng(20_11)
_LETTER = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_MASK = _RANDOM.integers(0, 2**63, PERMUTATIONS, dtype=np.uint64)
_FACTOR = _RANDOM.integers(1, 2**63, PERMUTATIONS, dtype=np.uint64) | np.uint64(1)
_PLACE = _RANDOM.integers(1, 2**63, max(SHINGLE, BAND_ROWS), dtype=np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word of a text, ASCII letters in lower case."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    letters = np.frombuffer(b"".join(words), np.uint8)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(sizes) - sizes
    place = np.arange(len(letters), dtype=np.int64) - np.repeat(starts, sizes)
    values = _mixed(_LETTER[letters] + place.astype(np.uint64) * _STEP)
    return _mixed(np.add.reduceat(values, starts) + sizes.astype(np.uint64))


def shingles(text: str | None, width: int = SHINGLE) -> np.ndarray:
    """The sorted distinct shingle hashes of a text; a shorter text is one shingle, one without words none."""
    words = word_hashes(text)
    if not len(words):
        return words
    if len(words) < width:
        return _mixed((words * _PLACE[:len(words)]).sum(keepdims=True) + np.uint64(len(words)))
    n = len(words) - width + 1
    total = words[:n] * _PLACE[0]
    for i in range(1, width):
        total += words[i:i + n] * _PLACE[i]
    return np.unique(_mixed(total))


def signature(elements: np.ndarray, block: int = 4096) -> np.ndarray:
    """Minimum and maximum of a set under each permutation."""
    low = np.full(PERMUTATIONS, np.iinfo(np.uint64).max, np.uint64)
    high = np.zeros(PERMUTATIONS, np.uint64)
    for i in range(0, len(elements), block):
        values = (elements[i:i + block, None] ^ _MASK) * _FACTOR
        np.minimum(low, values.min(0), out=low)
        np.maximum(high, values.max(0), out=high)
    return np.concatenate([low, high])


def band_hashes(sketch: np.ndarray) -> np.ndarray:
    """One value for each band, different between bands."""
    rows = sketch.reshape(BANDS, BAND_ROWS)
    return _mixed((_mixed(rows) * _PLACE[:BAND_ROWS]).sum(1) + np.arange(BANDS, dtype=np.uint64) * _STEP)


def _sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for i in range(0, len(batch), 1000):
            part, rows = batch.iloc[i:i + 1000], []
            for text in part["text"]:
                s = shingles(text)
                rows.append((len(s), int((_mixed(s) * _STEP).sum().view(np.int64)), int(s.sum().view(np.int64)),
                             band_hashes(signature(s)).view(np.int64) if len(s) else np.zeros(0, np.int64)))
            yield pd.DataFrame(rows, columns=["n_shingles", "_set", "_sum", "_bands"]).assign(doc_id=part["doc_id"].values)


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for i in range(0, len(batch), 1000):
            part = batch.iloc[i:i + 1000]
            yield pd.DataFrame({"_id": part["doc_id"].values, "_shingles": [shingles(t).view(np.int64) for t in part["text"]]})


def _shingle_sets(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """``_id`` and ``_shingles`` of the documents in ``ids``, a written table with the column ``_need``."""
    sets = (documents.select("doc_id", "text").join(small_side(ids), F.col("doc_id") == F.col("_need"), "left_semi")
            .mapInPandas(_sets, "_id long, _shingles array<long>"))
    return written(sets.dropDuplicates(["_id"]), "neardup-sets")


def _confirmed(documents: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    ids = written(pairs.select(F.explode(F.array("a", "b")).alias("_need")).distinct(), "neardup-ids")
    sets = _shingle_sets(documents, ids)
    left = sets.select(F.col("_id").alias("a"), F.col("_shingles").alias("_left"))
    right = sets.select(F.col("_id").alias("b"), F.col("_shingles").alias("_right"))
    shared = F.size(F.array_intersect("_left", "_right"))
    return (pairs.join(left, "a").join(right, "b")
            .withColumn("_shared", shared).withColumn("_all", F.size("_left") + F.size("_right") - F.col("_shared"))
            .where(F.col("_shared") * 100 >= F.col("_all") * LINK_PERCENT).select("a", "b"))


def block_links(group: pd.DataFrame) -> pd.DataFrame:
    """The links between nodes of different components among ``_node``, ``_root`` and ``_shingles``.

    Shared shingles are counted for all pairs at once by matrix products over
    the shingles that more than one node has.
    """
    group = group.drop_duplicates("_node")
    sizes = group["_shingles"].map(len).to_numpy()
    _, place, counts = np.unique(np.concatenate(group["_shingles"].to_list()), return_inverse=True, return_counts=True)
    row, common = np.repeat(np.arange(len(group)), sizes), counts > 1
    column, row = (np.cumsum(common) - 1)[place[common[place]]], row[common[place]]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    shared = np.zeros((len(group), len(group)), np.float32)
    for start in range(0, int(common.sum()), COLUMNS):
        first, last = np.searchsorted(column, [start, start + COLUMNS])
        part = np.zeros((len(group), COLUMNS), np.float32)
        part[row[first:last], column[first:last] - start] = 1
        shared += part @ part.T
    roots, nodes = group["_root"].to_numpy(), group["_node"].to_numpy()
    union = sizes[:, None] + sizes - shared
    i, j = np.nonzero((shared * 100 >= union * LINK_PERCENT) & (roots[:, None] != roots) & (nodes[:, None] > nodes))
    return pd.DataFrame({"a": nodes[i], "b": nodes[j]})


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` of every node that has an edge: the smallest node of its connected component.

    Edges are redirected to ever smaller neighbours, in turn for the larger and
    the smaller ones of each node, until every component is a star.
    """
    edges = written(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .where("a > b").distinct(), "neardup-edges")
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("_least"))
        edges = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("_least").alias("b")).distinct())
        least = edges.groupBy("a").agg(F.min("b").alias("_least"))
        edges = written(edges.join(least, "a")
                        .select(F.explode(F.array(F.struct("a", F.col("_least").alias("b")),
                                                  F.struct(F.col("b").alias("a"), F.col("_least").alias("b")))).alias("e"))
                        .select("e.*").where("a > b").distinct(), "neardup-edges")
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct())
        before = now


def _apart(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """The pairs that links found so far don't connect."""
    for side in ("a", "b"):
        pairs = (pairs.join(roots.select(F.col("node").alias(side), F.col("root").alias(f"_root_{side}")), side, "left")
                 .withColumn(f"_root_{side}", F.coalesce(f"_root_{side}", side)))
    return pairs.where("_root_a != _root_b").select("a", "b")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every row.

    Documents are linked at a Jaccard similarity of 0.8 or more. A row without
    words is linked with nothing. A row without id can't be linked: it has a
    null component and is kept. Rows that share an id and text share the result.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = written(documents.mapInPandas(
        _sketches, "n_shingles long, _set long, _sum long, _bands array<long>, doc_id long"), "neardup-sketches")
    keys = ["_set", "_sum", "n_shingles"]
    groups = written(sketches.where("n_shingles > 0 and doc_id is not null").groupBy(*keys)
                     .agg(F.min("doc_id").alias("_node")), "neardup-groups")
    nodes = groups.join(sketches.select(F.col("doc_id").alias("_node"), *keys, "_bands"), ["_node", *keys])
    buckets = written(nodes.select("_node", F.explode("_bands").alias("_bucket")).distinct(), "neardup-buckets")
    hubs = (buckets.groupBy("_bucket").agg(F.min("_node").alias("_low"), F.max("_node").alias("_high"), F.count("*").alias("_n"))
            .where("_low < _high"))
    members = written(buckets.join(hubs, "_bucket"), "neardup-members")
    spokes = written(members.select("_node", F.explode(F.array("_low", "_high")).alias("_hub")).where("_node != _hub")
                     .groupBy(F.greatest("_node", "_hub").alias("a"), F.least("_node", "_hub").alias("b"))
                     .agg(F.count("*").alias("shared")), "neardup-spokes")
    # First the hub that a node shares most bands with; it connects most of a group at once. Then the other hubs.
    rank = F.col("shared") * F.lit(2**32) - F.pmod(F.col("b"), F.lit(2**32))
    best = spokes.groupBy("a").agg(F.max(rank).alias("_best"))
    first = written(spokes.join(best, "a").where(F.col("_best") == rank).select("a", "b"), "neardup-pairs")
    links = written(_confirmed(documents, first), "neardup-links")
    others = written(_apart(spokes.join(first, ["a", "b"], "left_anti"), components(links)), "neardup-pairs")
    links = written(links.union(_confirmed(documents, others)), "neardup-links")
    links = written(links.union(_between_others(documents, members, components(links))), "neardup-links")
    roots = components(links)
    groups = groups.join(roots, F.col("_node") == F.col("node"), "left").withColumn("_node", F.coalesce("root", "_node"))
    found = sketches.drop("_bands").join(groups.select(*keys, "_node"), keys, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("_node", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def _between_others(documents: DataFrame, members: DataFrame, roots: DataFrame) -> DataFrame:
    """Links between nodes that share a bucket, are no hub of it, and lie in different components so far.

    Pairs of small buckets are listed. A larger bucket is compared block by
    block within tasks, which return links alone.
    """
    inner = (members.where("_node != _low and _node != _high").join(roots, F.col("_node") == F.col("node"), "left")
             .select("_bucket", "_node", F.coalesce("root", "_node").alias("_root")))
    several = (inner.groupBy("_bucket").agg(F.min("_root").alias("_r0"), F.max("_root").alias("_r1"), F.count("*").alias("_size"))
               .where("_r0 < _r1").select("_bucket", "_size"))
    inner = written(inner.join(several, "_bucket"), "neardup-inner")
    few = inner.where(F.col("_size") <= LISTED)
    other = few.select("_bucket", F.col("_node").alias("b"), F.col("_root").alias("_other"))
    pairs = few.join(other, "_bucket").where("_root != _other and _node > b").select(F.col("_node").alias("a"), "b").distinct()
    links = _confirmed(documents, written(pairs, "neardup-pairs"))
    many = inner.where(F.col("_size") > LISTED)
    sets = _shingle_sets(documents, written(many.select(F.col("_node").alias("_need")).distinct(), "neardup-ids"))
    # A node meets every other one of its bucket in the group of their two blocks.
    blocks = F.ceil(F.col("_size") / BLOCK)
    own = F.pmod(F.xxhash64("_node"), blocks)
    met = many.withColumn("_own", own).withColumn("_with", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    return links.union(met.join(sets, F.col("_node") == F.col("_id"))
                       .select("_bucket", F.least("_own", "_with").alias("_i"), F.greatest("_own", "_with").alias("_j"), "_node", "_root", "_shingles")
                       .groupBy("_bucket", "_i", "_j").applyInPandas(block_links, "a long, b long").distinct())


def one_of_each(documents: DataFrame) -> DataFrame:
    """The documents without near-duplicates: of each group the one with the smallest id, of repeated rows one."""
    result = near_duplicates(documents)
    kept = by_id(documents, written(result.where(~F.col("kept")).select("doc_id").distinct(), "neardup-dropped"), "left_anti")
    ids = documents.select("doc_id").where("doc_id is not null")
    repeated = written(ids.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id"), "neardup-repeated")
    if repeated.isEmpty():
        return kept
    return by_id(kept, repeated, "left_anti").union(by_id(kept, repeated, "left_semi").dropDuplicates(["doc_id", "text"]))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group the near-duplicates of the whole corpus."""
    return near_duplicates(read_table(spark, folder, "documents"))
