"""Mixing sources to target weights with a multivariate-hypergeometric splitting tree.

Each source is cut into blocks of documents in a random order. Its target says
how many blocks the mix draws from it, some of them twice. A tree splits these
exact quotas among the output shards: at each node the draws of the left half
are a multivariate-hypergeometric sample of the node's. A shard then gets its
own run of each source's blocks and shuffles their documents locally.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import WORD, fixed_rows, read_table, row_hash, small_side, written

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST = 2.0
SHARDS = 64
BLOCK_WORDS = 50_000
MOST_BLOCKS = 4096
"""Blocks of a source; beyond BLOCK_WORDS times this number of words, its blocks grow instead."""
SEED = 17


def words(text: Column) -> Column:
    """The number of words of a text, 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def targets(sizes: Sequence[int], weights: Sequence[float], share: float = SHARE, most: float = MOST) -> list[float]:
    """Words that the mix takes of each source: in proportion to its weight, up to ``most`` times its size.

    What a source can't give is shared among the others by weight.
    """
    total, result, open_ = share * sum(sizes), [0.0] * len(sizes), set(range(len(sizes)))
    while open_:
        weight = sum(weights[i] for i in open_)
        over = {i for i in open_ if total * weights[i] / weight > most * sizes[i]}
        if not over:
            for i in open_:
                result[i] = total * weights[i] / weight
            break
        for i in over:
            result[i] = most * sizes[i]
        total -= sum(result[i] for i in over)
        open_ -= over
    return result


def split_quotas(draws: Sequence[int], shards: int, seed: int = SEED) -> np.ndarray:
    """Exact draws of each source (column) for each shard (row); shards get equally many, but for one."""
    out = np.zeros((shards, len(draws)), np.int64)

    def split(first: int, last: int, counts: np.ndarray) -> None:
        if last - first == 1:
            out[first] = counts
            return
        middle = (first + last) // 2
        random = np.random.default_rng([seed, first, last])
        left, total = int(counts.sum()) * (middle - first) // (last - first), int(counts.sum())
        taken = np.zeros_like(counts)
        for i, n in enumerate(counts.tolist()):
            # One source after the other: a hypergeometric draw given what the ones before took.
            rest = total - n
            taken[i] = _hypergeometric(random, n, rest, left)
            total, left = rest, left - int(taken[i])
        split(first, middle, taken)
        split(middle, last, counts - taken)

    split(0, shards, np.array(draws, np.int64).reshape(-1))
    return out


def _hypergeometric(random: np.random.Generator, good: int, bad: int, sample: int) -> int:
    if good == 0 or sample == 0:
        return 0
    return sample if bad == 0 else int(random.hypergeometric(good, bad, sample))


def _filled(group: pd.DataFrame) -> pd.DataFrame:
    """Take further documents of a block, in random order, as long as they fit into the words that are left."""
    group = group.sort_values("_draw")
    left, extra = float(group["_left"].iloc[0]), []
    for size in group["size"].tolist():
        fits = size <= left + 0.5
        extra.append(int(fits))
        left -= size * fits
    return pd.DataFrame({"_more": group["_draw"], "_extra": extra})


def mix(documents: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST,
        shards: int = SHARDS, seed: int = SEED, source: str = "source", key: str = "doc_id") -> DataFrame:
    """Documents, which have their number of words as ``size``, with the way the mix takes them.

    Adds ``source_size`` and ``target`` of the document's source, ``mix_shards``
    with the shard of each copy (0 to 2 copies with the default settings) and
    ``mix_order``, the order within a shard; existing columns of these names
    are replaced. Sources are weighted in code point order, null last, the
    weights repeating. Rows with equal keys are taken equally often, and so are
    equal rows without key.

    Documents are never shuffled: they meet broadcast figures of sources and
    blocks. One row for each source reaches the driver; a mix has as many
    weights to set.
    """
    spark = documents.sparkSession
    documents = documents.drop("source_size", "target", "mix_shards", "mix_order")
    drawn = F.xxhash64(F.when(F.col(key).isNotNull(), F.xxhash64(F.col(key))).otherwise(row_hash(documents)), F.lit(seed))
    documents = documents.withColumn("_draw", drawn)
    light = written(documents.select(F.col(source).alias("_source"), "_draw", "size"), "mixing-sizes")
    rows = light.groupBy("_source").agg(F.sum("size").alias("size")).collect()
    rows.sort(key=lambda r: (r["_source"] is None, str(r["_source"])))
    sizes = [r["size"] for r in rows]
    goals = targets(sizes, [weights[i % len(weights)] for i in range(len(rows))], share, most)
    kind = light.schema["_source"].dataType.simpleString()
    plan = fixed_rows(spark, [(i, r["_source"], n, t, min(MOST_BLOCKS, max(1, math.ceil(n / BLOCK_WORDS))))
                              for i, (r, n, t) in enumerate(zip(rows, sizes, goals))],
                      f"_mix int, _of {kind}, source_size long, target double, _blocks int")

    def with_block(df: DataFrame, name: str) -> DataFrame:
        return (df.join(F.broadcast(plan), F.equal_null(F.col(name), F.col("_of"))).drop("_of")
                .withColumn("_block", F.pmod("_draw", "_blocks").cast("int")).drop("_blocks"))

    blocks = written(_blocks(with_block(light, "_source")), "mixing-blocks")
    draws = {r["_mix"]: r["n"] for r in blocks.groupBy("_mix").agg(F.sum("_draws").alias("n")).collect()}
    quotas = np.cumsum(split_quotas([draws[i] for i in range(len(rows))], shards, seed), 0)
    ends = fixed_rows(spark, [(i, quotas[:, i].tolist()) for i in range(len(rows))], "_mix int, _ends array<long>")
    shard = F.transform(F.sequence(F.lit(0), F.col("_draws") - 1),
                        lambda k: F.size(F.filter("_ends", lambda end: end <= k * F.col("_n") + F.col("_nth"))))
    blocks = written(blocks.join(F.broadcast(ends), "_mix").select(
        "_mix", "_block", "_whole", "_left", F.when(F.col("_draws") > 0, shard).otherwise(F.array().cast("array<int>")).alias("_shards")),
        "mixing-draws")
    partly = (with_block(light, "_source").join(small_side(blocks.where("_left > 0")), ["_mix", "_block"])
              .groupBy("_mix", "_draw", "_left").agg(F.sum("size").alias("size")))
    extra = written(partly.groupBy("_mix").applyInPandas(_filled, "_more long, _extra int"), "mixing-extra")
    taken = (with_block(documents, source).join(small_side(blocks), ["_mix", "_block"])
             .join(small_side(extra), F.col("_draw") == F.col("_more"), "left"))
    copies = F.col("_whole") + F.coalesce("_extra", F.lit(0))
    return taken.select(*[c for c in documents.columns if c != "_draw"], "source_size", "target",
                        F.slice("_shards", F.lit(1), copies).alias("mix_shards"),
                        F.xxhash64("_draw", F.lit(seed + 1)).alias("mix_order"))


def _chosen(blocks: pd.DataFrame) -> pd.DataFrame:
    """How often each block of a source is drawn whole, and the words left for the one that is drawn in part.

    Blocks that fit into the rest of the target are taken in order; one that a very long document makes too
    large is passed over for later ones. The smallest block left out then gives single documents.
    """
    blocks = blocks.sort_values("_block")
    words, size, target = blocks["_words"].to_numpy(float), blocks["source_size"].iloc[0], blocks["target"].iloc[0]
    passes = int(target // size) if size else 0
    left = target - passes * size
    whole, part = np.full(len(blocks), passes), np.zeros(len(blocks))
    if left > 0.5:
        for i, n in enumerate(words):
            if n <= left + 0.5:
                whole[i] += 1
                left -= n
        out = np.flatnonzero(whole == passes)
        if len(out) and left > 0.5:
            part[out[words[out].argmin()]] = left
    return pd.DataFrame({"_mix": blocks["_mix"], "_block": blocks["_block"], "_nth": np.arange(len(blocks)), "_n": len(blocks),
                         "_whole": whole, "_left": part, "_draws": whole + (part > 0)})


def _blocks(light: DataFrame) -> DataFrame:
    """The chosen blocks of all sources, from one row of sums for each block."""
    sums = light.groupBy("_mix", "_block", "source_size", "target").agg(F.sum("size").alias("_words"))
    return sums.groupBy("_mix").applyInPandas(_chosen, "_mix int, _block int, _nth long, _n long, _whole int, _left double, _draws int")


def mixed(documents: DataFrame, **settings) -> DataFrame:
    """The mix itself: a row for each copy of a document, with the columns of ``documents``, shuffled within its shard."""
    source, key = settings.get("source", "source"), settings.get("key", "doc_id")
    # The caller's columns travel as one, so that their names clash with none made here.
    packed = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"), F.col(source).alias("source"),
                              F.col(key).alias("doc_id"), words(F.col("text")).alias("size"))
    taken = mix(packed, **settings | {"source": "source", "key": "doc_id"})
    copies = taken.select("row", F.explode("mix_shards").alias("shard"), "mix_order")
    return copies.repartition("shard").sortWithinPartitions("shard", "mix_order").select("row.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document of the corpus the mix takes."""
    documents = read_table(spark, folder, "documents").select("doc_id", "source", words(F.col("text")).alias("size"))
    taken = mix(written(documents, "mixing-documents"))
    return taken.select("doc_id", "size", "source_size", "target", (F.size("mix_shards") * F.col("size")).alias("taken"), "mix_shards")
