"""How far the sources of a language differ in their words, counted with Arrow.

Inside ``mapInArrow`` each batch of documents is lower-cased, split, dictionary
encoded and grouped, which leaves partial counts of terms. Spark adds them up.
The kept terms of a language are then dealt to shards, each a matrix of terms
by sources that no single task need hold in full; a shard gives its part of
every divergence and its best terms.

All figures are exact integers: a share of 1 is a thousand million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.common import read_table, written

NOT_IN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
"""What stands between terms, which are runs of ASCII letters and of characters beyond ASCII."""
LEAST_DOCUMENTS = 30
SMOOTHING = 5
BEST_TERMS = 50
PIECE_BYTES = 4_000_000
SHARD_TERMS = 4096
"""Terms of a shard, about; a language has as many shards as its terms need."""
COUNTS = "lang string, source string, term string, n long, documents long"


def _pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with about PIECE_BYTES of text, since terms take many times the room of their text."""
    piece = pc.cumulative_sum(pc.binary_length(batch["text"]).cast(pa.int64())).to_numpy() // PIECE_BYTES
    starts = np.flatnonzero(np.diff(piece, prepend=-1))
    for start, end in zip(starts, np.append(starts[1:], len(piece))):
        yield batch.slice(start, end - start)


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term, and documents with it, for each language and source of a part of a batch."""
    for batch in (piece for batch in batches for piece in _pieces(batch)):
        lists = pc.split_pattern_regex(pc.ascii_lower(batch["text"]), NOT_IN_TERMS)
        terms = pc.dictionary_encode(pc.list_flatten(lists))
        found = pa.table({"row": pc.list_parent_indices(lists), "code": terms.indices})
        empty = pc.index(terms.dictionary, "").as_py()
        found = found.filter(pc.not_equal(found["code"], empty))
        found = found.group_by(["row", "code"]).aggregate([([], "count_all")])
        group = pa.table({"lang": batch["lang"].dictionary_encode(), "source": batch["source"].dictionary_encode()}).take(found["row"])
        counts = (group.append_column("code", found["code"]).append_column("n", found["count_all"])
                  .group_by(["lang", "source", "code"]).aggregate([("n", "sum"), ("n", "count")]).combine_chunks())
        if counts.num_rows:
            yield pa.RecordBatch.from_arrays(
                [counts["lang"].combine_chunks().cast(pa.string()), counts["source"].combine_chunks().cast(pa.string()),
                 terms.dictionary.take(counts["code"].combine_chunks()), counts["n_sum"].combine_chunks(), counts["n_count"].combine_chunks()],
                ["lang", "source", "term", "n", "documents"])


def shares(counts: np.ndarray, totals: np.ndarray, terms: int) -> np.ndarray:
    """1 + floor(10**9 * (counts + 5) / (totals + 5 * terms)), by long division since the product may exceed 64 bits."""
    rest, of = counts + SMOOTHING, totals + SMOOTHING * terms
    result = np.zeros_like(rest)
    for _ in range(3):
        rest = rest * 1000
        result = result * 1000 + rest // of
        rest = rest % of
    return result + 1


def _shard(groups: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
    """A shard's part of the divergence of each pair of sources, and the best terms of each source."""
    groups = groups.sort_values("source")
    lang, sources, totals = groups["lang"].iloc[0], groups["source"].to_numpy(), groups["total"].to_numpy(np.int64)
    terms, row = np.unique(counts["term"].to_numpy(object), return_inverse=True)
    table = np.zeros((len(sources), len(terms)), np.int64)
    np.add.at(table, (np.searchsorted(sources, counts["source"].to_numpy(object)), row), counts["n"].to_numpy(np.int64))
    kept = int(groups["terms"].iloc[0])
    if kept == 0:
        return _rows(lang, [(s, "pair", t, 0) for s in sources for t in sources if s != t])
    p = shares(table, totals[:, None], kept)
    q = shares(table.sum(0), totals.sum(), kept)
    rows = []
    for i, source in enumerate(sources):
        apart = np.abs(p - p[i]).sum(1)
        rows += [(source, "pair", other, apart[j]) for j, other in enumerate(sources) if i != j]
        more = np.where(table[i] > 0, p[i] - q, 0)
        best = np.argsort(-more, kind="stable")[:BEST_TERMS]
        rows += [(source, "term", terms[j], more[j]) for j in best if more[j] > 0]
    return _rows(lang, rows)


def _rows(lang: str, rows: list) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["source", "part", "item", "value"]).assign(lang=lang)[["lang", "source", "part", "item", "value"]]


def divergences(documents: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """Per language and source: how far each other source is, and the terms it uses more than its language does.

    A language keeps the terms found in at least ``least`` of its documents.
    A term's share in a source or language is smoothed, so that absent terms
    count too. Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and
    ``rank``, by descending value and then by item. In part ``pair`` the item is another
    source and the value the summed difference of all shares. In part ``term``
    it is one of the 50 terms whose share exceeds the language's most.

    Null texts, languages and sources count as empty. Sources without terms
    still have pairs. Repeated rows count each time. Only the columns ``text``,
    ``lang`` and ``source`` are read; an empty table gives no rows.
    """
    texts = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = written(texts.mapInArrow(count_terms, COUNTS).groupBy("lang", "source", "term")
                     .agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")), "term-counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("documents").alias("documents")).where(F.col("documents") >= least)
    counts = written(counts.join(kept.select("lang", "term"), ["lang", "term"], "left_semi").drop("documents"), "kept-terms")
    sizes = counts.groupBy("lang").agg(F.count_distinct("term").alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
    groups = written(groups.na.fill(0, ["total", "terms"]).withColumn("shards", F.ceil(F.greatest("terms", F.lit(1)) / SHARD_TERMS)), "term-groups")
    dealt = groups.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)))
    placed = (counts.join(groups.select("lang", "shards").distinct(), "lang")
              .withColumn("shard", F.pmod(F.xxhash64("term"), "shards")).drop("shards"))
    parts = (dealt.groupBy("lang", "shard").cogroup(placed.groupBy("lang", "shard"))
             .applyInPandas(_shard, "lang string, source string, part string, item string, value long"))
    found = parts.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return found.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= BEST_TERMS))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Divergence of the sources of each language, over all documents."""
    return divergences(read_table(spark, folder, "documents"))
