"""Repeated lines dropped across documents, with levelled sorted runs of line hashes.

Documents arrive in batches. A run holds the hashes of the lines that a batch
saw first, each with the document that keeps the line. Runs are bucketed and
sorted by hash, so a new batch's hashes are merge-joined with every run without
moving or sorting the runs again. What no run holds becomes a run of its own.
Whenever a level has ``FANOUT`` runs, they are merged into one of the next
level, so a batch meets few runs however many came before.

A line stays if the new run names its document. That join has the document in
its key, so a line that a third of all documents share is spread over its
documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import read_table, written
from tillroll.session import fresh_folder

WHITE = " \t\n\x0b\f\r"
LEAST_CHARS = 10
"""Code points that a line needs, without white space at its ends, to count as repeated."""
BATCHES = 4
"""Batches that a whole table is cut into, by ascending id."""
FANOUT = 3
LINE_ID = ("h1", "h2")
DOCUMENT_ID = ("doc", "copy")


def _key(text: Column) -> Column:
    """Text with only A to Z in lower case."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def line_hashes(documents: DataFrame, text: str = "text") -> DataFrame:
    """``doc``, ``copy`` (a hash of the text), ``line`` (from 0) and a 128-bit hash of each line that is long enough to count."""
    lines = documents.select(*DOCUMENT_ID, F.posexplode(F.split(_key(F.col(text)), "\n")).alias("line", "_text"))
    lines = lines.withColumn("_text", F.trim("_text", F.lit(WHITE))).where(F.char_length("_text") >= LEAST_CHARS)
    return lines.select(*DOCUMENT_ID, "line", F.xxhash64("_text").alias("h1"), F.xxhash64(F.lit(11), "_text").alias("h2"))


class LineRuns:
    """Hashes of the lines seen so far, as levelled runs in a folder of the shared work area.

    Runs are external tables, since Spark knows the buckets of tables alone;
    ``close`` takes them out of the catalog.
    """

    def __init__(self, spark: SparkSession, fanout: int = FANOUT):
        self.spark, self.fanout = spark, fanout
        self.folder = fresh_folder(spark, "line-runs")
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = [[]]

    def _store(self, rows: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        (rows.repartition(self.buckets, *LINE_ID).write.bucketBy(self.buckets, *LINE_ID).sortBy(*LINE_ID)
         .option("path", f"{self.folder}/{name}").saveAsTable(name))
        return name

    def _compact(self) -> None:
        for level, names in enumerate(self.levels):
            if len(names) >= self.fanout:
                merged = self.spark.table(names[0])
                for name in names[1:]:
                    merged = merged.unionByName(self.spark.table(name))
                if level + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[level + 1].append(self._store(merged))
                self._forget(names)
                self.levels[level] = []

    def _forget(self, names: list[str]) -> None:
        for name in names:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def add(self, lines: DataFrame) -> DataFrame:
        """Take a batch of ``line_hashes``; returns ``doc``, ``copy`` and ``line`` of those seen before.

        Within the batch the smallest id keeps a line, with all its repeats in
        that document; documents without id come last.
        """
        self._compact()
        first = lines.groupBy(*LINE_ID).agg(F.min("doc").alias("doc"), F.min(F.when(F.col("doc").isNull(), F.col("copy"))).alias("copy"))
        for name in [n for level in self.levels for n in level]:
            first = first.join(self.spark.table(name), list(LINE_ID), "left_anti")
        run = self._store(first)
        self.levels[0].append(run)
        keeps = self.spark.table(run).select(*LINE_ID, *_document())
        repeated = lines.select("*", *_document()).join(keeps, [*LINE_ID, "_doc", "_copy"], "left_anti")
        return repeated.select(*DOCUMENT_ID, "line")

    def close(self) -> None:
        for names in self.levels:
            self._forget(names)


def _document() -> list[Column]:
    """The document as two columns without nulls, to join on: its id, or the hash of its text if it has none."""
    return [F.coalesce("doc", F.lit(-2**63)).alias("_doc"), F.when(F.col("doc").isNull(), F.col("copy")).otherwise(0).alias("_copy")]


def without_repeated_lines(documents: DataFrame, key: str = "doc_id", text: str = "text", batches: int = BATCHES,
                           fanout: int = FANOUT) -> DataFrame:
    """Documents without the lines that a document of smaller id holds too.

    Lines are compared without white space at their ends and with A to Z in
    lower case; those under ten code points always stay. Of a repeated line,
    the document with the smallest ``key`` keeps all its occurrences. Kept
    lines stay as they are, joined by line feeds. Null and empty texts are one
    empty line. Rows that share an id count as one document. Rows without id
    follow all others, and equal texts among them count as one document.

    Returns the columns of ``documents``, with ``text`` changed, and ``n_lines``
    (before dropping) and ``n_dropped``, which replace columns of these names.
    """
    spark = documents.sparkSession
    others = [c for c in documents.columns if c not in ("n_lines", "n_dropped")]
    packed = documents.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"), F.col(key).cast("long").alias("doc"),
                              F.coalesce(F.col(text), F.lit("")).alias("text"))
    packed = packed.withColumn("copy", F.xxhash64("text"))
    cuts = packed.agg(F.percentile_approx("doc", [i / batches for i in range(1, batches)], 1000)).first()[0] or []
    batch = sum([(F.col("doc") > cut).cast("int") for cut in sorted(set(cuts))], F.lit(0))
    lines = written(line_hashes(packed).withColumn("batch", F.coalesce(batch, F.lit(len(set(cuts))))), "line-hashes", partition_by="batch")
    runs = LineRuns(spark, fanout)
    try:
        repeated = None
        for n in range(len(set(cuts)) + 1):
            found = written(runs.add(lines.where(F.col("batch") == n)), "repeated-lines")
            repeated = found if repeated is None else repeated.unionByName(found)
    finally:
        runs.close()
    dropped = (repeated.groupBy(*DOCUMENT_ID).agg(F.collect_set("line").alias("dropped"))
               .select(F.col("doc").alias("_doc"), F.col("copy").alias("_copy"), "dropped"))
    joined = packed.join(dropped, F.equal_null("doc", "_doc") & (F.col("copy") == F.col("_copy")), "left")
    # A generated column is split once a document; a projected one would be split again for each line.
    joined = joined.select("row", "text", "dropped", F.explode(F.array(F.split("text", "\n"))).alias("lines"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    kept = F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n")
    changed = F.when(F.col("dropped").isNull(), F.col(f"row.`{text}`")).otherwise(kept)
    return joined.select(*[changed.alias(c) if c == text else F.col(f"row.`{c}`").alias(c) for c in others],
                         F.size("lines").cast("long").alias("n_lines"), F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))


def document_line_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each document, how many of them repeat those of others, and a digest of the text that stays."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    kept = without_repeated_lines(documents)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
