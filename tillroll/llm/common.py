"""Helpers shared by the training-data operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import fresh_folder

WORD = r"[^\x20\x09-\x0D]+"
"""A word: a run of characters other than ASCII white space."""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet dataset of the corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, purpose: str, partition_by: str | None = None) -> DataFrame:
    """Write an intermediate result to a new folder of the shared work area and read it back.

    Later steps then start from files that outlive any executor, instead of
    recomputing or holding the rows in executor memory.
    """
    path = f"{fresh_folder(df.sparkSession, purpose)}-{uuid.uuid4().hex[:6]}"
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_hash(df: DataFrame, *skip: str) -> Column:
    """A 64-bit hash of all hashable columns of a row, for keys that are null."""
    names = [f.name for f in df.schema.fields if f.name not in skip and "map" not in f.dataType.simpleString()]
    return F.xxhash64(*[F.col(f"`{n}`") for n in names]) if names else F.lit(0).cast("long")


def fixed_rows(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """A small table of parameters or of figures whose number doesn't grow with the documents."""
    return spark.createDataFrame(rows, schema)


BROADCAST_ROWS = 4_000_000
"""Rows of one or two numbers that are broadcast at most, about 100 MB as a hash table."""


def small_side(df: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast a written table of narrow rows if it has few enough; a larger one is left to a shuffled join."""
    return F.broadcast(df) if df.count() <= most else df


def hash_bound(rows: int, most: int) -> int:
    """The 64-bit hash below which about twice ``most`` of so many rows lie, or all of them.

    Sorting only those to take ``most`` keeps the others away from the task that sorts.
    """
    return -2**63 + (2**64 - 1) * min(rows, 2 * most) // max(rows, 1)


def by_id(documents: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Documents whose ``doc_id`` is (``left_semi``) or is not (``left_anti``) in a written table of ids, whatever their other columns are called."""
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"))
    return rows.join(small_side(ids.toDF("id")), F.col("row.doc_id") == F.col("id"), how).select("row.*")


# Lower-cases A-Z and turns other ASCII characters, but for letters and digits, into spaces.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
              for b in range(256))


def folded_words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters in lower case, digits and other characters beyond ASCII, in UTF-8."""
    return (text or "").encode("utf-8", "replace").translate(_FOLD).split()
