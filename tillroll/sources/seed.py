"""Typed load of a seed file whose fields arrived as text.

Each value is stripped of outer spaces and parsed strictly; a value that
does not have the stated form becomes null instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.parsing import parse_decimal, parse_integer, parse_timestamp
from tillroll.session import prepare
from tillroll.sources.tables import Sources


def typed_seed(seed: DataFrame) -> DataFrame:
    """``id`` bigint, ``amount`` decimal(10,2), ``created_at`` timestamp without zone; one row per input row."""
    return seed.select(
        parse_integer(F.trim("id")).alias("id"),
        parse_decimal(F.trim("amount"), 10, 2).alias("amount"),
        parse_timestamp(F.trim("created_at"), allow_t=True, ntz=True).alias("created_at"),
    )


def typed_seed_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the payment seed's text fields with fixed column types."""
    prepare(spark)
    return typed_seed(Sources(spark, source_dir).payment_seed)
