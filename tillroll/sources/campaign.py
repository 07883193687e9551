"""Campaign CSV files: parse, quarantine bad lines, append each file once.

A landed file is one distinct ``(file_name, file_modified_at)``: identical
copies count once, a re-upload under the same name with a later time is a
new file. Lines are parsed against a caller-given schema with built-in
expressions; a line with the wrong field count, or a value that does not
parse, goes to the quarantine with its file, line number and reason.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.parsing import (csv_fields, parse_boolean, parse_decimal, parse_integer,
                                        parse_timestamp, unquote)
from tillroll.session import fresh_folder, prepare
from tillroll.sources.tables import Sources


@dataclass(frozen=True)
class Field:
    """A CSV field: name, kind (``integer``, ``text``, ``timestamp``, ``decimal``, ``boolean``)."""

    name: str
    kind: str
    nullable_if_empty: bool = False
    precision: int = 10
    scale: int = 4


# The campaign file layout, in column order of the header line.
CAMPAIGN_FIELDS = (
    Field("campaign_id", "integer"),
    Field("campaign_name", "text"),
    Field("channel", "text"),
    Field("customer_id", "integer", nullable_if_empty=True),
    Field("sent_at", "timestamp"),
    Field("cost_usd", "decimal", precision=10, scale=4),
    Field("converted", "boolean"),
)

FILE_KEY = ("source_file", "file_modified_at")


def _parse(text: Column, f: Field) -> tuple[Column, Column]:
    """(value, ok) of one field's text."""
    if f.kind == "text":
        return text, F.lit(True)
    if f.kind == "integer":
        value = parse_integer(text)
    elif f.kind == "timestamp":
        value = parse_timestamp(text)
    elif f.kind == "decimal":
        value = parse_decimal(text, f.precision, f.scale)
    elif f.kind == "boolean":
        value = parse_boolean(text)
    else:
        raise ValueError(f"unknown field kind {f.kind}")
    if f.nullable_if_empty:
        return F.when(text != "", value), (text == "") | value.isNotNull()
    return value, value.isNotNull()


def distinct_file_lines(lines: DataFrame) -> DataFrame:
    """Landed lines with identical copies of a file counted once."""
    return (lines.select(F.col("file_name").alias("source_file"), "file_modified_at", "line_no", "line")
            .dropDuplicates(["source_file", "file_modified_at", "line_no"]))


def parse_lines(lines: DataFrame, fields: Sequence[Field] = CAMPAIGN_FIELDS) -> DataFrame:
    """Data lines (not the header, not empty) with parsed fields and a rejection reason (null if good).

    ``lines`` has ``source_file, file_modified_at, line_no, line``.
    """
    data = lines.where((F.col("line_no") > 1) & (F.col("line") != ""))
    # A generated column is computed once a line; a projected one would be repeated in every expression on a field.
    parts = data.select("*", F.explode(F.array(csv_fields("line"))).alias("_f"))
    cols, oks = [], []
    for i, f in enumerate(fields):
        text = unquote(F.get("_f", F.lit(i)))
        value, ok = _parse(text, f)
        cols.append(value.alias(f.name))
        oks.append(ok)
    count_ok = F.size("_f") == len(fields)
    all_ok = oks[0]
    for ok in oks[1:]:
        all_ok = all_ok & ok
    reason = (F.when(~count_ok, F.lit("field_count"))
              .when(~F.coalesce(all_ok, F.lit(False)), F.lit("bad_value")))
    safe = [F.when(count_ok, c).alias(f.name) for c, f in zip(cols, fields)]
    return parts.select(*safe, "source_file", "file_modified_at", "line_no", "line", reason.alias("reason"))


def good_rows(parsed: DataFrame, fields: Sequence[Field] = CAMPAIGN_FIELDS) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(
        *[f.name for f in fields], "source_file", "file_modified_at", "line_no")


def rejected_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(
        "source_file", "file_modified_at", "line_no", "line", "reason")


def new_files(lines: DataFrame, loaded: DataFrame | None) -> DataFrame:
    """Lines of files not yet in ``loaded`` (a table with the file key columns)."""
    if loaded is None:
        return lines
    return lines.join(loaded.select(*FILE_KEY).distinct(), list(FILE_KEY), "left_anti")


@dataclass
class AppendResult:
    table: DataFrame
    quarantine: DataFrame


def append_campaign_lines(spark: SparkSession, table_path: str, quarantine_path: str, files_path: str,
                          lines: DataFrame, fields: Sequence[Field] = CAMPAIGN_FIELDS) -> AppendResult:
    """Append the good lines of not-yet-loaded files to the campaign table; quarantine bad lines.

    Files already recorded in the loaded-files log are skipped, so a retry
    after a failure (or a file offered twice) adds nothing. The log is
    appended last, after both the table and the quarantine writes.
    """
    loaded = _read_or_none(spark, files_path)
    todo = new_files(distinct_file_lines(lines), loaded)
    parsed = parse_lines(todo, fields)
    # A retry after a partial run may find rows of a file in the table already; drop those.
    existing = _read_or_none(spark, table_path)
    good = good_rows(parsed, fields)
    if existing is not None:
        good = good.join(existing.select(*FILE_KEY).distinct(), list(FILE_KEY), "left_anti")
    good.write.mode("append").parquet(table_path)
    rejected = rejected_rows(parsed)
    quarantined = _read_or_none(spark, quarantine_path)
    if quarantined is not None:
        rejected = rejected.join(quarantined.select(*FILE_KEY).distinct(), list(FILE_KEY), "left_anti")
    rejected.write.mode("append").parquet(quarantine_path)
    todo.select(*FILE_KEY).distinct().write.mode("append").parquet(files_path)
    return AppendResult(spark.read.parquet(table_path), spark.read.parquet(quarantine_path))


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        df = spark.read.parquet(path)
        df.schema
        return df
    except Exception as e:  # a missing folder means nothing was written yet
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise


def landed_files(lines: DataFrame, since: datetime) -> DataFrame:
    """Files that landed strictly after ``since``, with their number of distinct line numbers."""
    return (lines.where(F.col("file_modified_at") > F.lit(since))
            .groupBy("file_name", "file_modified_at")
            .agg(F.count_distinct("line_no").alias("lines")))


def campaign_csv_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append every landed campaign file, once per file, to one typed campaign table."""
    prepare(spark)
    root = fresh_folder(spark, "campaigns")
    result = append_campaign_lines(spark, f"{root}/campaigns", f"{root}/campaign_rejects",
                                   f"{root}/campaign_files", Sources(spark, source_dir).campaign_lines)
    return result.table


def campaign_line_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaign lines that fail parsing, with file, line number and reason."""
    prepare(spark)
    return rejected_rows(parse_lines(distinct_file_lines(Sources(spark, source_dir).campaign_lines)))


def new_campaign_file_scan(spark: SparkSession, source_dir: str,
                           since: datetime = datetime(2026, 10, 1)) -> DataFrame:
    """Campaign files that landed after ``since`` (UTC), as the extract step lists them."""
    prepare(spark)
    return landed_files(Sources(spark, source_dir).campaign_lines, since.replace(tzinfo=timezone.utc))
