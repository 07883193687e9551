"""Data-quality rules: failure counts, failing rows and grading.

Row-level rules of one table (not null, expression, negative amounts) are
counted in a single aggregate pass with ``count_if``; uniqueness and
accepted values group by the column (partial aggregation keeps hot values
cheap); relationships are anti joins against the distinct parent keys.
Every rule yields one row ``(table_name, column_name, check_name,
failures)``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.vocab import ERROR_AFTER, WARN_AFTER

REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("check_name", T.StringType()),
    T.StructField("failures", T.LongType()),
])

NOT_NULL = "not_null"
UNIQUE = "unique"
ACCEPTED_VALUES = "accepted_values"
RELATIONSHIPS = "relationships"
EXPRESSION = "expression_is_true"
NO_NEGATIVE = "no_negative_amounts"


@dataclass(frozen=True)
class Rule:
    """One declared rule on a table column.

    ``arg`` is the allowed values (accepted_values), the parent
    ``(table, column)`` (relationships) or the whole predicate as SQL
    (expression_is_true, where null passes). ``error_after`` is the failure
    count above which the rule errors; ``warn_after`` the count above which
    it warns.
    """

    table: str
    column: str
    check: str
    arg: object = None
    error_after: int = ERROR_AFTER
    warn_after: int = WARN_AFTER
    blocking: bool = True
    tags: tuple[str, ...] = field(default=())


def _stack(agg_row: DataFrame, items: Sequence[tuple[str, str, str, str]]) -> DataFrame:
    """Turn one aggregate row with a count per rule into one report row per rule."""
    structs = [F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                        F.lit(k).alias("check_name"), F.col(a).cast("bigint").alias("failures"))
               for t, c, k, a in items]
    return agg_row.select(F.inline(F.array(*structs)))


def row_level_counts(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Not-null, expression and negative-amount rules of one table in one pass."""
    aggs, items = [], []
    for i, r in enumerate(rules):
        if r.check == NOT_NULL:
            cond = F.col(r.column).isNull()
        elif r.check == EXPRESSION:
            cond = ~F.expr(str(r.arg))
        elif r.check == NO_NEGATIVE:
            cond = F.col(r.column) < 0
        else:
            raise ValueError(f"not a row-level rule: {r.check}")
        aggs.append(F.count_if(F.coalesce(cond, F.lit(False))).alias(f"_r{i}"))
        items.append((r.table, r.column, r.check, f"_r{i}"))
    return _stack(df.agg(*aggs), items)


def duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-null values held by more than one row, with their row counts."""
    return (df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1))


def unique_count(df: DataFrame, table: str, column: str) -> DataFrame:
    """Failures of ``unique``: distinct non-null values held by more than one row."""
    dup = duplicate_values(df, column)
    return dup.agg(F.count(F.lit(1)).alias("_n")).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
        F.lit(UNIQUE).alias("check_name"), F.col("_n").cast("bigint").alias("failures"))


def values_outside(df: DataFrame, column: str, allowed: Sequence) -> DataFrame:
    """Distinct non-null values outside ``allowed`` (exact match) with their row counts."""
    c = F.col(column)
    return (df.where(c.isNotNull() & ~c.isin(*allowed)).groupBy(c.alias("bad_value"))
            .agg(F.count(F.lit(1)).alias("rows")))


def accepted_values_count(df: DataFrame, table: str, column: str, allowed: Sequence) -> DataFrame:
    """Failures of ``accepted_values``: one per distinct value outside the list."""
    return values_outside(df, column, allowed).agg(F.count(F.lit(1)).alias("_n")).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
        F.lit(ACCEPTED_VALUES).alias("check_name"), F.col("_n").cast("bigint").alias("failures"))


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-null key has no parent row."""
    keys = parent.select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull()).distinct()
    return child.where(F.col(column).isNotNull()).join(keys, column, "left_anti")


def relationships_count(child: DataFrame, table: str, column: str, parent: DataFrame,
                        parent_column: str) -> DataFrame:
    """Failures of ``relationships``: child rows with an unknown non-null key."""
    return orphans(child, column, parent, parent_column).agg(F.count(F.lit(1)).alias("_n")).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
        F.lit(RELATIONSHIPS).alias("check_name"), F.col("_n").cast("bigint").alias("failures"))


def run_rules(tables: dict[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """Failure counts of every rule, one row each, in rule order of appearance per kind."""
    parts: list[DataFrame] = []
    by_table: dict[str, list[Rule]] = {}
    for r in rules:
        if r.check in (NOT_NULL, EXPRESSION, NO_NEGATIVE):
            by_table.setdefault(r.table, []).append(r)
    for table, rs in by_table.items():
        parts.append(row_level_counts(tables[table], rs))
    for r in rules:
        df = tables[r.table]
        if r.check == UNIQUE:
            parts.append(unique_count(df, r.table, r.column))
        elif r.check == ACCEPTED_VALUES:
            parts.append(accepted_values_count(df, r.table, r.column, list(r.arg)))
        elif r.check == RELATIONSHIPS:
            parent_table, parent_column = r.arg
            parts.append(relationships_count(df, r.table, r.column, tables[parent_table], parent_column))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def grade(report: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``status``: 'pass' at 0 failures, 'warn' up to the rule's error threshold, else 'error'."""
    spark = report.sparkSession
    limits = spark.createDataFrame(
        [(r.table, r.column, r.check, r.warn_after, r.error_after, r.blocking) for r in rules],
        "table_name string, column_name string, check_name string, warn_after long, error_after long, "
        "blocking boolean")
    j = report.join(F.broadcast(limits), ["table_name", "column_name", "check_name"], "left")
    status = (F.when(F.col("failures") > F.col("error_after"), F.lit("error"))
              .when(F.col("failures") > F.col("warn_after"), F.lit("warn"))
              .otherwise(F.lit("pass")))
    return j.select("table_name", "column_name", "check_name", "failures", status.alias("status"),
                    "blocking")


def failing_rows(tables: dict[str, DataFrame], rules: Sequence[Rule], keys: dict[str, str]) -> DataFrame:
    """The rows that fail each rule: ``table_name``, ``column_name``, ``check_name``, ``row_id`` and ``bad_value`` as text.

    ``keys`` names the column of each table that gives ``row_id``. Rules that look at one
    row share a pass over their table. Of a repeated value every row fails ``unique``.
    """
    parts, by_table = [], {}
    for r in rules:
        df, value = tables[r.table], F.col(r.column)
        if r.check == UNIQUE:
            bad = df.join(duplicate_values(df, r.column).select(r.column), r.column, "left_semi")
        elif r.check == RELATIONSHIPS:
            bad = orphans(df, r.column, tables[r.arg[0]], r.arg[1])
        else:
            fails = {NOT_NULL: value.isNull(), NO_NEGATIVE: value < 0}.get(r.check)
            if fails is None:
                fails = ~F.expr(str(r.arg)) if r.check == EXPRESSION else ~value.isin(*r.arg)
            by_table.setdefault(r.table, []).append(F.when(fails, _failure(r)))
            continue
        parts.append(bad.select(F.col(keys[r.table]).alias("row_id"), _failure(r).alias("f")).withColumn("table_name", F.lit(r.table)))
    for table, failures in by_table.items():
        found = F.explode(F.array_compact(F.array(*failures))).alias("f")
        parts.append(tables[table].select(F.col(keys[table]).alias("row_id"), found).withColumn("table_name", F.lit(table)))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("table_name", "f.column_name", "f.check_name", "row_id", "f.bad_value")


def _failure(rule: Rule) -> Column:
    return F.struct(F.lit(rule.column).alias("column_name"), F.lit(rule.check).alias("check_name"),
                    F.col(rule.column).cast("string").alias("bad_value"))
