"""Key merges: change-data upserts, unconditional key replacement and guards.

Plain Parquet has no ``MERGE INTO``, so a merge is a function from the old
state and a batch of changes to the new state; writing it is separate (see
``sources.store``). Every merge here is one shuffle: both sides are tagged,
unioned and reduced per key with a map-side partial aggregate, which keeps
hot keys cheap and needs no full outer join.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.latest import latest_per_key, winner_struct, won_columns


def upsert_newer(target: DataFrame, changes: DataFrame, keys: Sequence[str], fields: Sequence[str],
                 *, version: str, change_order: Sequence[str | Column], run_ts: datetime,
                 replace_all: bool = False, merged_col: str | None = "_merged_at") -> DataFrame:
    """Apply a batch of change rows to a current-state table, newest version wins.

    - ``target``: current state; a key held twice keeps its row with the
      greatest ``version`` (then the other columns as text).
    - ``changes``: change rows, already without null keys; per key the one
      greatest by ``change_order`` applies.
    - A change whose ``version`` is strictly greater than the target's
      updates the row: ``fields`` and ``version`` from the change, and
      ``_operation = 'UPDATE'``. The target's ``_loaded_at`` is kept,
      unless ``replace_all`` asks for the whole row, with ``_loaded_at =
      run_ts``. A new key is inserted with ``_loaded_at = run_ts`` and
      ``_operation = 'INSERT'``. Other target rows stay as they are; nothing
      is deleted.
    - ``merged_col`` (if given) is ``run_ts`` on inserted or updated rows and
      keeps its old value elsewhere, so later models can select what changed.

    Equal or older changes leave the target untouched, so applying the same
    batch twice, or batches in any order, gives the same state.
    """
    keys = list(keys)
    run = F.lit(run_ts)
    t_cols = [*fields, version, "_loaded_at", "_operation"]
    has_merged = merged_col is not None and merged_col in target.columns
    if has_merged:
        t_cols.append(merged_col)
    tgt = target.select(*keys, *t_cols)
    t_struct = winner_struct(tgt, keys, [version])
    s_struct = winner_struct(changes, keys, change_order)
    # Union both sides with one struct column each, the other side null.
    t_side = tgt.select(*keys, t_struct.alias("_t"))
    s_side = changes.select(*keys, s_struct.alias("_s"))
    t_side = t_side.withColumn("_s", F.lit(None).cast(s_side.schema["_s"].dataType))
    s_side = s_side.select(*keys, F.lit(None).cast(t_side.schema["_t"].dataType).alias("_t"), "_s")
    both = t_side.select(*keys, "_t", "_s").unionByName(s_side)
    reduced = both.groupBy(*keys).agg(F.max("_t").alias("_t"), F.max("_s").alias("_s"))

    t, s = won_columns(tgt, keys, F.col("_t")), won_columns(changes, keys, F.col("_s"))
    is_insert = F.col("_t").isNull()
    is_update = F.col("_t").isNotNull() & F.col("_s").isNotNull() & (s[version] > t[version])
    changed = is_insert | is_update
    out = [F.col(k) for k in keys]
    for c in [*fields, version]:
        out.append(F.when(changed, s[c]).otherwise(t[c]).alias(c))
    if replace_all:
        loaded = F.when(changed, run).otherwise(t["_loaded_at"])
    else:
        loaded = F.when(is_insert, run).otherwise(t["_loaded_at"])
    out.append(loaded.alias("_loaded_at"))
    out.append(F.when(is_insert, F.lit("INSERT")).when(is_update, F.lit("UPDATE"))
               .otherwise(t["_operation"]).alias("_operation"))
    if merged_col is not None:
        previous = t[merged_col] if has_merged else F.lit(None).cast("timestamp")
        out.append(F.when(changed, run).otherwise(previous).alias(merged_col))
    return reduced.select(*out)


def current_versions(changes: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column],
                     first_load: str = "_loaded_at") -> DataFrame:
    """Current state of every key from all of its change rows.

    The current version is the greatest by ``order_by`` (then the other
    columns as text); ``first_load`` becomes the smallest value among all
    the key's rows, so later updates keep the first load time. Being a max
    and a min, the result is the same for any arrival order and for
    repeated rows, which is what makes stream and batch application agree.
    """
    cols = changes.columns
    out = latest_per_key(changes, keys, order_by,
                         extra_aggs=[F.min(first_load).alias("_first_load")])
    return out.select(*[F.col("_first_load").alias(c) if c == first_load else F.col(c) for c in cols])


def replace_by_key(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unconditional merge: batch rows replace target rows with the same key.

    Target rows of keys absent from the batch stay, duplicates included;
    every batch row is kept, newer or not.
    """
    untouched = target.join(batch.select(*keys).distinct(), list(keys), "left_anti")
    return untouched.unionByName(batch)


def prefer_batch(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                 order_by: Sequence[str | Column]) -> DataFrame:
    """Reduce both sides to one row per key and let the batch row win.

    One aggregate over the union: the side flag leads the ordering, so the
    batch's best row beats any target row, and each side's best row is its
    greatest by ``order_by`` (then the other columns as text).
    """
    cols = target.columns
    both = (target.select(*cols, F.lit(0).alias("_side"))
            .unionByName(batch.select(*cols, F.lit(1).alias("_side"))))
    won = latest_per_key(both, keys, [F.col("_side"), *order_by])
    return won.select(*cols)


def at_or_after_mark(source: DataFrame, target: DataFrame | None, column: str) -> DataFrame:
    """Rows of ``source`` at or after the newest ``column`` value of ``target``.

    The mark is inclusive, so a row exactly at it is processed again
    (merges downstream are idempotent). Rows with a null ``column`` never
    pass, except that an absent or empty target, or a null mark, keeps every
    source row: that is a full load.
    """
    if target is None:
        return source
    mark = target.select(F.max(column)).scalar()
    return source.where(mark.isNull() | (F.col(column) >= mark))


def schema_differences(source: DataFrame, target: DataFrame) -> list[tuple[str, str, str | None, str | None]]:
    """Columns that differ between two schemas, names compared without case.

    Returns ``(column_name, change, source_type, target_type)`` rows with
    change ``added`` (source only), ``removed`` (target only) or ``retyped``.
    """
    src = {f.name.lower(): (f.name, f.dataType.simpleString()) for f in source.schema.fields}
    tgt = {f.name.lower(): (f.name, f.dataType.simpleString()) for f in target.schema.fields}
    rows = []
    for low, (name, typ) in src.items():
        if low not in tgt:
            rows.append((name, "added", typ, None))
        elif tgt[low][1] != typ:
            rows.append((name, "retyped", typ, tgt[low][1]))
    for low, (name, typ) in tgt.items():
        if low not in src:
            rows.append((name, "removed", None, typ))
    return sorted(rows)


class SchemaChangeError(ValueError):
    """Raised when a merge is refused because the columns differ."""

    def __init__(self, differences):
        self.differences = differences
        super().__init__("schema differs from the target: " + "; ".join(
            f"{c} {k} ({s} vs {t})" for c, k, s, t in differences))


def guard_schema(source: DataFrame, target: DataFrame) -> None:
    """Refuse (raise) when ``source`` and ``target`` columns differ; the target is not touched."""
    diff = schema_differences(source, target)
    if diff:
        raise SchemaChangeError(diff)
