"""Slowly changing dimensions.

Type 1 keeps the latest version per key. Type 2 keeps every version with
the interval in which it was current; when versions arrive late, the
intervals of every key that received a version are rebuilt from all of
its versions, so arrival order never changes the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.latest import latest_per_key
from tillroll.operators.running import next_version_time


def scd1(versions: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]) -> DataFrame:
    """One row per key: its greatest version by ``order_by`` (then other columns as text)."""
    return latest_per_key(versions, keys, order_by)


def scd2(versions: DataFrame, keys: Sequence[str], version: str, order_by: Sequence[str | Column],
         valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """Every distinct version per key with ``[valid_from, valid_to)``; the newest is open (null).

    Rows sharing a key and ``version`` are one version, chosen by
    ``order_by`` (then other columns as text). ``valid_to`` is the key's next
    greater version time, computed without a per-key window (see
    ``next_version_time``), so a key with very many versions stays cheap.
    """
    one = latest_per_key(versions, [*keys, version], order_by)
    key = keys[0] if len(keys) == 1 else "_key"
    if len(keys) > 1:
        one = one.withColumn("_key", F.struct(*keys))
    out = next_version_time(one, key, version, valid_to).withColumnRenamed(version, valid_from)
    return out.drop("_key") if len(keys) > 1 else out


def rebuild_touched(history: DataFrame | None, new_versions: DataFrame, keys: Sequence[str], build,
                    to_versions) -> DataFrame:
    """Rebuild the history of keys that received versions; other keys keep their rows as built.

    ``build`` turns version rows into history rows and ``to_versions`` turns
    history rows back into version rows.
    """
    if history is None:
        return build(new_versions)
    touched = new_versions.select(*keys).distinct()
    kept = history.join(touched, list(keys), "left_anti")
    redo = to_versions(history.join(touched, list(keys), "left_semi")).unionByName(new_versions)
    return kept.unionByName(build(redo))
