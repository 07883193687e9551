"""Tables split by key hash, of which a run writes only the parts that change.

A table is a set of parts, one folder each; a row's part follows from the hash
of its split column. A run compares fresh rows with the stored ones. It writes the
rows that differ beside the table, and readers put them in place of the stored ones.
Where many differ, it writes their parts to new folders instead. All other files are left alone.

Nothing is visible to others until ``commit`` appends one record that names the
folders of every table and the time up to which the run took its input. So a run
that fails leaves tables and mark as they were, and repeating it starts from
the same state. One writer at a time is assumed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.joins import broadcast_if_bounded
from tillroll.sources.store import COMPRESSION

_RECORD = "version long, mark long, tables string"
_PART = "hash_part"
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
PARTS = 16
"""Parts of a table; with more, a small change rewrites less and a full read opens more files."""

REWRITE_SHARE = 0.2
"""Share of a table's rows that may stand beside it as changes, before its changed parts are rewritten."""


@dataclass(frozen=True)
class Keyed:
    """A table: its name, unique key, and the column by which it is split and replaced.

    A difference in ``unseen`` columns alone is no change. One in ``hidden`` columns is written but not reported.
    """

    name: str
    keys: tuple[str, ...]
    split_by: str
    unseen: tuple[str, ...] = ()
    hidden: tuple[str, ...] = ()


@dataclass(frozen=True)
class Change:
    """What one replacement did: counts, and the changed rows as ``old`` and ``new`` structs (null where absent)."""

    table: str
    row_count: int
    inserted: int
    updated: int
    removed: int
    rows: DataFrame


class Lake:
    """The tables below one folder, as last committed plus what this object has replaced since."""

    def __init__(self, spark: SparkSession, root: str, parts: int = PARTS):
        self.spark, self.root, self.parts = spark, root.rstrip("/"), parts
        last = self._last()
        self.version = last["version"] if last else 0
        self.mark = None if last is None or last["mark"] is None else _EPOCH + timedelta(microseconds=last["mark"])
        self.tables: dict[str, dict] = json.loads(last["tables"]) if last else {}

    def _last(self):
        try:
            return self.spark.read.schema(_RECORD).json(f"{self.root}/_commits").orderBy(F.desc("version")).first()
        except AnalysisException:
            return None

    def commit(self, mark: datetime | None = None) -> None:
        """Make the replaced tables current, together with the time up to which their input was taken."""
        self.version, self.mark = self.version + 1, mark or self.mark
        micros = None if self.mark is None else (self.mark - _EPOCH) // timedelta(microseconds=1)
        (self.spark.createDataFrame([(self.version, micros, json.dumps(self.tables))], _RECORD).coalesce(1)
         .write.mode("append").json(f"{self.root}/_commits"))

    def files(self, name: str) -> dict[str, str]:
        """Where the rows of each part are: its folder, and that of changes to it."""
        if name not in self.tables:
            return {}
        parts, beside = self.tables[name]["parts"], self.tables[name].get("beside")
        changed = {str(p): n for p, n in beside["parts"]} if beside else {}
        return {p: parts.get(p, "") + (f" {changed[p]}" if p in changed else "") for p in sorted({*parts, *changed})}

    def read(self, name: str, parts: Iterable[int] | None = None) -> DataFrame | None:
        """A table, or some parts of it; None if it doesn't exist."""
        if name not in self.tables:
            return None
        schema = T.StructType.fromJson(json.loads(self.tables[name]["schema"]))
        wanted = None if parts is None else {str(p) for p in parts}
        folders = [f for p, f in self.tables[name]["parts"].items() if wanted is None or p in wanted]
        rows = self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)
        beside = self.tables[name].get("beside")
        if not beside:
            return rows
        added = self.spark.read.schema(schema).parquet(beside["added"])
        if parts is not None:
            added = added.where(self._part(self.tables[name]["split_by"]).isin([int(p) for p in wanted]))
        return self._without(rows, self.spark.read.parquet(beside["gone"]), beside["rows"]).unionByName(added)

    def _without(self, rows: DataFrame, gone: DataFrame, bound: int) -> DataFrame:
        """Rows whose key, nulls being equal, is not among those of ``gone``, which has ``bound`` rows at most."""
        keys = gone.columns
        gone = broadcast_if_bounded(gone.toDF(*[f"_gone_{k}" for k in keys]), bound)
        same = [F.col(k).eqNullSafe(F.col(f"_gone_{k}")) for k in keys]
        return rows.join(gone, same, "left_anti")

    def _part(self, column: Column | str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(self.parts)).cast("int")

    def _parts_of(self, values: DataFrame) -> list[int]:
        """The parts in which values of a single column lie; at most ``self.parts`` numbers."""
        return [r[0] for r in values.select(self._part(values.columns[0]).alias("p")).distinct().collect()]

    def keep(self, df: DataFrame, purpose: str) -> DataFrame:
        """Write rows that a run reads again to a folder of their own."""
        path = f"{self.root}/_runs/{purpose}-{uuid.uuid4().hex}"
        df.write.parquet(path, compression=COMPRESSION)
        return self.spark.read.schema(df.schema).parquet(path)

    def keep_keys(self, keys: DataFrame, purpose: str) -> DataFrame:
        """Write keys that a run selects rows by; few enough are sent to the rows, which then aren't shuffled."""
        kept = self.keep(keys, purpose)
        return broadcast_if_bounded(kept, kept.count())

    def replace(self, table: Keyed, fresh: DataFrame, scope: DataFrame | None = None) -> Change:
        """Replace all rows whose split column is in ``scope`` by ``fresh``; without scope, the whole table.

        ``scope`` has one column of distinct values. Rows of ``fresh`` belong to the scope and are unique by key.
        """
        if table.name not in self.tables:
            return self._create(table, fresh)
        split, keys = table.split_by, list(table.keys)
        touched = None if scope is None else self._parts_of(scope)
        if touched == []:
            return self._unchanged(table)
        fresh = self.keep(fresh, table.name)
        if scope is None:
            old, new = self._unequal(table, self.read(table.name), fresh)
        else:
            scope = scope.toDF(split)
            old, new = self.read(table.name, touched).join(scope, split, "left_semi"), fresh
        whole = [F.struct(*fresh.columns).alias(side) for side in ("old", "new")]
        both = old.select(*keys, whole[0]).join(new.select(*keys, whole[1]), keys, "full_outer")
        seen = [c for c in fresh.columns if c not in (*table.unseen, *table.hidden)]

        def differs(columns: Sequence[str]) -> Column:
            return ~F.equal_null(*[F.struct(*[F.col(f"{side}.{c}") for c in columns]) for side in ("old", "new")])

        kind = F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), "removed").when(differs(seen), "updated")
        if table.hidden:
            kind = kind.when(differs(table.hidden), "hidden")
        rows = self.keep(both.select("old", "new", kind.alias("kind")).where("kind is not null"), f"{table.name}-changes")
        places = F.array_compact(F.array(*[F.when(F.col(side).isNotNull(), self._part(F.col(f"{side}.{split}"))) for side in ("old", "new")]))
        found = rows.select("kind", places.alias("parts"))
        found = found.groupBy("kind", "parts").count().collect()
        counts = {k: sum(r["count"] for r in found if r["kind"] == k) for k in ("inserted", "updated", "removed")}
        touched = sorted({p for r in found for p in r["parts"]})
        state = self.tables[table.name]
        beside = state.get("beside") or {"rows": 0, "parts": []}
        changed = sum(r["count"] for r in found)
        if touched and beside["rows"] + changed > REWRITE_SHARE * state["rows"]:
            self._write(table, fresh, scope, sorted({*touched, *[p for p, _ in beside["parts"]]}))
        elif touched:
            self._put_beside(table, rows, touched, changed)
        state["rows"] += counts["inserted"] - counts["removed"]
        return Change(table.name, state["rows"], **counts, rows=rows.where("kind != 'hidden'"))

    def _unequal(self, table: Keyed, old: DataFrame, new: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The rows of two whole states of a table whose key has no equal row on the other side.

        Rows are compared by a 64-bit hash, so that only keys and hashes are shuffled. Nulls
        are hashed as flags, since the hash function passes over them.
        """
        keys = list(table.keys)
        seen = [c for c in new.columns if c not in (*table.unseen, *keys)]
        content = F.xxhash64(*[part for c in seen for part in (F.col(c), F.col(c).isNull())])
        sides = [df.select(*keys, content.alias(name)) for df, name in ((old, "_old"), (new, "_new"))]
        differ = self.keep(sides[0].join(sides[1], keys, "full_outer").where("not (_old <=> _new)").select(*keys), f"{table.name}-unequal")
        differ = broadcast_if_bounded(differ.distinct(), differ.count())
        same = [F.col(k).eqNullSafe(F.col(f"_differs_{k}")) for k in keys]
        differ = differ.toDF(*[f"_differs_{k}" for k in keys])
        return old.join(differ, same, "left_semi"), new.join(differ, same, "left_semi")

    def _put_beside(self, table: Keyed, rows: DataFrame, touched: list[int], count: int) -> None:
        """Add changed rows to those that stand beside the table."""
        state, keys = self.tables[table.name], list(table.keys)
        gone = rows.where("old is not null").select(*[f"old.{k}" for k in keys])
        added = rows.where("new is not null").select("new.*")
        beside = state.get("beside")
        if beside:
            earlier = self.spark.read.schema(added.schema).parquet(beside["added"])
            added = self._without(earlier, gone, count).unionByName(added)
            gone = self.spark.read.parquet(beside["gone"]).unionByName(gone)
        name = uuid.uuid4().hex[:8]
        paths = {kind: f"{self.root}/{table.name}/{self.version + 1:06d}-{name}-{kind}" for kind in ("gone", "added")}
        gone.write.parquet(paths["gone"], compression=COMPRESSION)
        added.write.parquet(paths["added"], compression=COMPRESSION)
        parts = dict(beside["parts"] if beside else []) | {p: name for p in touched}
        state["beside"] = paths | {"rows": count + (beside["rows"] if beside else 0), "parts": sorted(parts.items())}

    def _unchanged(self, table: Keyed) -> Change:
        row = T.StructType.fromJson(json.loads(self.tables[table.name]["schema"]))
        schema = T.StructType([T.StructField("old", row), T.StructField("new", row), T.StructField("kind", T.StringType())])
        return Change(table.name, self.tables[table.name]["rows"], 0, 0, 0, self.spark.createDataFrame([], schema))

    def _create(self, table: Keyed, fresh: DataFrame) -> Change:
        """Write a table for the first time; all its rows are new."""
        self.tables[table.name] = {"schema": fresh.schema.json(), "split_by": table.split_by, "rows": 0, "parts": {}}
        self._write(table, fresh, None, list(range(self.parts)))
        written = self.read(table.name)
        new = F.struct(*written.columns)
        rows = written.select(F.lit(None).cast(written.select(new.alias("new")).schema["new"].dataType).alias("old"), new.alias("new"),
                              F.lit("inserted").alias("kind"))
        self.tables[table.name]["rows"] = count = written.count()
        return Change(table.name, count, count, 0, 0, rows)

    def _write(self, table: Keyed, fresh: DataFrame, scope: DataFrame | None, touched: list[int]) -> None:
        rows = fresh if len(touched) == self.parts else fresh.where(self._part(table.split_by).isin(touched))
        if scope is not None:
            kept = self.read(table.name, touched).join(scope, table.split_by, "left_anti")
            rows = kept.select(*fresh.columns).unionByName(rows)
        path = f"{self.root}/{table.name}/{self.version + 1:06d}-{uuid.uuid4().hex[:8]}"
        # Each task writes its rows of every part: gathering the parts first would shuffle the whole table once more.
        rows.withColumn(_PART, self._part(table.split_by)).write.partitionBy(_PART).parquet(path, compression=COMPRESSION)
        files = self.spark.read.schema(rows.schema).parquet(path).inputFiles()
        filled = {int(f.split(f"/{_PART}=")[1].split("/")[0]) for f in files if f"/{_PART}=" in f}
        parts = {p: f for p, f in self.tables[table.name]["parts"].items() if int(p) not in touched}
        self.tables[table.name].pop("beside", None)
        self.tables[table.name]["parts"] = parts | {str(p): f"{path}/{_PART}={p}" for p in sorted(filled)}
