"""Nightly runs from changed records only, from bronze to gold.

Each layer passes the keys that really changed to the next, so a night's work
follows the night's changes:

- bronze takes the arrived rows; a row equal to the stored one is no change;
- staged customers, orders, lines and products are restaged where bronze changed,
  and the orders of a customer who enters or leaves staging with them;
- the line fact is rebuilt for orders with a change, and the order fact for
  customers with one, since sequence and running spend depend on all their orders.

A customer whom the source deleted stays in bronze as a row with ``_deleted``, so
that an older version that arrives late can't bring them back. Silver and gold leave them out.

All tables become current together at the end of the night (see ``sources.lake``).
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.joins import broadcast_if_bounded
from tillroll.operators.latest import latest_per_key
from tillroll.plans.bronze import CUSTOMER_COLUMNS, ORDER_COLUMNS, ORDER_VERSION_ORDER, merge_customers, with_merge_column
from tillroll.plans.marts import dim_customers_from, dim_products_from, order_fact, order_item_fact
from tillroll.plans.staging import stage_customers, stage_order_items, stage_orders, stage_products
from tillroll.session import fresh_folder, prepare, utc
from tillroll.sources.lake import Change, Keyed, Lake
from tillroll.sources.tables import CUSTOMER_FIELDS, LINE_FIELDS, PRODUCT_FIELDS, Sources

STAMPS = ("processed_at", "run_timestamp")
CUSTOMERS = Keyed("bronze_customers", ("customer_id",), "customer_id", unseen=("_merged_at",))
# The winning version's own load time decides later ties; the order shows its first load.
ORDERS = Keyed("bronze_orders", ("order_id",), "order_id", hidden=("_loaded_at",))
LINES = Keyed("bronze_order_lines", ("order_id", "item_sequence"), "order_id")
PRODUCTS = Keyed("bronze_products", ("product_id",), "product_id")
STG_CUSTOMERS = Keyed("stg_customers", ("customer_id",), "customer_id", STAMPS)
STG_ORDERS = Keyed("stg_orders", ("order_id",), "order_id", STAMPS)
STG_LINES = Keyed("stg_order_items", ("order_id", "item_sequence"), "order_id", STAMPS)
STG_PRODUCTS = Keyed("stg_products", ("product_id",), "product_id", STAMPS)
FACT = Keyed("fct_orders", ("order_id",), "customer_id", STAMPS)
LINE_FACT = Keyed("fct_order_items", ("order_id", "item_sequence"), "order_id", STAMPS)

REPORTED = (CUSTOMERS, ORDERS, STG_CUSTOMERS, STG_ORDERS, STG_LINES, FACT, LINE_FACT)
PRODUCT_NAMES = ("product_name", "category", "subcategory")
BUYER_FIELDS = ("first_name", "last_name", "email", "country")
"""What the order fact shows of a customer; other changes leave it as it is."""


@dataclass(frozen=True)
class Arrivals:
    """The rows that arrived since the run before; ``snapshot`` is bronze customers as earlier loads left them.

    ``customers`` has ``_deleted``, true where the source reports a deletion.
    """

    customers: DataFrame
    orders: DataFrame
    lines: DataFrame
    products: DataFrame
    snapshot: DataFrame | None = None


def arrived(src: Sources, after: datetime | None, through: datetime | None) -> Arrivals:
    """Source rows that arrived after one time and up to another; the first run takes the customer snapshot too."""
    def between(df: DataFrame, column: str) -> DataFrame:
        if after is not None:
            df = df.where(F.col(column) > F.lit(after))
        return df if through is None else df.where(F.col(column) <= F.lit(through))

    return Arrivals(between(src.customer_landing, "extracted_at").withColumn("_deleted", F.lit(False)), between(src.order_landing, "_loaded_at"),
                    between(src.order_lines, "_loaded_at"), between(src.products, "_loaded_at"),
                    src.customer_bronze if after is None else None)


def keys(changes: DataFrame, column: str) -> DataFrame:
    """Distinct values that a column has or had in changed rows."""
    both = F.explode(F.array(F.col(f"old.{column}"), F.col(f"new.{column}")))
    return changes.select(both.alias(column)).where(F.col(column).isNotNull()).distinct()


def either(*frames: DataFrame) -> DataFrame:
    """Distinct values of several one-column frames."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out.distinct()


def _fold(lake: Lake, table: Keyed, batch: DataFrame, order: tuple[str, ...], **settings) -> Change:
    """Add arrived rows to a table that keeps the latest one per key, together with the stored rows of their keys."""
    stored = lake.read(table.name)
    if stored is None:
        return lake.replace(table, latest_per_key(batch, list(table.keys), list(order), **settings))
    scope = lake.keep_keys(batch.select(table.split_by).distinct(), "scope")
    rows = stored.join(scope, table.split_by, "left_semi").unionByName(batch)
    return lake.replace(table, latest_per_key(rows, list(table.keys), list(order), **settings), scope)


def with_deletions(snapshot: DataFrame) -> DataFrame:
    """Bronze customers as earlier loads left them, none of them deleted."""
    return with_merge_column(snapshot).withColumn("_deleted", F.lit(False))


def merge_changes(lake: Lake, landing: DataFrame, run_ts: datetime, snapshot: DataFrame | None = None) -> Change:
    """Merge customer changes into the stored ones, reading the parts with their keys and writing those that change."""
    landing = landing.where(F.col("customer_id").isNotNull())
    stored = lake.read(CUSTOMERS.name)
    if stored is None:
        target, scope = with_deletions(snapshot), None
    else:
        scope = lake.keep_keys(landing.select("customer_id").distinct(), "scope")
        target = stored.join(scope, "customer_id", "left_semi")
    merged = merge_customers(target, landing, run_ts, fields=(*CUSTOMER_FIELDS, "_deleted"))
    return lake.replace(CUSTOMERS, merged.select(*CUSTOMER_COLUMNS, "_merged_at", "_deleted"), scope)


def fold_orders(lake: Lake, changes: DataFrame) -> Change:
    """Add order changes to the stored state of each order, reading and writing only what they touch."""
    rows = changes.select(*ORDER_COLUMNS).withColumn("_first_load", F.col("_loaded_at"))
    return _fold(lake, ORDERS, rows, ORDER_VERSION_ORDER, extra_aggs=[F.min("_first_load").alias("_first_load")])


def update_bronze(lake: Lake, new: Arrivals, run_ts: datetime) -> dict[str, Change]:
    """Merge what arrived into bronze customers, orders, lines and products."""
    audit = ("_loaded_at", "_updated_at")
    done = [
        merge_changes(lake, new.customers, run_ts, new.snapshot),
        fold_orders(lake, new.orders),
        _fold(lake, LINES, new.lines.select(*LINES.keys, *LINE_FIELDS, *audit), audit[::-1]),
        _fold(lake, PRODUCTS, new.products.select(*PRODUCTS.keys, *PRODUCT_FIELDS, *audit), audit[::-1]),
    ]
    return {c.table: c for c in done}


def update_models(lake: Lake, bronze: dict[str, Change], run_ts: datetime, everything: bool) -> dict[str, Change]:
    """Bring silver and gold up to date with bronze, for changed keys or for ``everything``."""
    def only(df: DataFrame, scope: DataFrame | None) -> DataFrame:
        return df if scope is None else df.join(scope, scope.columns[0], "left_semi")

    def scope(*frames: DataFrame) -> DataFrame | None:
        return None if everything else lake.keep_keys(either(*frames), "scope")

    def with_keys(df: DataFrame, wanted: DataFrame) -> DataFrame:
        """Keys of the rows that changed keys select; the rows, unlike the keys, are then not shuffled."""
        return df.join(wanted if everything else lake.keep_keys(wanted, "scope"), wanted.columns[0], "left_semi")

    def differs(columns: tuple[str, ...]) -> Column:
        return ~F.equal_null(*[F.struct(*[F.col(f"{side}.{c}") for c in columns]) for side in ("old", "new")])

    done: dict[str, Change] = {}

    def replace(table: Keyed, fresh: DataFrame, within: DataFrame | None) -> DataFrame:
        done[table.name] = lake.replace(table, fresh, within)
        return done[table.name].rows

    people = scope(keys(bronze[CUSTOMERS.name].rows, "customer_id"))
    people_changed = replace(STG_CUSTOMERS, stage_customers(only(lake.read(CUSTOMERS.name).where("not _deleted"), people), run_ts, current=True), people)
    customers, bronze_orders = lake.read(STG_CUSTOMERS.name), lake.read(ORDERS.name)
    staged_ids = broadcast_if_bounded(customers.select("customer_id"), done[STG_CUSTOMERS.name].row_count)
    moved = keys(people_changed.where("kind != 'updated'"), "customer_id")
    orders = scope(keys(bronze[ORDERS.name].rows, "order_id"),
                   with_keys(bronze_orders.select("order_id", "customer_id"), moved).select("order_id"))
    orders_changed = replace(STG_ORDERS, stage_orders(only(bronze_orders, orders), staged_ids, run_ts, current=True), orders)
    line_orders = scope(keys(bronze[LINES.name].rows, "order_id"))
    lines_changed = replace(STG_LINES, stage_order_items(only(lake.read(LINES.name), line_orders), run_ts, current=True), line_orders)
    goods = scope(keys(bronze[PRODUCTS.name].rows, "product_id"))
    goods_changed = replace(STG_PRODUCTS, stage_products(only(lake.read(PRODUCTS.name), goods), run_ts), goods)

    staged, lines, products = lake.read(STG_ORDERS.name), lake.read(STG_LINES.name), dim_products_from(lake.read(STG_PRODUCTS.name))
    products = broadcast_if_bounded(products, done[STG_PRODUCTS.name].row_count)
    relined = either(keys(lines_changed, "order_id"), with_keys(
        lines.select("order_id", "product_id"), keys(goods_changed.where(differs(PRODUCT_NAMES)), "product_id")).select("order_id"))
    orders = scope(keys(orders_changed, "order_id"), relined)
    replace(LINE_FACT, order_item_fact(only(lines, orders), only(staged, orders), products, run_ts), orders)
    buyers = scope(keys(orders_changed, "customer_id"), keys(people_changed.where(differs(BUYER_FIELDS)), "customer_id"),
                   with_keys(staged.select("order_id", "customer_id"), relined).select("customer_id"))
    placed = only(staged, buyers)
    placed_lines = lines if everything else lines.join(placed.select("order_id"), "order_id", "left_semi")
    replace(FACT, order_fact(placed, placed_lines, dim_customers_from(customers, run_ts), products, run_ts,
                             run_ts.strftime("%Y-%m-%d %H:%M:%S")), buyers)
    return done


def run_night(spark: SparkSession, root: str, new: Arrivals, run_ts: datetime, full_refresh: bool = False) -> dict[str, Change]:
    """One night over the tables below ``root``; returns what it changed in each.

    ``full_refresh`` rebuilds silver and gold from bronze instead of updating
    them. Tables and the mark, ``run_ts``, become current together at the end; a
    night that is already done changes nothing.
    """
    lake = Lake(spark, root)
    bronze = update_bronze(lake, new, run_ts)
    done = bronze | update_models(lake, bronze, run_ts, full_refresh or STG_CUSTOMERS.name not in lake.tables)
    lake.commit(run_ts)
    return done


NIGHTS = ("2026-12-29 02:00", "2026-12-30 02:00", "2026-12-31 02:00", "2027-01-01 02:00")
FORCED = "2026-12-31 02:00"


def incremental_nightly_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Four successive nights through bronze, silver and gold, and what each changed in every table.

    The third is forced to rebuild silver and gold, which changes no count.
    """
    prepare(spark)
    src, root = Sources(spark, source_dir), fresh_folder(spark, "nightly_runs")
    report = []
    for night in NIGHTS:
        run_ts = utc(night)
        new = arrived(src, Lake(spark, root).mark, None if night == NIGHTS[-1] else run_ts)
        done = run_night(spark, root, new, run_ts, full_refresh=night == FORCED)
        report += [(run_ts, t.name, c.row_count, c.inserted, c.updated, c.removed) for t in REPORTED for c in [done[t.name]]]
    return spark.createDataFrame(report, "run_ts timestamp, table_name string, row_count long, inserted long, updated long, removed long")
