"""Streams that stop and start again, against the same work done at once."""

from __future__ import annotations

import os

from compare import diff, duck
from pyspark.sql import functions as F

from tillroll.plans import customer_sql
from tillroll.plans.staging import Staged
from tillroll.session import fresh_folder, prepare, run_clock
from tillroll.sources.lake import Lake
from tillroll.streaming import feeds


def test_landed_files_are_loaded_once_across_restarts(spark, tmp_path):
    prepare(spark)
    folder, root = tmp_path / "in", fresh_folder(spark, "test")
    folder.mkdir()

    def land(name, customers, at):
        head = "campaign_id,campaign_name,channel,customer_id,sent_at,cost_usd,converted"
        (folder / name).write_text("\n".join([head, *[f'7,"Spring, sale",email,{c},2026-05-01 10:00:00,0.5,true' for c in customers], "7,short", ""]))
        os.utime(folder / name, (at, at))

    land("a.csv", [1, 2], 1_780_000_000)
    land("b.csv", [3], 1_780_000_100)
    assert feeds.ingest_landed_files(spark, str(folder), root, max_files=1).count() == 3
    land("c.csv", [4, 5], 1_780_000_200)
    feeds.ingest_landed_files(spark, str(folder), root)
    table = feeds.ingest_landed_files(spark, str(folder), root)
    got = {(os.path.basename(r["source_file"]), int(r["t"]), r["line_no"], r["customer_id"]) for r in
           table.withColumn("t", F.unix_timestamp("file_modified_at")).collect()}
    assert table.count() == 5 and got == {("a.csv", 1_780_000_000, 2, 1), ("a.csv", 1_780_000_000, 3, 2), ("b.csv", 1_780_000_100, 2, 3),
                                          ("c.csv", 1_780_000_200, 2, 4), ("c.csv", 1_780_000_200, 3, 5)}
    assert spark.read.parquet(f"{root}/campaign_rejects").count() == 3


def test_daily_sales_take_back_what_later_batches_change(spark, data_root):
    prepare(spark)
    source, root, run_ts = f"{data_root}/odd", fresh_folder(spark, "test"), run_clock(spark).run_ts
    staged = Staged(spark, source, run_ts)
    orders = staged.src.order_landing
    apply = feeds.daily_sales_batch(spark, root, staged.stg_customers, run_ts)
    half = F.pmod(F.xxhash64(*orders.columns), F.lit(2))
    for n, part in enumerate((1, 0, 1)):
        apply(orders.where(half == part), n)
        if n == 1:
            files = Lake(spark, root).files("daily_sales")
    assert Lake(spark, root).files("daily_sales") == files
    assert diff(Lake(spark, root).read("daily_sales"), duck(source), customer_sql.DAILY_SALES) is None
