"""Session settings, the run clock and the shared work folder.

Every job runs with the session time zone pinned to UTC, adaptive query
execution on (runtime partition coalescing, skew-join splitting and
broadcast conversion from measured sizes) and the wall clock replaced by an
explicit run time.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import SparkSession

RUN_TS_CONF = "tillroll.run.ts"
"""Session setting holding the run time, ``yyyy-MM-dd HH:mm:ss`` in UTC."""

DEFAULT_RUN_TS = "2027-01-01 02:00:00"
"""Run time of the nightly load the bundled sample tables were cut for."""


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tillroll",
                  memory: str = "8g") -> SparkSession:
    """A local session for tests and single-machine runs."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every job depends on: UTC dates and adaptive execution."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


@dataclass(frozen=True)
class RunClock:
    """The run's notion of now: ``run_ts`` (UTC instant) and ``as_of`` (its date)."""

    run_ts: datetime

    @property
    def as_of(self) -> date:
        return self.run_ts.astimezone(timezone.utc).date()

    @property
    def run_ts_text(self) -> str:
        return self.run_ts.astimezone(timezone.utc).strftime("%Y-%m-%d %H:%M:%S")

    def plus(self, **delta) -> "RunClock":
        return RunClock(self.run_ts + timedelta(**delta))

    @staticmethod
    def at(text: str) -> "RunClock":
        """Parse ``yyyy-MM-dd[ HH:mm[:ss]]`` as a UTC instant."""
        fmt = {10: "%Y-%m-%d", 16: "%Y-%m-%d %H:%M"}.get(len(text), "%Y-%m-%d %H:%M:%S")
        return RunClock(datetime.strptime(text, fmt).replace(tzinfo=timezone.utc))


def utc(text: str) -> datetime:
    """A UTC instant from ``yyyy-MM-dd[ HH:mm[:ss]]``."""
    return RunClock.at(text).run_ts


def run_clock(spark: SparkSession) -> RunClock:
    """The run time set on the session, else the default nightly run."""
    return RunClock.at(spark.conf.get(RUN_TS_CONF, None) or DEFAULT_RUN_TS)


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Written intermediate tables and checkpoints live below it, so every
    executor sees them. Only a local-mode session without the setting gets a
    fresh temporary folder of its own.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        folder = tempfile.mkdtemp(prefix="tillroll-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/") + "/tillroll"


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the work root for one run of a job."""
    return f"{work_root(spark)}/{purpose}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:10]}"
