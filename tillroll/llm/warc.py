"""Web archives: write pages as WARC records, and read archives back by boundary chains.

Archives are read in byte ranges, many tasks to a file. A task can't know
whether record magic in its range begins a record or stands in a payload, so it
emits every candidate with the offset where its successor would begin. Pointer
jumping from the start of each file then keeps the records that the chain
reaches, and payloads are read and checked for those alone.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import read_table, small_side, written
from tillroll.session import fresh_folder

MAGIC = b"WARC/1.1\r\n"
END = "\r\n\r\n"
REVISIT_BYTES = 100
"""Equal payloads of at least this size are stored once."""
RANGE_BYTES = 4 << 20
HEADER_BYTES = 64 << 10
"""Bytes read beyond a range at first, for the header of its last record; a longer one is read on to its end."""
RECORDS_PER_FILE = 20_000

# Ids stay text on their way through pandas, which would turn a column of numbers and nulls into doubles.
_RECORD = ("path string, length long, start long, body long, next long, record_type string, page_id string, refers_to string, "
           "payload_bytes long, payload_digest string")


TASK_BYTES = 32_000_000
"""Bytes of archives that a task reads, about; more if that would take over MOST_TASKS tasks."""
MOST_TASKS = 20_000


def records(pages: DataFrame) -> DataFrame:
    """``record``, the text of a WARC record without its end, for each page; a null html is an empty payload.

    Of equal payloads the one with the smallest page_id is a response, and the
    others revisit it without storing the payload again.
    """
    url = F.regexp_replace(F.coalesce("url", F.lit("about:blank")), r"[\x00-\x20\x7F]", "")
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), url.alias("_url"), payload.alias("_payload"),
                         F.sha2(payload.cast("binary"), 256).alias("_digest"), F.octet_length(payload).alias("_bytes"))
    firsts = written(pages.where(F.col("_bytes") >= REVISIT_BYTES).groupBy(F.col("_digest").alias("_same"))
                     .agg(F.min("page_id").alias("_first"), F.count("*").alias("_n")).where("_n > 1").drop("_n"), "warc-revisits")
    pages = pages.join(small_side(firsts), F.col("_digest") == F.col("_same"), "left")
    again = F.coalesce(F.col("page_id") != F.col("_first"), F.lit(False))
    number = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    head = F.concat(
        F.lit(MAGIC.decode() + "WARC-Type: "), F.when(again, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), number, F.lit(">\r\nWARC-Target-URI: "), F.col("_url"),
        F.when(again, F.concat(F.lit("\r\nWARC-Refers-To: <urn:page:"), F.col("_first").cast("string"), F.lit(">"))).otherwise(""),
        F.lit("\r\nWARC-Payload-Digest: sha256:"), F.col("_digest"), F.lit("\r\nX-Payload-Length: "), F.col("_bytes").cast("string"),
        F.lit("\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.when(again, "0").otherwise(F.col("_bytes").cast("string")),
        F.lit(END))
    return pages.select(F.concat(head, F.when(again, "").otherwise(F.col("_payload"))).alias("record"))


def write_archives(pages: DataFrame, path: str) -> None:
    """Write pages to WARC files in a new folder. Spark's text writer ends each record with the blank lines it needs."""
    records(pages).write.option("lineSep", END).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


SCHEMES = {"s3a": "s3", "s3n": "s3", "gcs": "gs", "wasb": "abfs", "wasbs": "abfss"}
"""Names that Spark's file systems have for storage which Arrow knows by another."""


def _opened(path: str):
    if path.startswith("dbfs:/"):
        path = "/dbfs/" + path[6:].lstrip("/")
    if "://" not in path:
        path = re.sub(r"^(file:)?/+", "file:///", path)
    scheme, rest = path.split("://", 1)
    # Spark gives some addresses with spaces in them, others escaped.
    system, name = fs.FileSystem.from_uri(f"{SCHEMES.get(scheme, scheme)}://{quote(unquote(rest), safe='/@:')}")
    return system.open_input_file(name)


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(b":") for line in head.split(b"\r\n")[1:])
    return {k.strip().lower().decode("latin-1"): v.strip().decode("utf-8", "replace") for k, _, v in lines}


def _number(text: str | None) -> str | None:
    found = re.search(r"-?[0-9]+", text or "")
    return found[0] if found else None


def _candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every place of a byte range where a record may begin, and where it would end."""
    for batch in batches:
        for path, start, length in batch.itertuples(index=False):
            with _opened(path) as file:
                rows = _range_candidates(file, path, start, length)
            if start == 0 and (not rows or rows[0][2] != 0):
                raise ValueError(f"{path}: doesn't begin with a whole record")
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in _RECORD.split(", ")])


def _range_candidates(file, path: str, start: int, length: int) -> list[tuple]:
    rows, stop, end = [], -1, END.encode()
    data = bytearray(file.read_at(min(RANGE_BYTES + HEADER_BYTES, length - start), start))
    at = data.find(MAGIC)
    while 0 <= at < RANGE_BYTES:
        if stop < at:
            stop = data.find(end, at)
        while stop < 0 and start + len(data) < length:
            seen = len(data)
            data += file.read_at(min(RANGE_BYTES, length - start - seen), start + seen)
            stop = data.find(end, max(at, seen - len(end) + 1))
        if stop < 0:
            break
        # A header has no line that begins another record.
        fields = _fields(bytes(data[at:stop])) if data.find(b"\n" + MAGIC, at, stop) < 0 else {}
        size = fields.get("content-length", "")
        if size.isascii() and size.isdigit() and len(size) < 18:
            body = start + stop + len(end)
            if body + int(size) + len(end) <= length:
                rows.append((path, length, start + at, body, body + int(size) + len(end), fields.get("warc-type"),
                             _number(fields.get("warc-record-id")), _number(fields.get("warc-refers-to")),
                             int(_number(fields.get("x-payload-length")) or size),
                             fields.get("warc-payload-digest", "").removeprefix("sha256:")))
        at = data.find(MAGIC, at + 1)
    return rows


def reachable(starts: np.ndarray, nexts: np.ndarray) -> np.ndarray:
    """Which of the sorted starts a chain from offset 0 reaches; each round doubles the length of the jumps."""
    n = len(starts)
    jump = np.append(np.searchsorted(starts, nexts), n)
    jump[:-1][(jump[:-1] < n) & (np.append(starts, -1)[jump[:-1]] != nexts)] = n
    reached = np.zeros(n + 1, bool)
    reached[0] = n > 0 and starts[0] == 0
    for _ in range(max(1, n.bit_length())):
        reached[jump[reached]] = True
        jump = jump[jump]
    return reached[:n]


def _chained(candidates: pd.DataFrame) -> pd.DataFrame:
    candidates = candidates.sort_values("start")
    chain = candidates[reachable(candidates["start"].to_numpy(), candidates["next"].to_numpy())]
    stop, length = (chain["next"].iloc[-1] if len(chain) else 0), candidates["length"].iloc[0]
    if stop != length:
        raise ValueError(f"{candidates['path'].iloc[0]}: no whole record begins at {stop}, and the file has {length} bytes")
    return chain


def _checked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Read the payloads of responses; their size and digest come from the stored bytes."""
    path = file = None
    for batch in batches:
        sizes, digests = [], []
        for row in batch.itertuples(index=False):
            if row.record_type == "revisit":
                sizes.append(row.payload_bytes)
                digests.append(row.payload_digest)
                continue
            if row.path != path:
                path, file = row.path, _opened(row.path)
            payload = file.read_at(row.next - len(END) - row.body, row.body)
            sizes.append(len(payload))
            digests.append(hashlib.sha256(payload).hexdigest())
            if row.payload_digest and digests[-1] != row.payload_digest:
                raise ValueError(f"{row.path}: the payload at {row.body} doesn't match its digest")
        batch["payload_bytes"], batch["payload_digest"] = sizes, digests
        yield batch[["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` of each record.

    The candidates of one file meet in one task, some 100 bytes for each; files
    are bounded when they are written. A file whose records don't follow each
    other from its first byte to its last is damaged and raises an error.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "length").where("length > 0")
    ranges = files.select("path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(RANGE_BYTES).cast("long"))).alias("start"), "length")
    # Spark merges partitions by the size of their rows; these are tiny and stand for the bytes to read, so their number is set.
    bytes_ = files.agg(F.sum("length")).first()[0] or 0
    tasks = min(MOST_TASKS, bytes_ // TASK_BYTES + 1)
    found = ranges.repartition(tasks, "path", "start").mapInPandas(_candidates, _RECORD)
    chained = found.groupBy("path").applyInPandas(_chained, _RECORD)
    near = F.floor(F.col("start") / RANGE_BYTES)
    pages = (chained.repartition(tasks, "path", near).sortWithinPartitions("path", "start")
             .mapInPandas(_checked, "page_id string, payload_bytes long, payload_digest string, record_type string, refers_to string"))
    return pages.withColumns({name: F.col(name).try_cast("long") for name in ("page_id", "refers_to")})


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page of the corpus and list what the archives hold."""
    path = fresh_folder(spark, "warc")
    write_archives(read_table(spark, folder, "pages"), path)
    return read_archives(spark, path)
