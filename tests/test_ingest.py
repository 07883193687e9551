"""Campaign CSV parsing, once-per-file appends, the typed seed and type 2 history (made-up rows)."""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal

from tillroll.functions.parsing import csv_fields
from tillroll.operators.history import scd2
from tillroll.sources.campaign import append_campaign_lines, parse_lines, rejected_rows
from tillroll.sources.seed import typed_seed

UTC = timezone.utc
HEADER = "campaign_id,campaign_name,channel,customer_id,sent_at,cost_usd,converted"
LINES = "file_name string, file_modified_at timestamp, line_no int, line string"


def _lines(spark, rows):
    return spark.createDataFrame(rows, LINES)


def test_parse_good_and_bad_lines(spark):
    t = datetime(2026, 1, 1, tzinfo=UTC)
    rows = [("f.csv", t, 1, HEADER),
            ("f.csv", t, 2, '7,"Big, Bold",email,42,2026-01-02 03:04:05,0.0164,TRUE'),
            ("f.csv", t, 3, "7,Name,email,,2026-01-02 03:04:05,1,0"),
            ("f.csv", t, 4, "7,Name,email,42,02/01/2026,0.1,false"),
            ("f.csv", t, 5, "7,Name,email,42,2026-01-02 03:04:05,n/a,false"),
            ("f.csv", t, 6, "7,Name,email,42,2026-01-02 03:04:05,0.1"),
            ("f.csv", t, 7, ""),
            ("f.csv", t, 8, "7,Name,email,42,2026-02-30 03:04:05,0.1,true")]
    parsed = parse_lines(_lines(spark, rows).withColumnRenamed("file_name", "source_file"))
    got = {r.line_no: r for r in parsed.collect()}
    assert set(got) == {2, 3, 4, 5, 6, 8}
    assert got[2].reason is None and got[2].campaign_name == "Big, Bold" and got[2].converted is True
    assert got[2].cost_usd == Decimal("0.0164")
    assert got[3].reason is None and got[3].customer_id is None and got[3].converted is False
    assert {k: got[k].reason for k in (4, 5, 6, 8)} == {4: "bad_value", 5: "bad_value", 6: "field_count",
                                                         8: "bad_value"}
    assert rejected_rows(parsed).count() == 4


def test_a_file_offered_twice_is_loaded_once(spark, tmp_path):
    t = datetime(2026, 1, 1, tzinfo=UTC)
    rows = [("f.csv", t, 1, HEADER), ("f.csv", t, 2, "7,N,email,1,2026-01-02 03:04:05,0.1,true")]
    root = str(tmp_path)
    for _ in range(2):
        out = append_campaign_lines(spark, f"{root}/t", f"{root}/q", f"{root}/f", _lines(spark, rows + rows))
    assert out.table.count() == 1
    later = [("f.csv", datetime(2026, 2, 1, tzinfo=UTC), 2, "7,N,email,1,2026-01-02 03:04:05,0.2,true")]
    out = append_campaign_lines(spark, f"{root}/t", f"{root}/q", f"{root}/f", _lines(spark, later))
    assert out.table.count() == 2


def test_typed_seed_values(spark):
    rows = [(" 12 ", " 1.5 ", "2026-01-02 03:04:05"), ("x", "1,234.50", "2026-02-30 01:00:00"),
            ("-3", "-2.25", "2026-01-02T03:04:05.250"), (None, "123456789.99", None)]
    got = typed_seed(spark.createDataFrame(rows, "id string, amount string, created_at string")).collect()
    assert got[0].id == 12 and got[0].amount == Decimal("1.50") and got[0].created_at == datetime(2026, 1, 2, 3, 4, 5)
    assert got[1].id is None and got[1].amount is None and got[1].created_at is None
    assert got[2].id == -3 and got[2].created_at == datetime(2026, 1, 2, 3, 4, 5, 250000)
    assert got[3].amount is None


def test_scd2_intervals_do_not_depend_on_arrival(spark):
    t1, t2, t3 = (datetime(2026, 1, d, tzinfo=UTC) for d in (1, 2, 3))
    rows = [(1, "a", t1), (1, "c", t3), (1, "b", t2)]
    out = scd2(spark.createDataFrame(rows, "k bigint, v string, t timestamp"), ["k"], "t", [])
    got = sorted((r.v, r.valid_from.day, r.valid_to.day if r.valid_to else None) for r in out.collect())
    assert got == [("a", 1, 2), ("b", 2, 3), ("c", 3, None)]


def test_fields_split_at_commas_outside_quotes(spark):
    cases = {"": [""], ",": ["", ""], "a,,b,": ["a", "", "b", ""], '"a,b",c': ['"a,b"', "c"],
             '"say ""hi, you""",c': ['"say ""hi, you"""', "c"], 'x"a,b"y,c': ['x"a,b"y', "c"],
             'a,"open, to the end': ["a", '"open, to the end'], '"' + "x," * 200_000 + '",z': ['"' + "x," * 200_000 + '"', "z"]}
    rows = spark.createDataFrame([(line,) for line in cases], "line string")
    assert {r.line: r.fields for r in rows.select("line", csv_fields("line").alias("fields")).collect()} == cases
