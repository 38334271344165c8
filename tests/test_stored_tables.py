"""Jobs that write tables: what is stored after a run, and after a second one.
All rows are made up for the tests."""

import datetime as dt
import os
import random
import time

import pytest
from pyspark.sql import functions as F

from eodspark.operators import clean, merge
from eodspark.plans import ingest, jobs
from eodspark.plans.warehouse import Warehouse
from eodspark.schemas import ACTION_LOG, BARS, PRICE_FIELDS
from eodspark.session import fresh_dir
from eodspark.sources import versions


def _bars(spark, rows):
    """Bars from (symbol, day, high); other fields are null."""
    found = spark.createDataFrame(rows, "symbol string, trade_date date, high double")
    return found.select(*((F.col(f.name) if f.name in found.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                          for f in BARS.fields))


def test_run_time_is_the_true_instant_in_any_zone(spark, monkeypatch):
    monkeypatch.setenv("TZ", "Asia/Kolkata")
    time.tzset()
    try:
        stored = spark.range(1).select(F.unix_seconds(F.lit(jobs._run_time()))).first()[0]
    finally:
        monkeypatch.undo()
        time.tzset()
    assert abs(stored - time.time()) < 60


def test_incoming_null_replaces_a_value_and_missing_bars_do_not(spark):
    day, wh = dt.date(2021, 6, 23), Warehouse(fresh_dir(spark, "upsert-test"))
    old, new = _bars(spark, [("A", day, 5.0), ("B", day, 6.0)]), _bars(spark, [("A", day, None), ("C", day, 7.0)])
    for batch in (old, new, new):
        ingest.merge_into_bars(spark, wh, batch)
    assert sorted((r.symbol, r.high) for r in wh.read(spark, "bars").collect()) == [("A", None), ("B", 6.0), ("C", 7.0)]
    assert sorted((r.symbol, r.high) for r in merge.insert_missing_bars(old, new).collect()) == [
        ("A", 5.0), ("B", 6.0), ("C", 7.0)]


def _files_below(folder):
    return {os.path.join(at, name) for at, _, names in os.walk(folder.replace("file:", "")) for name in names}


def test_a_folder_loads_once_and_leaves_other_months_alone(spark, tmp_path):
    header = ",".join(PRICE_FIELDS).upper() + "\n"
    (tmp_path / "20210630_eq (1).csv").write_text(
        header + "AAA,EQ,1,1,1,5,1,1,1,1,30-JUN-2021,1,X\n,EQ,1,1,1,5,1,1,1,1,30-JUN-2021,1,X\n")
    (tmp_path / "20210629_eq.csv").write_text("")
    (tmp_path / "20210628_eq.csv").write_text(header)
    wh = Warehouse(fresh_dir(spark, "folder-test"))
    when = dt.datetime(2021, 8, 1, tzinfo=dt.timezone.utc)

    def state():
        return ([(r.symbol, r.trade_date, r.close) for r in wh.read(spark, "bars").orderBy("trade_date").collect()],
                sorted((r.source_file, r.row_index, r.error_reason) for r in wh.read(spark, "rejects").collect()),
                sorted(r.last_crawled_date for r in wh.read(spark, "load_marks").collect()),
                sorted(r.source_file for r in wh.read(spark, "loaded_files").collect()))

    june = ("AAA", dt.date(2021, 6, 30), 5.0)
    rejects = [("20210629_eq.csv", -1, "CSV_READ_ERROR"), ("20210630_eq (1).csv", 1, "MISSING_PK")]
    names = ["20210628_eq.csv", "20210629_eq.csv", "20210630_eq (1).csv"]
    for _ in range(2):
        ingest.ingest_folder(spark, str(tmp_path), wh, when)
        assert state() == ([june], rejects, [dt.date(2021, 6, 30)], names)

    stored = set(wh.read(spark, "bars", ["year=2021/month=6"]).inputFiles())
    (tmp_path / "20210701_eq.csv").write_text(header + "AAA,EQ,1,1,1,6,1,1,1,1,1-JUL-2021,1,X\n")
    ingest.ingest_folder(spark, str(tmp_path), wh, when)
    assert state() == ([june, ("AAA", dt.date(2021, 7, 1), 6.0)], rejects,
                       [dt.date(2021, 6, 30), dt.date(2021, 7, 1)], sorted([*names, "20210701_eq.csv"]))
    assert stored and set(wh.read(spark, "bars").inputFiles()) > stored
    assert not _files_below(wh.path("_staging"))

    # A full reload forgets names that are no longer delivered.
    (tmp_path / "20210701_eq.csv").rename(tmp_path / "20210701_eq_rev1.csv")
    ingest.ingest_folder(spark, str(tmp_path), wh, when, reload_all=True)
    assert state()[3] == sorted([*names, "20210701_eq_rev1.csv"])


def test_older_loader_keeps_repeats_and_logs_unreadable_files(spark):
    line = {**dict.fromkeys(PRICE_FIELDS, "1"), "symbol": "AAA", "timestamp": "23-JUN-2021"}
    rows = spark.createDataFrame([("a.csv", n, *line.values()) for n in range(2)],
                                 "source_file string, row_index long, " + ", ".join(f"`{c}` string" for c in line))
    files = spark.createDataFrame([("a.csv", "SYMBOL"), ("b.csv", None)], "source_file string, header_line string")
    wh = Warehouse(fresh_dir(spark, "legacy-test"))
    loaded = ingest.legacy_load_bars(spark, rows, files, wh, dt.datetime(2021, 8, 1))
    assert [(r.symbol, r.open_price, r.trade_date) for r in loaded.collect()] == [("AAA", 1.0, dt.date(2021, 6, 23))] * 2
    assert [(r.source_file, r.error_reason) for r in wh.read(spark, "rejects").collect()] == [("b.csv", "CSV_READ_ERROR")]


def test_long_names_hold_the_same_values(spark):
    day = dt.date(2021, 6, 23)
    bar = spark.createDataFrame(
        [("AAA", "EQ", 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7, 8.0, "x", 9, "IN", day)], BARS)
    assert clean.to_long_names(bar).first().asDict() == {
        "symbol": "AAA", "series": "EQ", "open_price": 1.0, "high_price": 2.0, "low_price": 3.0, "close_price": 4.0,
        "last_price": 5.0, "prev_close": 6.0, "total_traded_qty": 7, "total_traded_val": 8.0, "trade_date": day,
        "total_trades": 9, "isin": "IN"}


def test_marks_and_the_range_still_to_load(spark):
    one, two, three = (dt.date(2021, 6, d) for d in (21, 22, 23))
    marks = spark.createDataFrame([(one,), (two,)], "last_crawled_date date")
    assert merge.new_marks(marks, _bars(spark, [("A", two, 1.0)])).count() == 0
    assert [r[0] for r in merge.new_marks(marks, _bars(spark, [("A", one, 1.0), ("A", three, 1.0)])).collect()] == [three]
    assert merge.new_marks(marks, _bars(spark, []).limit(0)).count() == 0
    assert [tuple(r) for r in merge.pending_date_range(marks, three).collect()] == [(two, three)]
    assert merge.pending_date_range(marks, one).count() == 0
    assert merge.pending_date_range(marks.limit(0), three).count() == 0


def test_a_failed_write_leaves_the_table_as_it_was(spark):
    wh = Warehouse(fresh_dir(spark, "failure-test"))
    names = spark.createDataFrame([("A",), ("B",)], "symbol string")
    wh.write(names, "universe")
    before = _files_below(wh.path("universe"))
    # The second row fails after the first one is written.
    failing = wh.read(spark, "universe").withColumn("symbol", F.when(F.col("symbol") == "B", F.raise_error(F.lit("lost"))).otherwise("C"))
    for write in (wh.write, wh.append):
        with pytest.raises(Exception, match="lost"):
            write(failing, "universe")
        assert _files_below(wh.path("universe")) == before
        assert sorted(r.symbol for r in wh.read(spark, "universe").collect()) == ["A", "B"]
    # A write may read the table that it replaces.
    wh.write(wh.read(spark, "universe").filter("symbol = 'B'"), "universe")
    wh.append(spark.createDataFrame([("D",)], "symbol string"), "universe")
    assert sorted(r.symbol for r in wh.read(spark, "universe").collect()) == ["B", "D"]
    assert len(versions.superseded(spark, wh.path("universe"))) == 1
    with pytest.raises(RuntimeError, match="another run"):
        versions._publish(spark, wh.path("universe"), 3, [])


def test_a_failed_load_can_be_repeated(spark, monkeypatch):
    """The run stops after the bars are stored, before the ledger is written."""
    line = {**dict.fromkeys(PRICE_FIELDS, "1"), "timestamp": "23-JUN-2021"}
    rows = spark.createDataFrame([("a.csv", n, *(line | {"symbol": s}).values()) for n, s in enumerate(["AAA", None])],
                                 "source_file string, row_index long, " + ", ".join(f"`{c}` string" for c in line))
    files = spark.createDataFrame([("a.csv", "SYMBOL")], "source_file string, header_line string")
    wh, when = Warehouse(fresh_dir(spark, "repeat-test")), dt.datetime(2021, 8, 1)
    with monkeypatch.context() as patch:
        patch.setattr(ingest, "record_mark", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            ingest.ingest_bars(spark, rows, files, wh, when)
    assert wh.read(spark, "loaded_files").count() == 0
    for _ in range(2):
        assert [r.symbol for r in ingest.ingest_bars(spark, rows, files, wh, when).collect()] == ["AAA"]
        assert [wh.read(spark, name).count() for name in ("rejects", "load_marks", "loaded_files")] == [1, 1, 1]


def test_an_ingest_stages_its_rows_once(spark, monkeypatch):
    rows = spark.createDataFrame([("a.csv", 0, *("23-JUN-2021" if c == "timestamp" else "1" for c in PRICE_FIELDS))],
                                 "source_file string, row_index long, " + ", ".join(f"`{c}` string" for c in PRICE_FIELDS))
    files = spark.createDataFrame([("a.csv", "SYMBOL")], "source_file string, header_line string")
    staged, stage = [], ingest.Staging.__call__
    monkeypatch.setattr(ingest.Staging, "__call__", lambda self, df, name: (staged.append(name), stage(self, df, name))[1])
    assert ingest.ingest_bars(spark, rows, files, Warehouse(fresh_dir(spark, "once-test")), dt.datetime(2021, 8, 1)).count() == 1
    assert staged == ["files", "ranked"]


def _rows(df):
    return sorted(map(tuple, df.select(sorted(df.columns)).collect()), key=str)
