"""Hand-traced cases for studies over the bar history; all rows are made up
for the tests."""

import datetime as dt

import pytest

from eodspark.operators import clean, merge, studies
from eodspark.schemas import BARS, PRICE_FIELDS, RAW_ROWS

D = dt.date
LOG = ("symbol string, exec_date date, action_type string, adjustment_factor double, "
       "applied_timestamp timestamp, log_id string")
PENDING = "symbol string, exec_date date, action_type string"


def _bars(spark, *rows):
    """Bars from dicts; what a dict leaves out is null."""
    return spark.createDataFrame([tuple(row.get(c) for c in BARS.names) for row in rows], BARS)


def _closes(spark, symbol, closes):
    return _bars(spark, *({"symbol": symbol, "trade_date": day, "high": close, "close": close}
                          for day, close in closes.items()))


def test_weekly_bars_pass_over_nulls(spark):
    week = studies.weekly_bars(_bars(
        spark,
        {"symbol": "AAA", "trade_date": D(2021, 6, 22), "high": 5.0, "low": 4.0, "close": 4.5, "tottrdqty": 10},
        {"symbol": "AAA", "trade_date": D(2021, 6, 23), "open": 6.0, "high": 7.0, "low": 3.0, "tottrdqty": 5},
        {"symbol": "AAA", "trade_date": D(2021, 6, 28), "open": 9.0}))
    assert sorted(map(tuple, week.collect())) == [
        ("AAA", D(2021, 6, 21), 6.0, 7.0, 3.0, 4.5, 15, None, None, 2),
        ("AAA", D(2021, 6, 28), 9.0, None, None, None, None, None, None, 1)]


def test_price_jumps_name_the_actions_between(spark):
    bars = _closes(spark, "AAA", {D(2021, 1, 4): 100.0, D(2021, 1, 5): 120.0, D(2021, 1, 6): None,
                                  D(2021, 1, 7): 0.0, D(2021, 1, 8): 60.0, D(2021, 1, 11): 90.0})
    log = spark.createDataFrame([("AAA", D(2021, 1, 8), "Bonus", 0.5, None, "1"),
                                 ("AAA", D(2021, 1, 5), "Rights", 0.5, None, "2")], LOG)
    pending = spark.createDataFrame([("AAA", D(2021, 1, 6), "Rights"), ("AAA", D(2021, 1, 7), "Face Split"),
                                     ("AAA", D(2021, 1, 7), "Rights")], PENDING)
    # A rise of exactly 20 % is within the limit.
    assert sorted(map(tuple, studies.price_jumps(bars, log, pending).collect())) == [
        ("AAA", D(2021, 1, 8), D(2021, 1, 5), 120.0, 60.0, 0.5, ["Bonus"], ["Face Split", "Rights"]),
        ("AAA", D(2021, 1, 11), D(2021, 1, 8), 60.0, 90.0, 1.5, [], [])]


def test_dividends_lower_earlier_closes(spark):
    bars = _closes(spark, "AAA", {D(2021, 1, 4): 100.0, D(2021, 1, 5): 50.0, D(2021, 1, 6): 40.0})
    lines = [("f", 0, "AAA", "INTERIM DIVIDEND - RS 4 PER SHARE / SPECIAL DIVIDEND RE.1", D(2021, 1, 6)),
             ("g", 0, "AAA", "DIVIDEND RS 5", D(2021, 1, 6)),
             ("g", 1, "AAA", "DIVIDEND RS 10", D(2021, 1, 5)),
             ("g", 2, "AAA", "DIVIDEND 20% RS 3", D(2021, 1, 5)),
             ("g", 3, "AAA", "DIVIDEND RS 7", D(2021, 1, 4))]
    parsed = spark.createDataFrame(lines, "source_file string, row_index long, symbol string, purpose string, exec_date date")
    log = spark.createDataFrame([("AAA", D(2021, 1, 5), "Bonus", 0.5, None, "1")], LOG)
    found = [tuple(r)[1:] for r in studies.total_return_prices(bars, log, parsed).orderBy("trade_date").collect()]
    # 5 of 50 is paid once on the 6th, 10 of 100 on the 5th; before the 4th there is no close.
    assert found == [(D(2021, 1, 4), 100.0, 50.0, pytest.approx(0.81), pytest.approx(40.5)),
                     (D(2021, 1, 5), 50.0, 50.0, pytest.approx(0.9), pytest.approx(45.0)),
                     (D(2021, 1, 6), 40.0, 40.0, 1.0, 40.0)]


def test_backtest_sells_at_the_first_close_after_four_weeks(spark):
    near = _closes(spark, "AAA", {D(2021, 1, 4): 100.0, D(2021, 1, 31): 500.0, D(2021, 2, 1): None,
                                  D(2021, 2, 2): 110.0})
    far = _bars(spark, {"symbol": "BBB", "trade_date": D(2021, 1, 4), "high": 100.0, "close": 95.0},
                {"symbol": "BBB", "trade_date": D(2021, 2, 1), "high": 100.0, "close": 190.0})
    members = merge.memberships(spark.createDataFrame([("X", " aaa"), ("X", "AAA"), ("X", "BBB"), ("Y", "BBB")],
                                                      "index_code string, symbol string"))
    found = {(r.index_code, r.trade_date): tuple(r)[2:]
             for r in studies.near_high_backtest(near.unionByName(far), members).collect()}
    assert found["X", D(2021, 1, 4)] == (2, 1, pytest.approx(0.1), pytest.approx(0.55))
    assert found["Y", D(2021, 1, 4)] == (1, 0, None, pytest.approx(1.0))
    assert found["X", D(2021, 1, 31)] == (1, 1, None, None)


def test_changes_follow_arrival_and_ignore_formatting(spark):
    def line(file, index, close, volume):
        fields = {"symbol": "AAA", "close": close, "tottrdqty": volume, "timestamp": "23-JUN-2021"}
        return (file, index, *(fields.get(c) for c in PRICE_FIELDS))

    rows = spark.createDataFrame([
        line("b.csv", 0, "1,200", "10"), line("b.csv", 1, "7", "7"), line("c.csv", 4, "1200.0", "10.0"),
        line("a.csv", 0, "1300", None), line("unlisted.csv", 0, "1200", "9")], RAW_ROWS)
    files = spark.createDataFrame([("b.csv", dt.datetime(2021, 6, 23)), ("c.csv", dt.datetime(2021, 6, 24)),
                                   ("a.csv", dt.datetime(2021, 6, 25))], "source_file string, arrived_at timestamp")
    found = studies.bar_changes(clean.cleaned_rows(rows), files)
    assert sorted(tuple(r)[2:] for r in found.collect()) == [
        ("a.csv", "close", "c.csv", 1200.0, 1300.0), ("a.csv", "tottrdqty", "c.csv", 10.0, None),
        ("b.csv", "tottrdqty", "unlisted.csv", 9.0, 10.0)]
