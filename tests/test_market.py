"""Market measures, renamed securities and withdrawn files. Hand-traced rows are
made up for the tests."""

import datetime as dt

import pytest

from eodspark.operators import actions, clean, market, securities
from eodspark.plans import ingest
from eodspark.plans.warehouse import Warehouse
from eodspark.sources.price_rows import bar_rows
from eodspark.sources.tables import read_source

START = dt.date(2021, 1, 4)


def _day(n):
    return START + dt.timedelta(days=n)


def _bars(spark, rows):
    return spark.createDataFrame(rows, "symbol string, trade_date date, high double, low double, close double")


def test_breadth_ignores_rounding_and_needs_an_earlier_bar(spark):
    bars = _bars(spark, [
        ("AAA", _day(0), 10.0, 9.0, 9.5), ("AAA", _day(1), 10.0 * (1 + 1e-12), 9.0, 9.5 * (1 + 1e-12)),
        ("AAA", _day(2), 11.0, 9.0, None), ("AAA", _day(3), None, 9.0, 9.6), ("AAA", _day(400), 5.0, 4.0, 4.5),
        ("BBB", _day(1), 3.0, 2.0, 2.5), ("BBB", _day(2), 2.0, 1.0, 1.5)])
    found = {r.trade_date: tuple(r)[1:] for r in market.market_breadth(bars).collect()}
    # Columns: bars, advances, declines, unchanged, new highs, new lows.
    assert found == {_day(0): (1, 0, 0, 0, 0, 0), _day(1): (2, 0, 0, 1, 0, 0), _day(2): (2, 0, 1, 0, 1, 1),
                     _day(3): (1, 1, 0, 0, 0, 0), _day(400): (1, 0, 1, 0, 0, 0)}


def test_trend_of_steady_and_flat_prices(spark):
    rows = [("UP", _day(n), 101.0 + n, 99.0 + n, 100.0 + n) for n in range(60)]
    rows += [("FLAT", _day(n), 5.0, 5.0, 5.0) for n in range(20)] + [("FLAT", _day(20), None, 5.0, 5.0)]
    found = {(r.symbol, r.trade_date): r for r in market.trend_indicators(_bars(spark, rows)).collect()}
    assert len(found) == 80
    assert found["UP", _day(13)].rsi_14 is None and found["UP", _day(14)].rsi_14 == pytest.approx(100)
    assert found["UP", _day(14)].atr_14 == pytest.approx(2)
    assert found["UP", _day(48)].sma_50 is None and found["UP", _day(49)].sma_50 == pytest.approx(124.5)
    assert found["FLAT", _day(19)].rsi_14 is None and found["FLAT", _day(19)].atr_14 == 0


def test_averages_add_up_no_frame_per_bar(spark):
    found = market.trend_indicators(_bars(spark, [("A", _day(n), 2.0, 1.0, n * 0.1) for n in range(201)]))
    assert "Window" not in found._jdf.queryExecution().executedPlan().toString()
    averages = {r.trade_date: r.sma_200 for r in found.collect()}
    assert averages[_day(198)] is None
    assert [averages[_day(n)] for n in (199, 200)] == [pytest.approx(9.95), pytest.approx(10.05)]


def test_index_counts_members_from_their_day_on(spark):
    bars = _bars(spark, [(s, _day(n), None, None, c) for s, closes in {"AAA": [10.0, 11.0, 22.0], "BBB": [10.0, 20.0, 10.0]}.items()
                         for n, c in enumerate(closes)])
    listed = spark.createDataFrame([("X", "aaa ", None), ("X", "AAA", _day(9)), ("X", "BBB", _day(2)), ("X", "BBB", _day(5))],
                                   "index_code string, symbol string, added_on date")
    found = sorted(map(tuple, market.index_levels(bars, market.members_since(listed)).collect()))
    assert found == [("X", _day(1), 1, pytest.approx(0.1), pytest.approx(110)),
                     ("X", _day(2), 2, pytest.approx(0.25), pytest.approx(137.5))]


def test_renames_are_followed_along_chains(spark):
    isins = [f"IN{n:09d}0" for n in range(5)]
    # D to C to B to A, each pair by another identifier; junk links nothing.
    rows = [("D", isins[0], 1), ("C", isins[0], 2), ("C", isins[1], 3), ("B", f" {isins[1].lower()}", 4), ("B", isins[2], 5),
            ("A", isins[2], 5), ("Y", "NA", 1), ("Z", "NA", 2), ("W", None, 3), ("V", None, 4)]
    bars = spark.createDataFrame([(s, i, _day(n)) for s, i, n in rows], "symbol string, isin string, trade_date date")
    found = {r.symbol: r.current_symbol for r in securities.renamed_symbols(bars).collect()}
    assert found == dict.fromkeys("ABCD", "A") | {s: s for s in "VWYZ"}


def test_audit_tells_findings_apart(spark):
    log = spark.createDataFrame(
        [("AAA", _day(1), "Bonus", 0.333333, None, "1"), ("AAA", _day(2), "Bonus", 0.5, None, "2"),
         ("AAA", _day(3), "Bonus", 0.5, None, "3"), ("AAA", _day(4), "Bonus", 0.5, None, "4")],
        "symbol string, exec_date date, action_type string, adjustment_factor double, applied_timestamp timestamp, log_id string")
    announced = spark.createDataFrame(
        [("f", 1, "AAA", _day(1), "Bonus", 1 / 3), ("g", 0, "AAA", _day(1), "Bonus", 0.9), ("f", 2, "AAA", _day(2), "Bonus", 0.6),
         ("f", 3, "AAA", _day(3), "Rights", 0.5)],
        "source_file string, row_index long, symbol string, exec_date date, action_type string, adjustment_factor double")
    found = {r.exec_date: (r.expected_factor, r.announced_types, r.finding) for r in actions.audit_log(log, announced).collect()}
    assert found == {_day(1): (1 / 3, ["Bonus"], "confirmed"), _day(2): (0.6, ["Bonus"], "wrong_factor"),
                     _day(3): (None, ["Rights"], "other_type"), _day(4): (None, [], "unannounced")}


def test_withdrawn_file_leaves_the_bars_of_the_others_and_loads_again(spark, data_root, tmp_path):
    rows, files = (read_source(spark, f"{data_root}/sf0.001", name) for name in ("price_rows", "price_files"))
    wh, when, name = Warehouse(str(tmp_path)), dt.datetime.now(dt.timezone.utc), "history_restated_2021.csv"

    def stored():
        return sorted(map(tuple, wh.read(spark, "bars").collect()), key=str)

    ingest.ingest_bars(spark, rows, files, wh, when, reload_all=True)
    before, n_files = stored(), wh.read(spark, "loaded_files").count()
    changes = ingest.withdraw_file(spark, rows, files, wh, name)
    assert changes.count() > 0
    others = clean.clean_bars(bar_rows(rows, files).filter(f"source_file <> '{name}'"))
    after = sorted(map(tuple, others.collect()), key=str)
    assert stored() == after != before
    assert wh.read(spark, "rejects").filter(f"source_file = '{name}'").isEmpty()
    assert wh.read(spark, "loaded_files").count() == n_files - 1

    assert ingest.withdraw_file(spark, rows, files, wh, name).isEmpty()
    assert ingest.withdraw_file(spark, rows, files, wh, "no such file").isEmpty()
    assert stored() == after

    ingest.ingest_bars(spark, rows, files, wh, when)
    assert stored() == before
