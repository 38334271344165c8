"""Hand-traced cases for dates, cleaning, factors, extremes and adjustment.

All rows are made up for the tests; symbols and files are invented.
"""

import datetime as dt
import random
import time

import pytest
from pyspark.sql import functions as F

from eodspark.functions import dates
from eodspark.functions.dates import parse_trade_date
from eodspark.operators import actions, clean, gaps
from eodspark.schemas import PRICE_FIELDS, RAW_ROWS
from eodspark.session import LARGEST_COMPILED_METHOD

D = dt.date


@pytest.mark.parametrize("text,expected", [
    ("01-APR-2016", D(2016, 4, 1)),
    ("01-APR-2016 15:30:00", D(2016, 4, 1)),
    ("2-Jun-25", D(2025, 6, 2)),
    ("2-Jun-95", D(1995, 6, 2)),
    ("45470", D(2024, 6, 27)),
    ("45470.0", D(2024, 6, 27)),
    ("1", D(1899, 12, 31)),
    ("60000", D(2064, 4, 8)),
    ("03/04/2021", D(2021, 4, 3)),
    ("2021-04-03", D(2021, 4, 3)),
    ("3-4-2021", D(2021, 4, 3)),
    ("3.4.2021", D(2021, 4, 3)),
    ("3 Apr 2021", D(2021, 4, 3)),
    ("0", None), ("60001", None), ("20210623", None), ("31-FEB-2020", None),
    ("junk", None), ("", None), ("23-Jun-20211", None), (None, None),
])
def test_trade_dates(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_trade_date(F.col("t"))).first()[0] == expected


def _raw(spark, file_name, lines):
    rows = [(file_name, i, *line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, RAW_ROWS)


FILE_ROWS = [
    (" aaa ", "eq", "1,000.50", "1010", "990", "1005", "1004", "998", "1,200", "1206000",
     "23-JUN-2021", "40", "in0000000001"),
    ("AAA", "BL", "1", "1", "1", "1", "1", "1", "1", "1", "23-JUN-2021", "1", "IN0000000001"),
    ("BBB", "EQ", "50", "55", "49", "-", "54", "50", "10", "540", "", "2", ""),
    ("", "EQ", "5", "5", "5", "5", "5", "5", "1", "5", "23-JUN-2021", "1", "IN0000000003"),
    ("DDD", "EQ", "5", "5", "5", "5", "5", "5", "1", "5", "junk", "1", "IN0000000004"),
]


def test_cleaning_one_file(spark):
    cleaned = clean.cleaned_rows(_raw(spark, "20210623_eq.csv", FILE_ROWS))
    reasons = {r.row_index: r.error_reason for r in clean.validate_keys(cleaned).collect()}
    assert reasons == {0: None, 1: None, 2: None, 3: "MISSING_PK", 4: "INVALID_DATE"}
    bars = {r.symbol: r for r in clean.latest_file_wins(cleaned).collect()}
    assert set(bars) == {"AAA", "BBB"}
    assert bars["AAA"].series == "EQ" and bars["AAA"].open == 1000.5
    assert bars["AAA"].tottrdqty == 1200 and bars["AAA"].trade_date == D(2021, 6, 23)
    assert bars["BBB"].close is None and bars["BBB"].isin is None
    assert bars["BBB"].timestamp == "23-JUN-2021"
    total = [r for r in clean.load_summary(cleaned).collect() if r.source_file is None][0]
    assert (total.rows_read, total.rows_kept, total.rows_rejected, total.rows_duplicate) == (5, 2, 2, 1)


def test_undated_file_name_rejects_missing_date(spark):
    cleaned = clean.cleaned_rows(_raw(spark, "eq.csv", FILE_ROWS))
    reasons = {r.row_index: r.error_reason for r in clean.validate_keys(cleaned).collect()}
    assert reasons[2] == "MISSING_PK"


def test_later_file_wins_and_rejects_keep_raw_values(spark):
    later = [("AAA", "EQ", "1", "1", "1", "1006", "1", "1", "1", "1", "23-JUN-2021", "1", "X")]
    raw = _raw(spark, "20210623_eq.csv", FILE_ROWS).unionByName(_raw(spark, "20210624_eq.csv", later))
    cleaned = clean.cleaned_rows(raw)
    aaa = [r for r in clean.latest_file_wins(cleaned).collect() if r.symbol == "AAA"][0]
    assert aaa.close == 1006.0
    rej = {r.row_index: r for r in clean.row_rejects(cleaned, F.current_timestamp()).collect()}
    assert rej[3].raw_timestamp == "23-JUN-2021"
    assert '"symbol":""' in rej[3].raw_row_json and '"isin":"IN0000000003"' in rej[3].raw_row_json


def test_numbers(spark):
    vals = [("1,234.50",), ("-",), ("NA",), ("INF",), ("1E5",), ("12.0",), (" 7 ",), (None,), ("12.5",),
            ("1,200",)]
    df = spark.createDataFrame(vals, "v string")
    from eodspark.functions.numbers import lenient_double, lenient_long
    got = df.select(lenient_double(F.col("v")).alias("d"), lenient_long(F.col("v")).alias("n")).collect()
    assert [r.d for r in got] == [1234.5, None, None, None, None, 12.0, 7.0, None, 12.5, 1200.0]
    assert [r.n for r in got] == [None, None, None, None, None, 12, 7, None, None, 1200]


def test_white_space_around_numbers_does_not_matter(spark):
    from eodspark.functions.numbers import lenient_double, lenient_long
    texts = spark.createDataFrame([("\t7\n",), ("\r\n-1,200.0 ",), ("7\n5",), ("\t",)], "v string")
    got = texts.select(lenient_double(F.col("v")), lenient_long(F.col("v"))).collect()
    assert [tuple(r) for r in got] == [(7.0, 7), (-1200.0, -1200), (None, None), (None, None)]


def test_ranking_sorts_rows_once(spark, capsys):
    raw = spark.createDataFrame([], RAW_ROWS)
    clean.ranked_rows(clean.cleaned_rows(raw.repartition(2))).explain()
    assert capsys.readouterr().out.count(" Sort [") == 1


def test_rows_of_days_by_any_form_of_their_date(spark):
    texts = {"a.csv": ["23-JUN-2021", "2021-06-23", "24-JUN-2021", "no date", None], "20210623_x.csv": [None, " "]}
    rows = [(name, n, at) for name, dates in texts.items() for n, at in enumerate(dates)]
    raw = spark.createDataFrame(rows, "source_file string, row_index bigint, timestamp string")
    days = spark.sql("select date'2021-06-23' as trade_date")
    assert sorted(tuple(r)[:2] for r in clean.rows_of_days(raw, days).collect()) == [
        ("20210623_x.csv", 0), ("20210623_x.csv", 1), ("a.csv", 0), ("a.csv", 1)]


ANNOUNCED = [
    ("FACE VALUE SPLIT FROM RS.10 TO RS.2", "Face Split", 0.2),
    ("Face Value Split (Sub-Division) - From Rs 10/- Per Share To Re 1/- Per Share", "Face Split", 0.1),
    ("DIVIDEND RS 5 / FACE VALUE SPLIT FROM RS 10 TO RS 2", "Face Split", 0.4),
    ("BONUS 1:2", "Bonus", 2 / 3),
    ("BONUS DEBENTURES 1:1", "Bonus", 0.5),
    ("BONUS 1:1 / FACE VALUE SPLIT FROM RS 10 TO RS 5", "Face Split & Bonus", 0.25),
    ("RIGHTS 1:5 @PREMIUM RS.100", "Rights", 1100 / 1200),
    ("RIGHTS-EQ 1:4 @ PREMIUM RS 300", "Rights", 1.1),
    ("RIGHTS 4:25 @ PREMIUM RS 100 / 2:25 @ PREMIUM RS 150", "Rights", 5400 / 5800),
    ("RIGHTS - 4:25 FULLY PAID @ PREMIUM RS 100 / 2:25 PARTLY PAID @ PREMIUM RS 150",
     "Blended Rights", 5700 / 6200),
    ("RIGHTS ISSUE 1:2 @ RS 100 AND 1:3 @ RS 50", "Blended Rights", 1600 / 2200),
    ("RIGHTS 1:1 @ PREMIUM RS 200", None, None),
    ("RIGHTS 1:5 AT PAR", None, None),
    ("RIGHTS - 1:2 @ RS.100", None, None),
    ("BONUS 1:1 / RIGHTS 1:5 @ PREMIUM RS 0", None, None),
    ("BONUS 0:0", None, None),
    ("BONUS 1:0", None, None),
    ("ANNUAL GENERAL MEETING", None, None),
]


def _bars(spark, rows):
    schema = ("symbol string, series string, open double, high double, low double, close double, "
              "last double, prevclose double, tottrdqty bigint, tottrdval double, timestamp string, "
              "totaltrades bigint, isin string, trade_date date")
    full = [(s, "EQ", c, h, lo, c, c, c, 10, 100.0, None, 1, None, d) for s, d, h, lo, c in rows]
    return spark.createDataFrame(full, schema)


def _lines(spark, items):
    rows = [("corp.csv", i, sym, "Co", "EQ", purpose, "10", ex, ex) for i, (sym, purpose, ex) in enumerate(items)]
    return spark.createDataFrame(
        rows, "source_file string, row_index bigint, symbol string, company string, series string, "
              "purpose string, face_value string, ex_date string, record_date string")


def test_one_leg_blend_equals_simple(spark):
    legs = spark.createDataFrame([([(1, 5, 100.0)], 200.0)],
                                 "legs array<struct<new_shares:bigint,old_shares:bigint,price:double>>, c double")
    got = legs.select(actions.blended_factor(F.col("legs"), F.col("c"))).first()[0]
    assert got == pytest.approx(1100 / 1200, rel=1e-12)


def test_approvals_take_latest_answer(spark):
    t1, t2 = dt.datetime(2021, 1, 1), dt.datetime(2021, 1, 2)
    # Made-up reviewer answers: raw keyboard input with padding and line breaks.
    answers = spark.createDataFrame([
        ("A", D(2021, 1, 1), "Bonus", "n", t1), ("A", D(2021, 1, 1), "Bonus", " Y \n", t2),
        ("B", D(2021, 1, 1), "Bonus", "y", t2), ("B", D(2021, 1, 1), "Bonus", "yes", t2),
        ("C", D(2021, 1, 1), "Bonus", "y", t1), ("C", D(2021, 1, 1), "Bonus", "", t2),
        ("D", D(2021, 1, 1), "Rights", "y", t1),
    ], "symbol string, exec_date date, action_type string, answer string, answered_at timestamp")
    keys = {(r.symbol, r.action_type) for r in actions.approved_keys(answers).collect()}
    assert keys == {("A", "Bonus"), ("D", "Rights")}


def test_history_gaps_count_market_days_between_bars(spark):
    days = [D(2023, 1, 2), D(2023, 1, 3), D(2023, 1, 4), D(2023, 1, 5), D(2023, 1, 9)]
    rows = [("AAA", d, 10.0, 9.0, 9.5) for d in days]
    rows += [("BBB", D(2023, 1, 2), 5.0, 4.0, 4.5), ("BBB", D(2023, 1, 5), 5.0, 4.0, 4.5),
             ("BBB", D(2023, 1, 9), 5.0, 4.0, 4.5)]
    # CCC lists late and has no gap; DDD misses only the last market day before its bar.
    rows += [("CCC", D(2023, 1, 5), 1.0, 1.0, 1.0), ("CCC", D(2023, 1, 9), 1.0, 1.0, 1.0)]
    rows += [("DDD", D(2023, 1, 4), 1.0, 1.0, 1.0), ("DDD", D(2023, 1, 9), 1.0, 1.0, 1.0)]
    got = sorted(tuple(r) for r in gaps.history_gaps(_bars(spark, rows)).collect())
    assert got == [
        ("BBB", D(2023, 1, 2), D(2023, 1, 5), D(2023, 1, 3), D(2023, 1, 4), 2),
        ("DDD", D(2023, 1, 4), D(2023, 1, 9), D(2023, 1, 5), D(2023, 1, 5), 1),
    ]


def test_formats_are_only_skipped_where_they_cannot_fit(spark):
    texts = ["23-JUN-2021", "0023-jun-2021", "3-Jun-21", "3-JUN-21 10:11:12", "23-JUN-2021 00:00:00", "3/6/2021", "3/6/21",
             "2021-6-3", "2021-06-0003", "0003-6-2021", "3-6-2021", "3.6.2021", "3 Jun 2021", "3-6-21", "+3-JUN-2021", "31-FEB-2022",
             "3-JUN-+12021", "+12021-6-3", "3 Jun 2021 ", "JUN", "-", "3-JUN-", "12:30", "3-JUN-2021 1:2:3", "٣-6-2021"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    formats = ["d-MMM-yyyy", "d-MMM-yy", "d-MMM-yyyy HH:mm:ss", "d-MMM-yy HH:mm:ss", *dates.FALLBACK_FORMATS]
    for fmt in formats:
        parsed = F.try_to_timestamp("t", F.lit(fmt))
        lost = rows.filter(parsed.isNotNull() & ~dates._may_fit(F.col("t"), fmt)).collect()
        assert not lost, (fmt, lost)
    tried = rows.select("t", sum(dates._may_fit(F.col("t"), fmt).cast("int") for fmt in formats).alias("n")).filter("n > 2")
    assert tried.isEmpty()


def test_row_cleaning_is_compiled(spark):
    """Spark must not put the steps into one method too long to be compiled."""
    limit = "spark.sql.codegen.hugeMethodLimit"
    spark.conf.unset(limit)
    clean.cleaned_rows(spark.createDataFrame([], RAW_ROWS))
    assert int(spark.conf.get(limit)) == LARGEST_COMPILED_METHOD
    spark.conf.set(limit, "4000")
    clean.cleaned_rows(spark.createDataFrame([], RAW_ROWS))
    assert spark.conf.get(limit) == "4000"
    spark.conf.unset(limit)
