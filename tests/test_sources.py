"""Real files: headed CSVs with differing headers, archives, the stream.

All file contents are made up for the tests.
"""

import datetime as dt
import os
import random
import re
import tempfile
import zipfile

import pandas as pd
import pytest
from eodspark.session import fresh_dir
from eodspark.sources import  tables
from eodspark import schemas

STANDARD = "SYMBOL,SERIES,OPEN,HIGH,LOW,CLOSE,LAST,PREVCLOSE,TOTTRDQTY,TOTTRDVAL,TIMESTAMP,TOTALTRADES,ISIN"
FILES = {
    "20210623_eq.csv": STANDARD + "\n"
        ' aaa ,eq,"1,000.50",1010,990,1005,1004,998,"1,200",1206000,23-JUN-2021,40,in1\n'
        "\n"
        "BBB,EQ,50,55,49,-,54,50,10,540,,2,\n",
    # Reordered, lower-case, padded names, a trailing comma and no ISIN column.
    "20210624_eq.CSV": " close , symbol,series,open,high,low,last,prevclose,tottrdqty,tottrdval,timestamp,totaltrades,\n"
        "1006,AAA,EQ,1,1,1,1,1,1,1,24-JUN-2021,1,\n",
    "20210625_eq.csv": STANDARD + "\n",
    "20210626_eq.csv": "",
    "notes.txt": "not a price file\n",
}


def _write(folder, files):
    for name, text in files.items():
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(text)


def _bar(symbol):
    return f"{symbol},EQ,1,1,1,7,1,1,1,1,23-JUN-2021,1,X"


def test_damaged_table_is_not_taken_for_an_absent_one(spark, tmp_path):
    (tmp_path / "part-0.parquet").write_text("not a table")
    with pytest.raises(Exception):
        tables.read_table(spark, str(tmp_path), schemas.BARS).count()


def test_absent_table_reads_empty(spark):
    df = tables.read_table(spark, fresh_dir(spark, "absent"), schemas.BARS)
    assert df.count() == 0 and df.schema == schemas.BARS


def _land(folder, name, text, when):
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        fh.write(text)
    ts = when.replace(tzinfo=dt.timezone.utc).timestamp()
    os.utime(path, (ts, ts))


def _joined(text):
    """Records of a CSV text: lines are joined while a quote is open, unless
    no later quote closes it."""
    records, held = [], []
    for line in text.split("\n"):
        held.append(line)
        if "\n".join(held).count('"') % 2 == 0:
            records.append("\n".join(held))
            held = []
    return [record for record in records + held if record.strip()]


def _longest_method(spark, df) -> int:
    """Bytes of the longest method that Spark generates for ``df``."""
    df = df.select("*")
    text = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "codegen")
    return max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", text)))
