"""Sources and sinks: CSV round trip, histories, strict table reads."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import types as T

from slowship.sources.csv_io import csv_scan, csv_sink
from slowship.sources.history import history_append, history_scan, json_history_scan
from slowship.sources.tables import read_table

SCHEMA = T.StructType([T.StructField("order_id", T.StringType()), T.StructField("t", T.StringType()),
                       T.StructField("x", T.DoubleType())])


def test_csv_round_trip_and_time_parsing(spark):
    folder = tempfile.mkdtemp(prefix="slowship-csv-")
    # Made-up rows for the test, one with a deliberately unreadable time.
    rows = [("o1", "2022-01-05 10:00:00", 1.5), ("o2", "junk", None), ("o,3", None, 2.0)]
    csv_sink(spark.createDataFrame(rows, SCHEMA), os.path.join(folder, "out"))
    back = csv_scan(spark, os.path.join(folder, "out"), SCHEMA, time_cols=["t"])
    got = sorted(back.collect(), key=lambda r: r["order_id"])
    assert [r["order_id"] for r in got] == ["o,3", "o1", "o2"]
    assert got[1]["t"] == dt.datetime(2022, 1, 5, 10) and got[2]["t"] is None
    assert got[0]["x"] == 2.0 and got[2]["x"] is None


def test_history_append_is_idempotent_per_batch(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="slowship-hist-"), "h")
    one = spark.createDataFrame([("batch_0001", 1.0)], "batch_id string, v double")
    two = spark.createDataFrame([("batch_0002", 2.0)], "batch_id string, v double")
    history_append(one, path)
    history_append(two, path)
    history_append(one, path)
    got = sorted((r["batch_id"], r["v"]) for r in spark.read.parquet(path).collect())
    assert got == [("batch_0001", 1.0), ("batch_0002", 2.0)]


def test_missing_history_is_empty(spark):
    missing = os.path.join(tempfile.mkdtemp(prefix="slowship-hist-"), "none")
    schema = T.StructType([T.StructField("batch_id", T.StringType())])
    assert history_scan(spark, missing, schema).count() == 0
    assert json_history_scan(spark, missing, schema).count() == 0


def test_json_history_skips_blank_lines(spark):
    folder = tempfile.mkdtemp(prefix="slowship-json-")
    # A made-up history log for the test, with a blank line and a record lacking a field.
    with open(os.path.join(folder, "log.jsonl"), "w") as fh:
        fh.write('{"batch_id": "batch_0001", "f1": 0.5}\n\n{"batch_id": "batch_0002"}\n')
    schema = T.StructType([T.StructField("batch_id", T.StringType()), T.StructField("f1", T.DoubleType())])
    got = sorted((r["batch_id"], r["f1"]) for r in json_history_scan(spark, folder, schema).collect())
    assert got == [("batch_0001", 0.5), ("batch_0002", None)]


def test_missing_table_is_an_error(spark):
    with pytest.raises(FileNotFoundError):
        read_table(spark, tempfile.mkdtemp(prefix="slowship-empty-"), "shop_orders")
