"""Reading raw daily exports: day selection, dates from names, schemas matched by name."""

import datetime as dt
import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.conftest import spark_rows
from viewtrend.sources.daily_files import read_daily_json, read_daily_parquet, read_dictionary_csv


def fresh_dir():
    return tempfile.mkdtemp(prefix="run-")


def write_json_days(root, days):
    for day, records in days.items():
        with open(os.path.join(root, f"{day}.json"), "w", encoding="utf-8") as f:
            for r in records:
                f.write((r if isinstance(r, str) else json.dumps(r)) + "\n")


def rec(contract, app="VOD", seconds=1, **extra):
    return {"_id": f"{contract}-{app}-{seconds}", "_index": "history", "_score": 0,
            "_source": {"Contract": contract, "AppName": app, "TotalDuration": seconds, **extra}, "_type": "kplus"}


def test_json_reads_only_requested_days_each_once(spark):
    root = fresh_dir()
    write_json_days(root, {"20220331": [rec("X")], "20220401": [rec("A")], "20220402": [rec("B")], "20220403": [rec("C")]})
    df = read_daily_json(spark, root, [("2022-04-01", "2022-04-02"), ("2022-04-02", "2022-04-03")])
    got = sorted((r.log_day, r._source.Contract) for r in df.collect())
    assert got == [(dt.date(2022, 4, 1), "A"), (dt.date(2022, 4, 2), "B"), (dt.date(2022, 4, 3), "C")]


def test_reversed_range_is_an_error(spark):
    with pytest.raises(ValueError):
        read_daily_json(spark, fresh_dir(), [("2022-04-03", "2022-04-01")])


def test_missing_day_strict_and_lenient(spark):
    root = fresh_dir()
    write_json_days(root, {"20220401": [rec("A")]})
    with pytest.raises(Exception):
        read_daily_json(spark, root, [("2022-04-01", "2022-04-02")]).collect()
    df = read_daily_json(spark, root, [("2022-04-01", "2022-04-02")], strict=False)
    assert df.count() == 1


def test_json_fields_by_name_and_malformed_lines(spark):
    root = fresh_dir()
    reordered = '{"_type": "kplus", "_source": {"TotalDuration": 7, "Extra": 1, "AppName": "VOD"}, "_id": "r"}'
    write_json_days(root, {"20220401": [reordered, "{not json"]})
    rows = read_daily_json(spark, root, [("2022-04-01", "2022-04-01")]).collect()
    good = [r for r in rows if r._id == "r"][0]
    assert good._source.TotalDuration == 7 and good._source.AppName == "VOD" and good._source.Contract is None
    assert any(r._id is None and r._source is None for r in rows)
    with pytest.raises(Exception):
        read_daily_json(spark, root, [("2022-04-01", "2022-04-01")], mode="FAILFAST").collect()


def test_parquet_folders_read_every_file_and_stamp_folder_day(spark):
    root = fresh_dir()
    for day, n in (("20220601", 2), ("20220602", 1), ("20220701", 1)):
        os.makedirs(os.path.join(root, day))
        for i in range(n):
            table = pa.table({"event_id": [f"{day}-{i}"], "keyword": ["k"], "user_id": ["u"],
                              "event_time": pa.array([dt.datetime(2022, 5, 31, 23, 59)], pa.timestamp("us"))})
            pq.write_table(table, os.path.join(root, day, f"f{i}.parquet"))
        open(os.path.join(root, day, "_SUCCESS"), "w").close()
    df = read_daily_parquet(spark, root, [("2022-06-01", "2022-06-03")])
    got = sorted((r.event_id, r.log_day, r.category) for r in df.collect())
    assert got == [("20220601-0", dt.date(2022, 6, 1), None), ("20220601-1", dt.date(2022, 6, 1), None),
                   ("20220602-0", dt.date(2022, 6, 2), None)]
    with pytest.raises(Exception):
        read_daily_parquet(spark, root, [("2022-06-01", "2022-06-03")], strict=True).collect()


def test_dates_do_not_depend_on_session_time_zone(spark):
    root = fresh_dir()
    write_json_days(root, {"20220401": [rec("A")], "20220430": [rec("B")]})
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Ho_Chi_Minh")
        east = sorted(r.log_day for r in read_daily_json(spark, root, [("2022-04-01", "2022-04-30")], strict=False).collect())
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        west = sorted(r.log_day for r in read_daily_json(spark, root, [("2022-04-01", "2022-04-30")], strict=False).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert east == west == [dt.date(2022, 4, 1), dt.date(2022, 4, 30)]


def test_dictionary_csv_verbatim(spark):
    path = os.path.join(fresh_dir(), "dictionary.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("﻿No,keyword,category\n1,alpha,Anime\n2,\"đêm, trăng\",Horror \n3,beta,\n4,\"\",\"\"\n5,nét,Drama\n")
    rows = spark_rows(read_dictionary_csv(spark, path))
    assert rows == [("1", "alpha", "Anime"), ("2", "đêm, trăng", "Horror "), ("3", "beta", None), ("4", "", ""),
                    ("5", "nét", "Drama")]
