"""Contracts are erased from the landed log and the warehouse, also when a run was stopped."""

from __future__ import annotations

import os

import pytest

from tests.conftest import spark_rows
from viewtrend import cli
from viewtrend.plans import erasure
from viewtrend.session import work_dir
from viewtrend.sinks.tables import write_by_day

# Contracts made up for these tests.
ROWS = [
    ("AB1", 10, "2022-04-01"), ("ab1 ", 20, "2022-04-01"), ("CD2", 30, "2022-04-01"), ("CD2", 30, "2022-04-01"),
    ("CD2", 40, "2022-04-02"), (None, 50, "2022-04-02"), ("0", 60, "2022-04-02"), ("", 70, "2022-04-02"),
    ("\tAb1", 80, "2022-04-03"),
]


@pytest.fixture
def landed(spark):
    path = work_dir(spark, "erasure-test")
    rows = spark.createDataFrame(ROWS, "Contract string, TotalDuration long, log_day string")
    write_by_day(rows.withColumn("log_day", rows.log_day.cast("date")), f"{path}/log")
    return path


def contents(spark, path):
    return sorted(map(str, spark.read.parquet(f"{path}/log").selectExpr("Contract", "TotalDuration", "string(log_day)").collect()))


def report(df):
    return sorted((str(day), removed, kept) for day, removed, kept in spark_rows(df))


def test_all_spellings_go_and_other_days_are_not_written(spark, landed):
    second = f"{landed}/log/log_day=2022-04-02"
    files = sorted(os.listdir(second))
    demands = spark.createDataFrame([("AB1 ",), ("0",), ("",), (None,), ("zz",)], "Contract string")
    done = erasure.erase_contracts(demands, f"{landed}/log", f"{landed}/state")
    assert report(done) == [("2022-04-01", 2, 2), ("2022-04-02", 0, 4), ("2022-04-03", 1, 0)]
    assert sorted(os.listdir(second)) == files
    left = contents(spark, landed)
    assert len(left) == 6 and not any("b1" in row.lower() for row in left)
    again = erasure.erase_contracts(demands, f"{landed}/log", f"{landed}/again")
    assert report(again) == [("2022-04-01", 0, 2), ("2022-04-02", 0, 4)]
    assert contents(spark, landed) == left


def test_erasure_from_the_command_line(spark, landed, capsys):
    spark.createDataFrame([("cd2",), ("",)], "value string").write.text(f"{landed}/demands")
    cli.main(["erase-contracts", "--contracts", f"{landed}/demands", "--log", f"{landed}/log", "--state", f"{landed}/state"])
    assert "|2022-04-01|2      |2   |" in capsys.readouterr().out
    assert len(contents(spark, landed)) == 6
