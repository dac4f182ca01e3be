"""Sinks and restartable builds: what is written reads back to the same rows."""

import os
import tempfile

import pytest
from viewtrend.plans import  search
from viewtrend.sinks.csv import read_csv, write_csv


def test_csv_keeps_every_text_and_other_tools_read_the_same(spark):
    import csv

    from viewtrend.session import list_names, work_dir
    from viewtrend.sinks.csv import read_csv, write_csv

    values = ["plain", None, "", " x ", 'say "hi"', "a,b", "line\nbreak", "back\\slash", 'end\\"', "tab\t"]
    frame = spark.createDataFrame(list(enumerate(values)), "n int, text string").coalesce(1)
    path = work_dir(spark, "verbatim")
    write_csv(frame, path, header=False)
    assert [r.text for r in read_csv(spark, path, frame.schema, header=False).orderBy("n").collect()] == values
    with open(f"{path}/{next(n for n in list_names(spark, path) if n.startswith('part-'))}".removeprefix("file:"), encoding="utf-8", newline="") as file:
        assert [row[1] for row in csv.reader(file)] == [v or "" for v in values]
