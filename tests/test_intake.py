"""Damaged lines of viewing files are counted, kept and left out; their neighbours are not."""

from __future__ import annotations

import os
import tempfile

import pytest
from viewtrend.sources.daily_files import is_json_object

VIEW = '{{"_id": "{0}", "_source": {{"Contract": "{0}", "AppName": "VOD", "TotalDuration": 5}}, "_type": null}}'

# Lines damaged on purpose for these tests.
DAMAGED = [VIEW.format("cut")[:-1], "", "{not json}", VIEW.format("x") + " rest", VIEW.format("y") * 2, "[1]", "null", '"{"', VIEW.format("z") + "],[{}", VIEW.format("w") + ",{}"]
WHOLE = [VIEW.format("a"), "{}", '  {"_source": null} ', VIEW.format("b"), '{"other": {"deep": [1, null, "}"]}, "Ä": "漢"}']


def viewing_files(days: dict[str, list[str]]) -> str:
    root = tempfile.mkdtemp(prefix="run-")
    for day, lines in days.items():
        with open(f"{root}/{day}.json", "w", encoding="utf-8") as file:
            file.write("".join(line + "\n" for line in lines))
    return root


def test_only_one_complete_object_counts(spark):
    lines = spark.createDataFrame([(line, True) for line in WHOLE] + [(line, False) for line in [*DAMAGED, None]], "line string, whole boolean")
    assert [r.line for r in lines.where(is_json_object("line") != lines.whole).collect()] == []
