"""Readers for the raw daily exports.

* Viewing: one JSON Lines file per day, ``<root>/yyyyMMdd.json``, each line an export envelope.
* Search: one folder per day, ``<root>/yyyyMMdd/``, holding any number of Parquet files.

Day names are not ``key=value`` partition folders, so Spark cannot prune them itself: the
reader turns the requested ranges into the exact list of day paths and hands all of them
to ONE scan (one job, one schema, no per-day union).  Each row's ``log_day`` is the day in
the name of the file or folder that held it.  Schemas are declared and matched by field
name, so a day with reordered, extra or missing fields still lines up (missing is NULL).
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtrend.functions.dates import DayRange, days_of
from viewtrend.session import list_names
from viewtrend.sources.schemas import SEARCH_EVENT, WATCH_ENVELOPE

JSON_DAY = r"(\d{8})\.json$"
FOLDER_DAY = r"/(\d{8})/[^/]+$"


def day_from_path(pattern: str) -> F.Column:
    """Date named by the file path of each row (NULL when the name is not a date)."""
    return F.try_to_date(F.regexp_extract(F.col("_metadata.file_path"), pattern, 1), "yyyyMMdd")


def existing_paths(spark: SparkSession, paths: list[str]) -> list[str]:
    """Paths that exist, checked through the cluster's file system client."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for p in paths:
        hp = jvm.org.apache.hadoop.fs.Path(p)
        if hp.getFileSystem(conf).exists(hp):
            out.append(p)
    return out


def day_paths(root: str, ranges: Sequence[DayRange], suffix: str = "") -> list[str]:
    """One path per requested day, each day once even where ranges overlap."""
    return [f"{root.rstrip('/')}/{d:%Y%m%d}{suffix}" for d in days_of(ranges)]


def read_daily_json(
    spark: SparkSession,
    root: str,
    ranges: Sequence[DayRange],
    strict: bool = True,
    mode: str = "PERMISSIVE",
) -> DataFrame:
    """Viewing envelopes of the requested days plus ``log_day`` from each file name.

    ``strict``: a missing day is an error (the default); otherwise missing days are skipped.
    ``mode``: the JSON reader's handling of malformed lines (PERMISSIVE gives an all-NULL
    row, FAILFAST raises, DROPMALFORMED drops).
    """
    paths = day_paths(root, ranges, ".json")
    if not strict:
        paths = existing_paths(spark, paths)
        if not paths:
            return spark.createDataFrame([], WATCH_ENVELOPE).withColumn("log_day", F.lit(None).cast("date"))
    df = spark.read.schema(WATCH_ENVELOPE).option("mode", mode).json(paths)
    return df.withColumn("log_day", day_from_path(JSON_DAY))


def read_daily_lines(spark: SparkSession, root: str, ranges: Sequence[DayRange] | None = None, strict: bool = True) -> DataFrame:
    """The raw lines (line, log_day) of the requested daily viewing files, or of all files in ``root``."""
    paths = [f"{root.rstrip('/')}/*.json"] if ranges is None else day_paths(root, ranges, ".json")
    if ranges is not None and not strict:
        paths = existing_paths(spark, paths)
        if not paths:
            return spark.createDataFrame([], "line string, log_day date")
    return spark.read.text(paths).select(F.col("value").alias("line"), day_from_path(JSON_DAY).alias("log_day"))


def viewing_file_days(spark: SparkSession, root: str, ranges: Sequence[DayRange] | None = None) -> list[dt.date]:
    """The days that have a viewing file in ``root``, empty files included; only names are read."""
    wanted = None if ranges is None else set(days_of(ranges))
    named = [dt.datetime.strptime(n[:8], "%Y%m%d").date() for n in list_names(spark, root) if re.fullmatch(r"\d{8}\.json", n)]
    return sorted(d for d in named if wanted is None or d in wanted)


def is_json_object(line: str) -> F.Column:
    """Whether a string column holds one complete JSON object and nothing else.

    The line is parsed as the first of two elements of an array.  If it is cut off, or anything
    follows the object, the array is broken or has another length.
    """
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = F.from_json(F.concat(F.lit("["), F.col(line), F.lit(",0]")), "array<string>", options)
    whole = (F.size(parsed) == 2) & (F.try_element_at(parsed, F.lit(2)) == "0") & F.col(line).rlike(r"^\s*\{")
    return F.coalesce(whole, F.lit(False))


def read_daily_parquet(
    spark: SparkSession,
    root: str,
    ranges: Sequence[DayRange],
    strict: bool = False,
) -> DataFrame:
    """Search events of the requested day folders, every data file of each, plus ``log_day``.

    ``strict``: a missing day folder is an error; by default missing days are skipped.
    """
    paths = day_paths(root, ranges)
    if not strict:
        paths = existing_paths(spark, paths)
        if not paths:
            empty = spark.createDataFrame([], SEARCH_EVENT)
            return empty.select("event_id", "event_time", F.lit(None).cast("date").alias("log_day"), *SEARCH_EVENT.fieldNames()[2:])
    df = spark.read.schema(SEARCH_EVENT).parquet(*paths)
    return df.select("event_id", "event_time", day_from_path(FOLDER_DAY).alias("log_day"), *SEARCH_EVENT.fieldNames()[2:])


def read_dictionary_csv(spark: SparkSession, path: str) -> DataFrame:
    """Keyword dictionary from a UTF-8 CSV with a header, every column a string, verbatim.

    A byte-order mark before the header is ignored; spaces, case and Unicode form are kept;
    an empty quoted field stays '' and an empty unquoted field is NULL.
    """
    from viewtrend.sources.schemas import DICTIONARY

    return (
        spark.read.schema(DICTIONARY)
        .options(header=True, encoding="UTF-8", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .options(nullValue="\u0000", escape='"', multiLine=True)
        .csv(path)
    )
