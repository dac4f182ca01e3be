"""Erasing the viewing records of contracts that demand it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtrend.functions.text import trim_spaces
from viewtrend.plans.jobs import PROFILE_TABLE, Warehouse
from viewtrend.session import list_names, touch
from viewtrend.sinks.jdbc import read_table, table_exists
from viewtrend.sinks.tables import replace_days


def _key(contract: str) -> Column:
    """What all spellings of a contract share: no white space around it, lower case."""
    return F.lower(trim_spaces(F.col(contract)))


def erase_contracts(contracts: DataFrame, table_path: str, state_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Remove the listed contracts from the landed viewing log and from the warehouse profile.

    ``contracts`` has a column Contract; case and white space around it are ignored.  Empty entries
    and the sentinel '0' name no contract and erase nothing.  Only days that hold a listed contract
    are written again.  Result, one row per day of the log: log_day, removed and kept rows.

    ``state_dir`` belongs to one list of demands.  What stays of the days concerned is written there
    before the log is touched, so a run that was stopped at any point can be started again with the
    same arguments and loses nothing.  Land none of these days anew before it has finished.  A run
    that did finish is not repeated; erase from days that came later with a new ``state_dir``.
    """
    spark = contracts.sparkSession
    steps = list_names(spark, f"{state_dir}/steps")
    listed = contracts.select(_key("Contract").alias("key")).where("key not in ('', '0')").distinct()
    log = spark.read.parquet(table_path)
    if "prepared" not in steps:
        marked = log.select("log_day", _key("Contract").alias("key")).join(listed.withColumn("listed", F.lit(1)), "key", "left")
        counts = marked.groupBy("log_day").agg(F.count("listed").alias("removed"), F.expr("count(*) - count(listed)").alias("kept"))
        counts.write.mode("overwrite").parquet(f"{state_dir}/counts")
    counts = spark.read.schema("log_day date, removed bigint, kept bigint").parquet(f"{state_dir}/counts")
    days = [row.log_day for row in counts.where("removed > 0").select("log_day").collect()]
    if "prepared" not in steps:
        left = log.where(F.col("log_day").isin(days)).join(listed, _key("Contract") == F.col("key"), "left_anti")
        left.write.mode("overwrite").partitionBy("log_day").parquet(f"{state_dir}/left")
        touch(spark, f"{state_dir}/steps/prepared")
    if "log" not in steps:
        if days:
            replace_days(spark.read.schema(log.schema).parquet(f"{state_dir}/left"), table_path, days)
        touch(spark, f"{state_dir}/steps/log")
    if warehouse is not None and "warehouse" not in steps:
        _erase_from_profile(listed, warehouse)
        touch(spark, f"{state_dir}/steps/warehouse")
    return counts


def _erase_from_profile(listed: DataFrame, warehouse: Warehouse) -> None:
    """Replace the profile table by its other contracts in one transaction, if it holds a listed one."""
    spark = listed.sparkSession
    if not table_exists(spark, warehouse.url, PROFILE_TABLE, warehouse.properties):
        return
    profile = read_table(spark, warehouse.url, PROFILE_TABLE, warehouse.properties)
    same = _key("Contract") == F.col("key")
    if not profile.join(listed, same, "left_semi").isEmpty():
        warehouse.replace_together({PROFILE_TABLE: profile.join(listed, same, "left_anti")})
