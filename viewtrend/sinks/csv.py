"""CSV folders that read back to exactly the rows written.

Spark's CSV defaults lose data: the writer trims surrounding spaces and the reader turns a
quoted empty field into NULL.  These helpers keep spaces on both sides and read with a NULL
marker that never occurs, so an unquoted empty field is NULL and a quoted one is ''.  A quote
inside a field is doubled, as other CSV tools expect, and fields may hold line breaks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_VERBATIM = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"', "encoding": "UTF-8"}
_READ_NULL = "\u0000"


def write_csv(
    df: DataFrame,
    path: str,
    header: bool = True,
    mode: str = "errorifexists",
    column_names: dict[str, str] | None = None,
) -> None:
    """Write ``df`` as a CSV folder.  An existing path is an error unless ``mode`` says otherwise.

    ``column_names`` renames columns for the file only (e.g. 'Feature_film' to 'Feature film').
    Rows keep the DataFrame's partition order: part files are numbered in that order.
    """
    out = df.withColumnsRenamed(column_names) if column_names else df
    out.write.mode(mode).options(header=header, **_VERBATIM).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, header: bool = True) -> DataFrame:
    """Read a folder written by :func:`write_csv` with a declared schema (columns by position)."""
    return (
        spark.read.schema(schema)
        .options(header=header, nullValue=_READ_NULL, multiLine=True, **_VERBATIM)
        .csv(path)
    )


def read_csv_in_order(spark: SparkSession, path: str, schema: T.StructType, header: bool = False) -> DataFrame:
    """Read a sorted CSV folder back as written: part files by number, rows as they stand in each.

    One scan reads all files; each file is read whole by one task, which numbers its rows.
    """
    part = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("long")
    order = [part.alias("_part"), F.col("_metadata.file_name").alias("_file"), F.monotonically_increasing_id().alias("_row")]
    return read_csv(spark, path, schema, header).select("*", *order).orderBy("_part", "_file", "_row").select(*schema.fieldNames())
