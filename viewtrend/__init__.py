"""viewtrend: Spark jobs that turn pay-TV viewing and search logs into warehouse tables.

The library is a set of plain functions over DataFrames and Columns:

* ``viewtrend.functions``  column expressions (content-type code map, labels, text keys)
* ``viewtrend.sources``    readers for the landed tables and the raw daily files
* ``viewtrend.operators``  DataFrame-to-DataFrame building blocks (aggregations, rankings, joins)
* ``viewtrend.plans``      the report queries, each a function of (spark, tables_dir)
* ``viewtrend.streaming``  the same reports kept current from a stream of daily folders
* ``viewtrend.sinks``      CSV, JDBC and partitioned table writers

Transforms never trigger an action; only jobs and sinks do.
"""

__version__ = "0.1.0"
