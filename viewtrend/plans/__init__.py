"""Report queries.  Each is a function of (spark, tables_dir, **parameters) returning a DataFrame.

``tables_dir`` is a folder holding the landed tables ``watch_log.parquet``,
``search_log.parquet`` and ``keyword_genre.parquet``.  Next to each query sits, where one
exists, a DuckDB SQL statement over views of the same names that states the same result;
the tests compare the two.
"""
