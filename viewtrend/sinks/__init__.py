"""Writers: CSV folders, JDBC tables and day-partitioned Parquet tables."""
