"""Joins against dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def join_dimension(facts: DataFrame, dimension: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Join ``facts`` to a dimension without a hint.

    Spark broadcasts the dimension where its size in bytes allows it, by its statistics or, with
    adaptive execution, by what it measured; a larger one is joined by a shuffle.
    """
    return facts.join(dimension, on, how)
