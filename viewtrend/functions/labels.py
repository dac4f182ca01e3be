"""Label expressions over per-contract totals and over pairs of periods.

Arguments are column names (``a.b`` for a struct field).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewtrend.functions.sql import lit, ref


def dominant_label(values: Sequence[tuple[str, str]]) -> Column:
    """Label of the largest value; an equal value earlier in ``values`` wins.

    ``values`` is a sequence of (label, numeric column) in priority order.  NULL values
    never win; when all are NULL the result is NULL.
    """
    biggest = f"greatest({', '.join(ref(c) for _, c in values)})"
    whens = " ".join(f"WHEN {ref(c)} THEN {lit(label)}" for label, c in values)
    return F.expr(f"CASE {biggest} {whens} END")


def nonzero_labels(values: Sequence[tuple[str, str]], sep: str = "-") -> Column:
    """Labels whose value is not zero, joined by ``sep`` in the given order; '' when none."""
    parts = ", ".join(f"CASE WHEN {ref(c)} <> 0 THEN {lit(label)} END" for label, c in values)
    return F.expr(f"concat_ws({lit(sep)}, {parts})")


def activity_tier(count: str, threshold: int = 4) -> Column:
    """'high' when the count is strictly above ``threshold``, else 'low'."""
    return F.expr(f"CASE WHEN {ref(count)} > {threshold} THEN 'high' ELSE 'low' END")


def change_flag(first: str, second: str) -> Column:
    """'Unchanged' when both are non-null and equal, else 'Changed'."""
    return F.expr(f"CASE WHEN {ref(first)} = {ref(second)} THEN 'Unchanged' ELSE 'Changed' END")


def transition_label(first: str, second: str, sep: str = "-") -> Column:
    """'Unchanged' when equal, else first + sep + second; NULL when either side is NULL."""
    a, b = ref(first), ref(second)
    return F.expr(f"CASE WHEN {a} = {b} THEN 'Unchanged' ELSE concat({a}, {lit(sep)}, {b}) END")
