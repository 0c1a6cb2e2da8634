"""Sums of doubles that do not depend on the order of their rows.

Adding doubles rounds at every step, so the last digits of a plain sum depend on
how rows were dealt over tasks, and a rerun would store a "new" value. Here each
number enters as the decimal that it is written as, up to sixteen places, and
decimals add up exactly. Numbers of 10**15 and more, infinite ones and NaN are
added as doubles beside them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LARGE = 1e15


def exact_sum(name: str, number: Column) -> list[Column]:
    """Aggregates ``name`` and ``name_large``, which :func:`total` turns into the sum of ``number``."""
    usual = F.abs(number) < _LARGE
    return [
        F.sum(F.when(usual, number).cast("decimal(31,16)")).alias(name),
        F.sum(F.when(~usual, number)).alias(f"{name}_large"),
    ]


def merged_sum(name: str, of: str | None = None, rows: Column | None = None) -> list[Column]:
    """The sums ``of`` (default ``name``) that groups of rows have, added up over these groups or those where ``rows`` holds."""
    columns = [F.col(of or name), F.col(f"{of or name}_large")]
    if rows is not None:
        columns = [F.when(rows, column) for column in columns]
    return [F.sum(column).alias(alias) for column, alias in zip(columns, (name, f"{name}_large"), strict=True)]


def total(name: str) -> Column:
    """The sum as a double; null when there was no number."""
    exact, large = F.col(name).cast("double"), F.col(f"{name}_large")
    return F.when(large.isNull(), exact).otherwise(F.coalesce(exact, F.lit(0.0)) + large)
