"""Approximate heavy hitters with an error bound.

Each task folds its rows into a sketch of bounded size and only the sketches are
shuffled, so the cost does not grow with the number of distinct values, and a
value that holds a third of all rows is just one counter.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def tracked_values(eps: float) -> int:
    """Values a sketch must follow so that its estimates are off by at most ``eps`` of the rows, merged or not."""
    return math.ceil(3.5 / eps)


def approx_top_k(df: DataFrame, column: str, k: int = 10, eps: float = 0.001) -> DataFrame:
    """Up to ``k`` values with the largest estimates (``rank``, the value, ``estimate``), each within ``eps`` x rows of its true count.

    Nulls are left out.  Every value whose true count exceeds the k-th largest
    true count by more than ``2 * eps`` x rows is listed.
    """
    values = df.select(F.col(column).alias("value")).filter("value is not null")
    top = values.agg(F.expr(f"approx_top_k(value, {int(k)}, {tracked_values(eps)})").alias("top")).select(F.inline("top"))
    order = Window.orderBy(F.desc("count"), "item")  # k rows at most
    return top.select(F.row_number().over(order).alias("rank"), F.col("item").alias(column), F.col("count").alias("estimate"))
