"""Quantiles from value histograms.

Values are first reduced to (group, value) -> weight, so the state is
bounded by the number of distinct values (seconds of delay, say), not by
the number of rows or pairs.  A running sum of the weights over the sorted
values then picks, for each quantile q, the smallest value whose cumulative
weight reaches ``q * total``.  The answer is an actual value whose rank is
exactly the target rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def histogram_quantiles(hist: DataFrame, group: Sequence[str], value: str,
                        weight: str, quantiles: dict[str, float],
                        total: str = "_total") -> DataFrame:
    """Quantiles per group of a weighted histogram ``(group, value, weight)``.

    Returns the group columns, ``total`` (the sum of weights) and one column
    per entry of ``quantiles`` (output name -> q), as doubles.
    """
    group = list(group)
    w = Window.partitionBy(*group).orderBy(value)
    cum = hist.select(
        *group, value, weight,
        F.sum(weight).over(w.rowsBetween(Window.unboundedPreceding,
                                         Window.currentRow)).alias("_cum"),
        F.sum(weight).over(Window.partitionBy(*group)).alias(total))
    picks = [F.min(F.when(F.col("_cum") >= F.lit(q) * F.col(total), F.col(value)))
             .cast("double").alias(name) for name, q in quantiles.items()]
    return cum.groupBy(*group).agg(F.first(total).alias(total), *picks)
