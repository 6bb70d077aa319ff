"""Relational building blocks used across the analyses.

Ranking with ``rank_rows`` uses a window without a partition key, i.e. one
task; it is meant only for small aggregated results (one row per segment,
region, month, ...), never for fact tables.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def rank_rows(df: DataFrame, order: list[Column], name: str = "rank",
              by: list[str] | tuple = ()) -> DataFrame:
    """Add consecutive 1-based ranks in ``order`` (ties must be broken by ``order``)."""
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int"))


def share_of_total(df: DataFrame, value: str, by: list[str], name: str = "share_pct") -> DataFrame:
    """100 * value / total of value within ``by``; null when the total is 0."""
    total = F.sum(value).over(Window.partitionBy(*by))
    return df.withColumn(name, F.when(total != 0, 100.0 * F.col(value) / total))


def aligned_ratio(a: DataFrame, b: DataFrame, key: list[str], num: str, den: str,
                  name: str, scale: float = 1.0) -> DataFrame:
    """Full outer join of two keyed aggregates and scale * num / den.

    A key present on one side only keeps a null for the other side and a null
    ratio; a zero denominator also gives null.
    """
    joined = a.join(b, key, "full")
    return joined.withColumn(
        name, F.when(F.col(den) != 0, F.lit(scale) * F.col(num) / F.col(den)))


def lookup_offset(days: DataFrame, values: DataFrame, key: list[str], date: str,
                  lags: Iterable[int], value_cols: list[str], default=None) -> DataFrame:
    """Value of each column exactly N calendar days earlier, by an equi-join.

    ``days`` holds (key, date) rows; ``values`` holds (key, date, value_cols).
    Both are dealt by key once, and a window frame of the one earlier date finds
    each value, so gaps in a series never shift the lag. A key's rows are bounded
    by the calendar. Missing values become ``default``.
    """
    wanted = days.select(*key, date).distinct().withColumn("_wanted", F.lit(True))
    rows = wanted.unionByName(values.select(*key, date, *value_cols), allowMissingColumns=True)
    in_order = Window.partitionBy(*key).orderBy(F.unix_date(date))
    known = F.col(date).isNotNull()
    for k in key:
        known &= F.col(k).isNotNull()
    found = []
    for c in value_cols:
        for n in lags:
            v = F.when(known, F.first(c, ignorenulls=True).over(in_order.rangeBetween(-n, -n)))
            if default is not None:
                v = F.coalesce(v, F.lit(default))
            found.append(v.alias(f"{c}_lag_{n}"))
    return rows.select(*key, date, "_wanted", *found).where("_wanted").drop("_wanted")


def label_table(spark: SparkSession, labels: list, name: str, position: str) -> DataFrame:
    """A small literal (position, label) table for fixed output orders."""
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(labels)], f"{position} int, {name} string")


def reindex(spark: SparkSession, df: DataFrame, column: str, labels: list, position: str) -> DataFrame:
    """Rows in a fixed label order; an absent label gives a row of nulls."""
    order = label_table(spark, labels, column, position)
    return F.broadcast(order).join(df, column, "left").orderBy(position)


def exists_in_range(days: DataFrame, ranges: DataFrame, date: str, start: str, end: str) -> DataFrame:
    """Keep days lying inside at least one [start, end] range (both ends included).

    Implemented as an equi-join on the exploded days of each range, then a
    distinct count, so no theta join is needed; the range table is a small
    dimension (campaigns), and its exploded days are bounded by the calendar.
    """
    spans = ranges.select(F.explode(F.sequence(F.col(start), F.col(end))).alias(date))
    return days.join(spans.distinct(), date, "left_semi")


def map_values(col: Column | str, mapping: dict) -> Column:
    """Recode values through a dictionary; unmapped values become null."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), F.col(col) if isinstance(col, str) else col)


def running_total(df: DataFrame, value: str, order: list[Column], name: str = "running_total",
                  by: list[str] | tuple = ()) -> DataFrame:
    """Cumulative sum of ``value`` in ``order`` (within ``by`` groups when given)."""
    w = (Window.partitionBy(*by) if by else Window.partitionBy()).orderBy(*order)
    return df.withColumn(name, F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))


def pct_change(df: DataFrame, value: str, order: str, by: list[str] | tuple = (), name: str = "pct_change"):
    """value / previous value - 1 in ``order``; null for the first row or a zero previous value."""
    w = (Window.partitionBy(*by) if by else Window.partitionBy()).orderBy(order)
    prev = F.lag(value).over(w)
    return df.withColumn(name, F.try_divide(F.col(value), F.when(prev != 0, prev)) - 1)


def normalize_by_mean(df: DataFrame, value: str, by: list[str], name: str = "norm") -> DataFrame:
    """value over the mean of its ``by`` group."""
    return df.withColumn(name, F.try_divide(F.col(value), F.avg(value).over(Window.partitionBy(*by))))
