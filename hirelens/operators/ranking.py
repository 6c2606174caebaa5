"""Ranking helpers shared by the reports.

Ties are always broken by the ascending key so that every ranking is
deterministic. Top-k reports sort with a limit (each partition keeps only its
best k rows before anything moves) and number the k survivors afterwards.
Rankings of a few rows, such as roles, number them in one pass; those that
grow with the data, such as skills, are numbered part by part.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.session import checkpoint_root

_PART_BITS = 33
"""Bits of a generated row id that number the rows of one partition."""


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, with their 1-based position."""
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def rank_all(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Every row numbered in ``order``. ``df`` must hold a few rows only, since
    the numbering runs in a single ordered pass; see :func:`number_rows`."""
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def number_rows(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Every row of a table of any size numbered in ``order``, from 1.

    The rows are dealt into ranges of ``order`` and numbered within each; the
    rows of the ranges before it are then added. No task sees more than its own
    range. The ranges are chosen from a sample, so the dealt rows are
    checkpointed: all later steps, and reruns after a lost executor, see the
    same ones. Rows equal in ``order`` get successive numbers.
    """
    checkpoint_root(df.sparkSession)  # sets the folder in local sessions
    dealt = df.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = dealt.withColumn("_place", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_place", _PART_BITS)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each partition.
    starts = sizes.select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    within = F.col("_place").bitwiseAND(F.lit(2**_PART_BITS - 1))
    numbered = placed.join(F.broadcast(starts), part == F.col("_part"))
    return numbered.withColumn(rank_col, F.col("_before") + within + 1).drop("_place", "_part", "_before")


def frequency(df: DataFrame, key: str, count_col: str = "postings") -> DataFrame:
    """Rows per non-null value of ``key``; the aggregation combines map-side."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(count_col))
