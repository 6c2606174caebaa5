"""Salary distribution reports: summary statistics, histogram, density, box plot.

Each report works on the non-null annual salaries of a set of postings.
Exact percentiles keep one entry per distinct salary (not per posting) in
their aggregation buffers, which are combined map-side.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.operators.ranking import rank_all

SALARY = "salary_year_avg"
HISTOGRAM_BINS = 40
DENSITY_POINTS = 200
WHISKER_IQR = 1.5


def salary_describe(postings: DataFrame, salary: str = SALARY) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max of the salaries."""
    x = F.col(salary)
    q = F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    stats = postings.where(x.isNotNull()).agg(
        F.count(x).alias("count"),
        F.avg(x).alias("mean"),
        F.stddev_samp(x).alias("std"),
        F.min(x).alias("min"),
        q.alias("_q"),
        F.max(x).alias("max"),
    )
    return stats.select(
        "count",
        "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min",
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"),
        "max",
    )


def _range(postings: DataFrame, salary: str):
    """The minimum and maximum salary, from one scalar subquery."""
    bounds = postings.where(F.col(salary).isNotNull()).agg(
        F.struct(F.min(salary).alias("lo"), F.max(salary).alias("hi"))
    ).scalar()
    return bounds.getField("lo"), bounds.getField("hi")


def salary_histogram(postings: DataFrame, salary: str = SALARY, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """``bins`` equal-width bins from min to max, the last one closed; all bins
    are listed, empty ones with 0. Equal min and max widen by 0.5 each way."""
    x = F.col(salary)
    lo0, hi0 = _range(postings, salary)
    same = lo0 == hi0
    lo = F.when(same, lo0 - 0.5).otherwise(lo0)
    hi = F.when(same, hi0 + 0.5).otherwise(hi0)
    width = (hi - lo) / F.lit(float(bins))

    # The bounds are projected once per row, so the bin rule below refers to
    # plain columns instead of repeating the range subquery in every edge.
    known = postings.where(x.isNotNull()).select(x.alias("_x"), lo.alias("_lo"), width.alias("_w"))
    v, lo_c, w_c = F.col("_x"), F.col("_lo"), F.col("_w")
    guess = F.floor((v - lo_c) / w_c).cast("int") + 1
    # Correct the guess against the stated edges, so a value on an edge lands
    # in the bin whose closed lower edge it equals.
    fixed = (
        F.when(v < lo_c + (guess - 1) * w_c, guess - 1)
        .when(v >= lo_c + guess * w_c, guess + 1)
        .otherwise(guess)
    )
    bin_no = F.least(F.greatest(fixed, F.lit(1)), F.lit(bins))
    counts = known.groupBy(bin_no.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    # Both sides hold at most ``bins`` rows.
    grid = postings.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    filled = grid.join(F.broadcast(counts), "bin", "left")
    return filled.where(lo0.isNotNull()).select(
        "bin",
        (lo + (F.col("bin") - 1) * width).alias("bin_lo"),
        (lo + F.col("bin") * width).alias("bin_hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("postings"),
    )


def salary_density(
    postings: DataFrame,
    salary: str = SALARY,
    points: int = DENSITY_POINTS,
    bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Gaussian kernel density at ``points`` grid points, Scott-style bandwidth
    ``s * n**(-1/5)``, plus the curve scaled to the histogram's counts.

    Salaries are first counted per distinct value, so the kernel sums run
    over distinct salaries; each contributes to every grid point in one
    generated row per point, and the sums combine map-side.
    """
    x = F.col(salary)
    known = postings.where(x.isNotNull())
    stats = known.agg(
        F.struct(F.count(x).alias("n"), F.stddev_samp(x).alias("s"), F.min(x).alias("lo"), F.max(x).alias("hi"))
    ).scalar()
    n, s, lo, hi = (stats.getField(f) for f in ("n", "s", "lo", "hi"))
    h = s * F.pow(n.cast("double"), F.lit(-0.2))
    step = (hi - lo) / F.lit(float(points - 1))

    distinct = known.groupBy(x.alias("xi")).agg(F.count(F.lit(1)).alias("ci"))
    contributions = distinct.select(
        "xi", "ci", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")
    ).select(
        "point",
        (F.col("ci") * F.exp(-0.5 * F.pow(((lo + F.col("point") * step) - F.col("xi")) / h, 2))).alias("k"),
    )
    sums = contributions.groupBy("point").agg(F.sum("k").alias("ksum"))
    norm = n.cast("double") * h * F.lit(math.sqrt(2 * math.pi))
    density = F.col("ksum") / norm
    valid = (n >= 2) & s.isNotNull() & (s > 0)
    return sums.where(valid).select(
        F.col("point").cast("int").alias("point"),
        (lo + F.col("point") * step).alias("x"),
        density.alias("density"),
        (density * n * (hi - lo) / F.lit(float(bins))).alias("scaled"),
    )


def salary_box_by_role(
    postings: DataFrame,
    roles: int = 6,
    salary: str = SALARY,
    role: str = "job_title_short",
) -> DataFrame:
    """Box-plot figures for the ``roles`` roles with most salaried postings.

    One scan counts the postings per role and salary; quartiles, whiskers and
    outliers all come from that table, which has a row for each different salary.
    """
    x, n = F.col(salary), F.col("_n")
    known = postings.where(x.isNotNull() & F.col(role).isNotNull())
    counts = known.groupBy(role, salary).agg(F.count(F.lit(1)).alias("_n"))
    quartiles = F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), n)
    counts = counts.withColumn("_q", quartiles.over(Window.partitionBy(role)))
    q1, q3 = F.col("_q")[0], F.col("_q")[2]
    lo, hi = q1 - WHISKER_IQR * (q3 - q1), q3 + WHISKER_IQR * (q3 - q1)
    box = counts.groupBy(role).agg(
        F.sum(n).alias("n"),
        F.first(q1).alias("q1"),
        F.first(F.col("_q")[1]).alias("median"),
        F.first(q3).alias("q3"),
        F.min(F.when(x >= lo, x)).alias("whisker_lo"),
        F.max(F.when(x <= hi, x)).alias("whisker_hi"),
        F.sum(F.when((x < lo) | (x > hi), n).otherwise(0)).alias("outliers"),
    )
    kept = box.orderBy(F.desc("n"), F.asc(role)).limit(roles)
    ordered = rank_all(kept, [F.desc("median"), F.asc(role)], "plot_order")
    return ordered.select(
        F.col(role).alias("role"),
        "n",
        "q1",
        "median",
        "q3",
        "whisker_lo",
        "whisker_hi",
        "outliers",
        F.col("plot_order").cast("int"),
    )


def approx_quartiles(postings: DataFrame, salary: str = SALARY, role: str = "job_title_short",
                     accuracy: int = 10_000) -> DataFrame:
    """Sketch-based quartiles per role: memory per group is bounded by
    ``accuracy`` whatever the group size; the rank error is n / accuracy."""
    x = F.col(salary)
    known = postings.where(x.isNotNull())
    q = F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy)
    return known.groupBy(role).agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        role, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")
    )
