"""What each skill adds to pay, other things equal."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.session import checkpoint_root

MAX_SOLVED_SKILLS = 2_000
"""Most skills whose equations (one number per pair) are solved in memory."""
PRECISION = 1e-12


def is_paid(salary: str = "salary_year_avg") -> Column:
    """Whether a posting discloses a finite salary above zero."""
    value = F.col(salary)
    return F.coalesce((value > 0) & ~F.isnan(value) & (value < float("inf")), F.lit(False))


def _equations(paid: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The least-squares equations of the skills once every role-and-country base is taken out.

    Returns ``skill``, ``postings`` and ``pay`` (the right-hand side), and the matrix as rows of
    ``a``, ``b`` and ``value``. Both are sums over different sets of skills, not over postings.
    """
    # A missing country is left out of the text, so it is a base of its own.
    base = F.to_json(F.struct("job_title_short", "job_country")).alias("base")
    skills = F.array_sort(F.array_distinct(F.array_compact(F.coalesce("job_skills", F.array().cast("array<string>"))))).alias("skills")
    sets = paid.select(base, skills, F.log("salary_year_avg").alias("pay")).groupBy("base", "skills")
    sets = sets.agg(F.count(F.lit(1)).alias("n"), F.sum("pay").alias("pay")).checkpoint()
    bases = sets.groupBy("base").agg(F.sum("n").alias("size"), (F.sum("pay") / F.sum("n")).alias("mean"))
    listed = sets.select("base", "n", "pay", F.explode("skills").alias("skill")).groupBy("base", "skill")
    listed = listed.agg(F.sum("n").alias("n"), F.sum("pay").alias("pay")).join(bases, "base").checkpoint()
    right = listed.groupBy("skill").agg(F.sum("n").alias("postings"), F.sum(F.col("pay") - F.col("n") * F.col("mean")).alias("pay"))
    together = sets.select("n", "skills", F.explode("skills").alias("a")).select("a", F.explode("skills").alias("b"), F.col("n").cast("double").alias("value"))
    other = listed.select("base", F.col("skill").alias("b"), F.col("n").alias("n_b"))
    expected = listed.join(other, "base").select(F.col("skill").alias("a"), "b", (-F.col("n") * F.col("n_b") / F.col("size")).alias("value"))
    return right, together.unionByName(expected).groupBy("a", "b").agg(F.sum("value").alias("value"))


def _solve_in_memory(right: DataFrame, matrix: DataFrame) -> DataFrame:
    known, cells = right.orderBy("skill").toPandas(), matrix.toPandas()
    place = {skill: k for k, skill in enumerate(known["skill"])}
    left = np.eye(len(known))
    np.add.at(left, (cells["a"].map(place).to_numpy(int), cells["b"].map(place).to_numpy(int)), cells["value"].to_numpy())
    weights = np.linalg.solve(left, known["pay"].to_numpy())
    rows = [(skill, int(n), float(w)) for skill, n, w in zip(known["skill"], known["postings"], weights)]
    return right.sparkSession.createDataFrame(rows, "skill string, postings bigint, weight double")


def _solve_in_spark(right: DataFrame, matrix: DataFrame) -> DataFrame:
    """Conjugate gradients, scaled by the diagonal, with all vectors kept as columns of one table."""
    matrix = matrix.checkpoint()
    scale = matrix.where("a = b").select(F.col("a").alias("skill"), (F.col("value") + 1).alias("scale"))
    state = right.join(scale, "skill").select("skill", "postings", "scale", F.lit(0.0).alias("weight"), F.col("pay").alias("rest"), (F.col("pay") / F.col("scale")).alias("move"))
    first = None
    while True:
        moved = matrix.join(state.select(F.col("skill").alias("b"), "move"), "b").groupBy(F.col("a").alias("skill")).agg(F.sum(F.col("value") * F.col("move")).alias("image"))
        state = state.join(moved, "skill").withColumn("image", F.col("image") + F.col("move")).checkpoint()
        size, along = state.agg(F.sum(F.col("rest") ** 2 / F.col("scale")), F.sum(F.col("move") * F.col("image"))).first()
        first = size if first is None else first
        if not size or size <= first * PRECISION**2:
            return state.select("skill", "postings", "weight")
        length = size / along
        state = state.withColumns({"weight": F.col("weight") + length * F.col("move"), "rest": F.col("rest") - length * F.col("image")})
        left = state.agg(F.sum(F.col("rest") ** 2 / F.col("scale"))).first()[0]
        state = state.withColumn("move", F.col("rest") / F.col("scale") + left / size * F.col("move")).drop("image")


def skill_pay_factors(postings: DataFrame, max_solved: int = MAX_SOLVED_SKILLS) -> DataFrame:
    """The factor by which each skill changes pay while role, country and the other skills stay.

    The logarithm of a salary is explained by a base for its role and country and a weight for each
    skill, with the least squared errors plus squared weights. Returns ``skill``, ``postings`` and
    ``pay_factor``. The equations of up to ``max_solved`` skills are solved in memory, more in Spark.
    """
    checkpoint_root(postings.sparkSession)  # sets the folder in local sessions
    right, matrix = _equations(postings.where(is_paid()))
    right = right.checkpoint()
    solve = _solve_in_memory if right.count() <= max_solved else _solve_in_spark
    return solve(right, matrix).select("skill", "postings", F.exp("weight").alias("pay_factor"))
