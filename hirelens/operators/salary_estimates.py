"""Annual pay of postings that don't disclose it, learned from those that do."""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.operators.pay_factors import is_paid

FOLDS = 4
MAX_FEATURES = 1 << 20
USUAL_EFFECT = 0.15
"""By how much a name usually changes the logarithm of a salary, about."""
SALARY = "salary_year_avg"


def _features() -> Column:
    """A posting's role, country and skills as one list of names."""
    skills = F.transform(F.coalesce("job_skills", F.array().cast("array<string>")), lambda skill: F.concat(F.lit("skill "), skill))
    role = F.concat(F.lit("role "), F.coalesce("job_title_short", F.lit("")))
    country = F.concat(F.lit("country "), F.coalesce("job_country", F.lit("")))
    return F.array_compact(F.concat(F.array(role, country), skills))


def _regression(known: DataFrame, count: int) -> LinearRegressionModel:
    """Factors for the names in ``count`` postings with a salary. The more the salaries vary for
    other reasons, the more postings a factor needs before it moves away from 1."""
    regression = LinearRegression(featuresCol="_features", labelCol="_log", standardization=False)
    scatter = regression.copy({regression.regParam: 0.1 / count}).fit(known).summary.meanSquaredError
    return regression.copy({regression.regParam: max(0.1, scatter / USUAL_EFFECT**2) / count}).fit(known)


def _mean_of_others(rows: DataFrame) -> DataFrame:
    """Adds ``_others``, the mean logarithm of all salaries but those of rows with the same ``_key``."""
    own = rows.where(is_paid()).groupBy("_key").agg(F.count(F.lit(1)).alias("_n"), F.sum(F.log(SALARY)).alias("_pay"))
    n, pay = own.agg(F.sum("_n"), F.sum("_pay")).first()
    others = F.lit(n) - F.coalesce("_n", F.lit(0))
    mean = F.when(others > 0, (F.lit(pay) - F.coalesce("_pay", F.lit(0.0))) / others)
    return rows.join(own, "_key", "left").withColumn("_others", mean)


def estimate_salaries(postings: DataFrame) -> DataFrame:
    """``postings`` with ``estimated_salary``, from role, country and skills.

    The postings are dealt into parts by everything but their salary. The salaries of a part are
    estimated by a regression that has seen the other parts only, so no estimate rests on the
    posting's own salary or on that of its repeats. Where a single part holds all salaries, the
    mean of the others' stands in. Null where no other posting discloses a salary.
    """
    key = F.xxhash64(*[name for name in postings.columns if name != SALARY])
    rows = postings.withColumns({"_key": key, "_part": F.pmod(key, F.lit(FOLDS)), "_names": _features(), "_log": F.log(SALARY)})
    paid = {row["_part"]: row["count"] for row in rows.where(is_paid()).groupBy("_part").count().collect()}
    if not paid:
        return postings.withColumn("estimated_salary", F.lit(None).cast("double"))
    # The names come from all postings: which of them disclose a salary has no bearing.
    encoder = CountVectorizer(inputCol="_names", outputCol="_features", binary=True, vocabSize=MAX_FEATURES)
    rows = encoder.fit(rows).transform(rows)
    known = rows.where(is_paid()).select("_part", "_features", "_log")
    estimate = F.lit(None).cast("double")
    for part in range(FOLDS):
        others = sum(n for other, n in paid.items() if other != part)
        if others:
            model = _regression(known.where(F.col("_part") != part), others)
            rows = model.setPredictionCol(f"_by_{part}").transform(rows)
            estimate = F.when(F.col("_part") == part, F.col(f"_by_{part}")).otherwise(estimate)
    if len(paid) == 1:
        rows = _mean_of_others(rows)
        estimate = F.coalesce(estimate, "_others")
    return rows.select(*postings.columns, F.exp(estimate).alias("estimated_salary"))


def estimate_errors(estimates: DataFrame) -> DataFrame:
    """Per role, the mean distance of the logarithms of estimate and salary (``error``), and the
    same for the role's median salary (``median_error``), over ``postings`` with a salary."""
    role = F.col("job_title_short").alias("role")
    paid = estimates.where(is_paid()).select(role, SALARY, "estimated_salary")
    # One row for each different salary keeps a large role from being one large group.
    medians = paid.groupBy("role").agg(F.percentile_approx(SALARY, 0.5).alias("median"))
    salaries = paid.groupBy("role", SALARY).agg(F.count(F.lit(1)).alias("n"), F.sum(F.abs(F.log(F.col("estimated_salary") / F.col(SALARY)))).alias("off"))
    by_median = F.col("n") * F.abs(F.log(F.col("median") / F.col(SALARY)))
    sums = salaries.join(medians, "role").groupBy("role").agg(F.sum("n").alias("postings"), F.sum("off").alias("off"), F.sum(by_median).alias("median_off"))
    return sums.select("role", "postings", (F.col("off") / F.col("postings")).alias("error"), (F.col("median_off") / F.col("postings")).alias("median_error"))
