"""Skill demand and pay reports over dataset postings.

Mentions are the elements of each posting's decoded skill array; a skill
listed twice in one posting counts twice. Shares whose denominator counts
postings (with or without skills) carry the posting into the aggregation as
a marker row with a null skill, so that one scan and one shuffle give both
the mention counts and the posting counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.numeric import percent, round_half_even
from hirelens.operators.ranking import number_rows, top_k

SKILLS = "job_skills"
SALARY = "salary_year_avg"
APPROX_ACCURACY = 10_000


def mentions(postings: DataFrame, *keep: str) -> DataFrame:
    """One row per mention: the ``keep`` columns and ``skill``."""
    return postings.select(*keep, F.explode(SKILLS).alias("skill"))


def with_posting_markers(postings: DataFrame, *keep: str) -> DataFrame:
    """Mentions plus one row per posting whose ``skill`` is null."""
    items = F.concat(F.col(SKILLS), F.array(F.lit(None).cast("string")))
    return postings.select(*keep, F.explode(items).alias("skill"))


def skill_salary_stats(salaried: DataFrame, approx: bool = False) -> DataFrame:
    """Salaried mentions per skill and the median of their salaries."""
    x = F.col(SALARY)
    median = F.percentile_approx(x, 0.5, APPROX_ACCURACY) if approx else F.median(x)
    return mentions(salaried.where(x.isNotNull()), SALARY).groupBy("skill").agg(
        F.count(F.lit(1)).alias("salary_count"), median.alias("median_salary")
    )


def top_paid_skills(stats: DataFrame, k: int = 10) -> DataFrame:
    """Highest medians first, any count; ties by skill."""
    ranked = top_k(stats, [F.desc("median_salary"), F.asc("skill")], k)
    return ranked.select(F.col("rank").cast("int"), "skill", "salary_count", "median_salary")


def top_demanded_skills(stats: DataFrame, k: int = 10) -> DataFrame:
    """Most salaried mentions first; ties by skill."""
    ranked = top_k(stats, [F.desc("salary_count"), F.asc("skill")], k)
    return ranked.select(F.col("rank").cast("int"), "skill", "salary_count", "median_salary")


def role_skill_share(postings: DataFrame, role: str = "job_title_short") -> DataFrame:
    """Mentions per role and skill as a % (1 dp) of all the role's postings."""
    rows = with_posting_markers(postings.where(F.col(role).isNotNull()), role)
    groups = rows.groupBy(role, "skill").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum(F.when(F.col("skill").isNull(), F.col("n"))).over(Window.partitionBy(role))
    shares = groups.withColumn("jobs_total", total).where(F.col("skill").isNotNull())
    return shares.select(
        role,
        "skill",
        F.col("n").alias("skill_count"),
        "jobs_total",
        round_half_even(percent(F.col("n"), F.col("jobs_total")), 1).alias("skill_pct"),
    )


def top_skills_per_role(
    shares: DataFrame, postings: DataFrame, roles: int = 3, per_role: int = 5, role: str = "job_title_short"
) -> DataFrame:
    """The ``per_role`` largest rounded shares in each of the ``roles`` roles
    with most postings. The role list is bounded by ``roles``."""
    counts = postings.where(F.col(role).isNotNull()).groupBy(role).agg(F.count(F.lit(1)).alias("n"))
    kept = top_k(counts, [F.desc("n"), F.asc(role)], roles, "_r").select(F.collect_list(role)).scalar()
    in_kept = shares.where(F.array_contains(kept, F.col(role)))
    order = Window.partitionBy(role).orderBy(F.desc("skill_pct"), F.asc("skill"))
    ranked = in_kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_role)
    return ranked.select(role, F.col("rank").cast("int"), "skill", "skill_pct")


def skill_role_city_export(postings: DataFrame) -> DataFrame:
    """Per skill, role and location as written: titled mentions and mean pay."""
    rows = mentions(postings, "job_title_short", "job_location", "job_title", SALARY)
    kept = rows.where(
        F.col("skill").isNotNull() & F.col("job_title_short").isNotNull() & F.col("job_location").isNotNull()
    )
    return kept.groupBy(
        "skill", F.col("job_title_short").alias("role"), F.col("job_location").alias("city")
    ).agg(
        F.count("job_title").alias("job_count"),
        round_half_even(F.avg(SALARY), 0).alias("avg_salary"),
    )


def attach_family(df: DataFrame, families: DataFrame, key: Column, out: str = "category") -> DataFrame:
    """Left-join the family of ``key`` from ``families(skill, family)``,
    'Other' when absent. The dictionary is small and joined by equality, so
    the planner broadcasts it when its measured size allows, and sort-merges
    otherwise."""
    fam = families.select(F.col("skill").alias("_fkey"), F.col("family").alias("_family"))
    joined = df.join(fam, key == F.col("_fkey"), "left")
    return joined.withColumn(out, F.coalesce(F.col("_family"), F.lit("Other"))).drop("_fkey", "_family")


def optimal_skills(salaried: DataFrame, families: DataFrame, min_pct: float = 5.0) -> DataFrame:
    """Skills in more than ``min_pct`` % of salaried postings, with median pay
    and family."""
    x = F.col(SALARY)
    known = salaried.where(x.isNotNull())
    total = known.select(F.count(F.lit(1))).scalar()
    per_skill = mentions(known, SALARY).groupBy("skill").agg(
        F.count(F.lit(1)).alias("skill_count"), F.median(x).alias("median_salary")
    )
    with_pct = per_skill.withColumn("skill_pct", percent(F.col("skill_count"), total))
    kept = with_pct.where(F.col("skill_pct") > F.lit(min_pct))
    out = attach_family(kept, families, F.lower(F.col("skill")))
    return out.select("skill", "skill_count", "median_salary", "skill_pct", "category")


def skill_quadrants(optimal: DataFrame) -> DataFrame:
    """Demand-versus-pay quadrant of each row, cut at the medians of share and pay."""
    cuts = optimal.agg(F.struct(F.median("skill_pct").alias("p"), F.median("median_salary").alias("s"))).scalar()
    pct_cut, salary_cut = cuts.getField("p"), cuts.getField("s")
    high_share = F.col("skill_pct") >= pct_cut
    high_pay = F.col("median_salary") >= salary_cut
    quadrant = (
        F.when(high_share & high_pay, "optimal")
        .when(high_share, "in_demand")
        .when(high_pay, "well_paid")
        .otherwise("niche")
    )
    return optimal.select(
        "skill",
        "skill_pct",
        "median_salary",
        pct_cut.alias("pct_cut"),
        salary_cut.alias("salary_cut"),
        quadrant.alias("quadrant"),
    )


def skill_summary(segment: DataFrame) -> DataFrame:
    """Every skill ranked by mentions, with share of postings (1 dp), median
    salary of salaried mentions (0 dp) and their count."""
    total = segment.select(F.count(F.lit(1))).scalar()
    x = F.col(SALARY)
    per_skill = mentions(segment, SALARY).groupBy("skill").agg(
        F.count(F.lit(1)).alias("job_count"),
        F.count(x).alias("salary_count"),
        F.median(x).alias("_median"),
    )
    ranked = number_rows(per_skill, [F.desc("job_count"), F.asc("skill")])
    return ranked.select(
        F.col("rank").cast("int"),
        "skill",
        "job_count",
        round_half_even(percent(F.col("job_count"), total), 1).alias("pct_of_postings"),
        round_half_even(F.col("_median"), 0).alias("median_salary"),
        "salary_count",
    )


def category_demand(segment: DataFrame, families: DataFrame) -> DataFrame:
    """Per skill family: mentions, their share of all mentions, and the count
    and exact median salary of salaried mentions. Skills outside the family
    table are 'Other'."""
    rows = attach_family(mentions(segment, SALARY), families, F.lower(F.col("skill")))
    x = F.col(SALARY)
    per_category = rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("mentions"), F.count(x).alias("salary_count"), F.median(x).alias("median_salary")
    )
    total = F.sum("mentions").over(Window.partitionBy())
    return per_category.select(
        "category", "mentions", percent(F.col("mentions"), total).alias("pct_of_mentions"), "salary_count",
        "median_salary",
    )
