"""Reports over cleaned scraped postings: skill demand, top skills, categories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.numeric import percent, round_half_even
from hirelens.operators.cleaning import standardise_skills
from hirelens.operators.ranking import top_k
from hirelens.session import checkpoint_root


def skill_categories(dictionary: DataFrame) -> DataFrame:
    """(skill, category) pairs of the skill dictionary, one per skill."""
    return dictionary.groupBy("skill").agg(F.min("category").alias("category"))


def attach_category(df: DataFrame, dictionary: DataFrame, key: str = "skill", out: str = "category") -> DataFrame:
    """Left-join the dictionary category of ``key`` (exact, case-sensitive),
    'Other' when absent. The dictionary side is aggregated to one row per
    skill first; the planner broadcasts it when its measured size is small."""
    cats = skill_categories(dictionary).select(F.col("skill").alias("_ckey"), F.col("category").alias("_cat"))
    joined = df.join(cats, F.col(key) == F.col("_ckey"), "left")
    return joined.withColumn(out, F.coalesce(F.col("_cat"), F.lit("Other"))).drop("_ckey", "_cat")


def cleaned_mentions(cleaned: DataFrame, dictionary: DataFrame) -> DataFrame:
    """One row per skill of each cleaned posting's skills text, standardised
    again; the placeholder 'Not Listed' counts as a skill."""
    std = standardise_skills(cleaned.select("required_skills", "salary_usd"), dictionary, out="_skills")
    return std.select(F.explode("_skills").alias("skill"), "salary_usd")


def skill_demand(cleaned: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Mentions, mean salary (2 dp), share of cleaned postings (2 dp) and
    category per skill.

    Every posting adds one row without a skill, so that a single cleaning pass
    counts the mentions and the postings. The counts, a row for each skill, are
    checkpointed, since the total is read from them again.
    """
    checkpoint_root(cleaned.sparkSession)  # sets the folder in local sessions
    std = standardise_skills(cleaned.select("required_skills", "salary_usd"), dictionary, out="_skills")
    items = F.concat("_skills", F.array(F.lit(None).cast("string")))
    counts = std.select(F.explode(items).alias("skill"), "salary_usd").groupBy("skill").agg(
        F.count(F.lit(1)).alias("job_count"), F.avg("salary_usd").alias("_avg")
    ).checkpoint()
    total = counts.where(F.col("skill").isNull()).select(F.max("job_count")).scalar()
    with_cat = attach_category(counts.where(F.col("skill").isNotNull()), dictionary, out="skill_category")
    return with_cat.select(
        "skill",
        "job_count",
        round_half_even(F.col("_avg"), 2).alias("avg_salary_usd"),
        round_half_even(percent(F.col("job_count"), total), 2).alias("pct_of_jobs"),
        "skill_category",
    )


def top_skills(cleaned: DataFrame, dictionary: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most mentioned skills of cleaned postings."""
    per_skill = cleaned_mentions(cleaned, dictionary).groupBy("skill").agg(F.count(F.lit(1)).alias("job_count"))
    ranked = top_k(per_skill, [F.desc("job_count"), F.asc("skill")], n)
    return ranked.select(F.col("rank").cast("int"), "skill", "job_count")


def categorise_skills(raw_skills: DataFrame, dataset_skills: DataFrame, dictionary: DataFrame,
                      families: DataFrame) -> DataFrame:
    """Category of every distinct skill seen, under both taxonomies.

    ``raw_skills`` holds the standardised skill arrays of scraped postings
    (column ``skills``), ``dataset_skills`` the decoded dataset arrays
    (column ``job_skills``). Distinct skills are found with map-side
    de-duplication before anything is joined.
    """
    main = raw_skills.select(F.explode("skills").alias("skill")).distinct()
    main = attach_category(main, dictionary).select(F.lit("main").alias("taxonomy"), "skill", "category")
    fam = families.select(F.col("skill").alias("_fkey"), F.col("family").alias("_family"))
    seen = dataset_skills.select(F.explode("job_skills").alias("skill")).distinct()
    family = seen.join(fam, F.col("skill") == F.col("_fkey"), "left").select(
        F.lit("family").alias("taxonomy"), "skill", F.coalesce(F.col("_family"), F.lit("Other")).alias("category")
    )
    return main.unionByName(family)


def salary_by_experience(cleaned: DataFrame) -> DataFrame:
    """Per cleaned experience level: postings, postings with a salary, and the
    mean and exact median of their annual dollar salaries."""
    x = F.col("salary_usd")
    return cleaned.groupBy("experience_level").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count(x).alias("salaried"),
        F.avg(x).alias("avg_salary_usd"),
        F.median(x).alias("median_salary_usd"),
    )
