"""The order in which to learn skills so that the most postings open up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_STEPS = 20


def skill_sets(postings: DataFrame) -> DataFrame:
    """Postings per role and different set of skills: ``role``, ``skills`` and ``postings``.
    Those that list no skill are left out."""
    skills = F.array_sort(F.array_distinct(F.array_compact("job_skills"))).alias("skills")
    listed = postings.select(F.col("job_title_short").alias("role"), skills).where(F.size("skills") > 0)
    return listed.groupBy("role", "skills").agg(F.count(F.lit(1)).alias("postings"))


def _next_skills(sets: DataFrame, paths: DataFrame) -> DataFrame:
    """For each role the unknown skill that opens most postings, then the one that most closed
    postings list, then the first by name: ``next_role`` and ``next`` (skill and newly open postings)."""
    known = paths.select(F.col("role").alias("known_role"), F.col("learned.skill").alias("known"))
    missing = F.array_except("skills", "known").alias("missing")
    closed = sets.join(known, F.col("role").eqNullSafe(F.col("known_role"))).select("role", "postings", missing)
    opened = F.when(F.size("missing") == 1, F.col("postings")).otherwise(0).alias("opened")
    gains = closed.select("role", "postings", opened, F.explode("missing").alias("skill")).groupBy("role", "skill")
    gains = gains.agg(F.sum("opened").alias("opened"), F.sum("postings").alias("listed"))
    best = F.min(F.struct(-F.col("opened"), -F.col("listed"), "skill", "opened"))
    best = gains.groupBy(F.col("role").alias("next_role")).agg(best.alias("best"))
    return best.select("next_role", F.struct("best.skill", F.col("best.opened").alias("newly_open")).alias("next"))


def upskilling_roadmap(sets: DataFrame, folder: str, steps: int = DEFAULT_STEPS) -> DataFrame:
    """Up to ``steps`` skills for each role, in the order to learn them, with the postings that each
    one opens: those all of whose skills are then known.

    ``sets`` comes from :func:`skill_sets`. Every step is one pass over them that moves only sums
    per role and skill; the paths so far, one row per role, are written under ``folder``, so a step
    never repeats the ones before it and the planner knows how small they are.
    """
    spark = sets.sparkSession
    sets.write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    nothing = F.array().cast("array<struct<skill:string,newly_open:bigint>>").alias("learned")
    paths = sets.groupBy("role").agg(F.sum("postings").alias("total")).select("role", "total", nothing)
    for step in range(steps + 1):
        paths.write.parquet(f"{folder}/step_{step}")
        paths = spark.read.parquet(f"{folder}/step_{step}")
        if step == steps or paths.where(F.size("learned") == step).isEmpty():
            break
        longer = F.when(F.col("next").isNull(), F.col("learned")).otherwise(F.concat("learned", F.array("next")))
        joined = paths.join(_next_skills(sets, paths), F.col("role").eqNullSafe(F.col("next_role")), "left")
        paths = joined.select("role", "total", longer.alias("learned"))
    rows = paths.select("role", "total", F.posexplode("learned").alias("place", "row"))
    so_far = F.sum("row.newly_open").over(Window.partitionBy("role").orderBy("place"))
    rows = rows.select("role", (F.col("place") + 1).alias("step"), "row.*", so_far.alias("open_postings"), "total")
    return rows.withColumn("open_pct", F.col("open_postings") / F.col("total") * 100).drop("total")
