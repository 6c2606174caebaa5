"""Skills that employers ask for together, in sets of any size."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.numeric import percent

MIN_PCT = 1.0
MIN_POSTINGS = 10


def skill_baskets(postings: DataFrame, min_pct: float = MIN_PCT, min_postings: int = MIN_POSTINGS) -> DataFrame:
    """The different skills of each posting with its role, the role's postings (``total``), the
    postings that a set of skills needs there (``needed``) and the power of two below that (``level``)."""
    roles = postings.groupBy(F.col("job_title_short").alias("role")).agg(F.count(F.lit(1)).alias("total"))
    needed = F.greatest(F.lit(min_postings), F.ceil(F.col("total") * F.lit(min_pct) / 100)).cast("long")
    roles = roles.withColumn("needed", F.greatest(needed, F.lit(1))).withColumn("level", F.floor(F.log2("needed")).cast("int"))
    skills = postings.select(F.col("job_title_short").alias("role"), F.array_distinct("job_skills").alias("skills"))
    return skills.where(F.size("skills") > 1).join(roles, "role")


def frequent_skill_sets(baskets: DataFrame) -> DataFrame:
    """Sets of two or more skills that enough postings of a role list: ``role``, ``skills``
    (sorted), ``postings`` and ``pct`` of the role's postings.

    ``baskets`` comes from :func:`skill_baskets`, best stored, as it is read several times. Roles
    that need about as many postings are mined together, each skill marked with its role. So the
    number of runs grows with the logarithm of the largest role, and no run mines a large role
    with the low bar of a small one.
    """
    roles = baskets.select("role", "total", "needed", "level").distinct()
    levels = baskets.groupBy("level").agg(F.min("needed").alias("needed"), F.count(F.lit(1)).alias("baskets")).collect()
    partitions = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = []
    for level in levels:
        if level["needed"] > level["baskets"]:
            continue
        marked = baskets.where(F.col("level") == level["level"]).select(
            F.transform("skills", lambda skill: F.struct("role", skill.alias("skill"))).alias("items")
        )
        # Half a posting less keeps rounding from raising the bar by one.
        support = (level["needed"] - 0.5) / level["baskets"]
        found.append(FPGrowth(itemsCol="items", minSupport=support, numPartitions=partitions).fit(marked).freqItemsets)
    if not found:
        return roles.select("role", F.array("role").alias("skills"), F.col("total").alias("postings"), F.lit(0.0).alias("pct")).limit(0)
    sets = reduce(DataFrame.unionByName, found).where(F.size("items") > 1)
    sets = sets.select(F.col("items")[0]["role"].alias("role"), F.sort_array(F.col("items")["skill"]).alias("skills"), F.col("freq").alias("postings"))
    return sets.join(roles, "role").where("postings >= needed").select("role", "skills", "postings", percent(F.col("postings"), F.col("total")).alias("pct"))
