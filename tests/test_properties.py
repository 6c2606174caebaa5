"""Properties of the normalisation rules over arbitrary text."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hirelens.functions.levels import level_from_experience, level_from_title
from hirelens.functions.literals import decode_skill_list
from hirelens.functions.salary import parse_salary_usd, salary_band
from hirelens.functions.text import collapse_whitespace
from hirelens.operators import cleaning as ops

# Text built from the characters the rules care about, plus anything else.
ALPHABET = st.sampled_from(list("0123456789.,-kK$₹ LPAlpa[]'\"()/\t\n NoneSQLsql") + ["é", "ß", "€"])
TEXT = st.one_of(st.none(), st.text(ALPHABET, max_size=30), st.text(max_size=20))


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(TEXT, min_size=1, max_size=60))
def test_rules_never_fail_and_keep_their_promises(spark, sf001, values):
    aliases = spark.read.parquet(f"{sf001}/city_aliases.parquet")
    countries = spark.read.parquet(f"{sf001}/city_countries.parquet")
    dictionary = spark.read.parquet(f"{sf001}/skill_dictionary.parquet")
    df = spark.createDataFrame([(v,) for v in values], "v string")
    df = df.select(
        "v",
        F.col("v").alias("location"),
        F.col("v").alias("required_skills"),
        parse_salary_usd(F.col("v")).alias("usd"),
        level_from_experience(F.col("v")).alias("level"),
        level_from_title(F.col("v")).alias("title_level"),
        collapse_whitespace(F.col("v")).alias("clean"),
        decode_skill_list(F.col("v")).alias("decoded"),
    ).withColumn("band", salary_band(F.col("usd")))
    df = ops.infer_country(ops.normalise_locations(df, aliases), countries)
    df = ops.standardise_skills(df, dictionary).withColumn("text", ops.skills_text(F.col("skills")))
    df = df.withColumn("n_skills", ops.skill_count(F.col("text")))
    for r in df.collect():
        assert r.level and r.title_level and r.band and r.city and r.country and r.text is not None
        assert r.decoded is not None and r.skills is not None and r.n_skills >= 0
        assert "  " not in r.clean and r.clean == r.clean.strip()
        assert r.usd is None or r.usd >= 0
