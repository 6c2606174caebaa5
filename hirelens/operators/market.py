"""Market reports: dataset size, role and country volume, employers, benefits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.numeric import percent
from hirelens.operators.ranking import frequency, rank_all, top_k

BENEFIT_FLAGS = ("job_work_from_home", "job_no_degree_mention", "job_health_insurance")


def dataset_overview(typed: DataFrame) -> DataFrame:
    """One row: size, column count, posting date range, countries and roles."""
    n_columns = len(typed.columns)
    return typed.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(n_columns).cast("int").alias("n_columns"),
        F.to_date(F.min("job_posted_date")).alias("first_date"),
        F.to_date(F.max("job_posted_date")).alias("last_date"),
        F.countDistinct("job_country").alias("countries"),
        F.countDistinct("job_title_short").alias("roles"),
    )


def role_counts(typed: DataFrame) -> DataFrame:
    """Postings per role bucket, ranked (most first, ties by name)."""
    counts = frequency(typed, "job_title_short")
    ranked = rank_all(counts, [F.desc("postings"), F.asc("job_title_short")])
    return ranked.select("job_title_short", "postings", F.col("rank").cast("int"))


def top_by_postings(df: DataFrame, key: str, k: int, skip: int = 0) -> DataFrame:
    """The ``k`` values of ``key`` with most rows after skipping the first
    ``skip``; ``rank`` is the position in the full ranking."""
    ranked = top_k(frequency(df, key), [F.desc("postings"), F.asc(key)], k + skip)
    return ranked.where(F.col("rank") > skip).select(F.col("rank").cast("int"), key, "postings")


def top_countries(typed: DataFrame, k: int = 15) -> DataFrame:
    return top_by_postings(typed, "job_country", k)


def top_cities(segment: DataFrame, k: int = 15) -> DataFrame:
    """Locations as written, most segment postings first."""
    return top_by_postings(segment, "job_location", k)


def top_companies(segment: DataFrame, k: int = 15, skip: int = 1) -> DataFrame:
    """Companies ranked 2 to 16: the busiest one is skipped, as the market
    reports assume it is a staffing placeholder."""
    return top_by_postings(segment, "company_name", k, skip)


def company_monthly_hiring(segment: DataFrame, first_rank: int = 2, last_rank: int = 9) -> DataFrame:
    """Postings per year-month for the companies ranked ``first_rank`` to
    ``last_rank``. The kept companies (a bounded list) are a scalar
    subquery, so the filter is a plain predicate on the posting rows."""
    kept = top_by_postings(segment, "company_name", last_rank - first_rank + 1, first_rank - 1)
    names = kept.select(F.collect_list("company_name")).scalar()
    rows = segment.where(F.array_contains(names, F.col("company_name")) & F.col("job_posted_date").isNotNull())
    return rows.groupBy(
        F.date_format("job_posted_date", "yyyy-MM").alias("month"), "company_name"
    ).agg(F.count(F.lit(1)).alias("postings"))


def benefit_shares(typed: DataFrame) -> DataFrame:
    """Count and share of true and false for each benefit flag, nulls left out.

    One global aggregation of six counters (combined map-side) replaces a
    group-by over unpivoted rows; the one-row result is then unpivoted.
    """
    counters = []
    for flag in BENEFIT_FLAGS:
        counters.append(F.count_if(F.col(flag)).alias(f"{flag}__true"))
        counters.append(F.count_if(~F.col(flag)).alias(f"{flag}__false"))
    totals = typed.agg(*counters)
    rows = [
        F.struct(
            F.lit(flag).alias("flag"),
            F.lit(value).alias("value"),
            F.col(f"{flag}__{str(value).lower()}").alias("postings"),
            (F.col(f"{flag}__true") + F.col(f"{flag}__false")).alias("known"),
        )
        for flag in BENEFIT_FLAGS
        for value in (True, False)
    ]
    long = totals.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    return long.where(F.col("postings") > 0).select(
        "flag", "value", "postings", percent(F.col("postings"), F.col("known")).alias("pct")
    )


def approx_distinct_overview(typed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per country: postings (exact) and HyperLogLog estimates of distinct
    employers and distinct skills.

    One pass: each posting becomes its skill mentions plus a marker row with
    a null skill, so postings, employers and skills come from one
    aggregation whose sketches combine map-side and stay small whatever the
    number of postings.
    """
    items = F.concat(F.col("job_skills"), F.array(F.lit(None).cast("string")))
    rows = typed.where(F.col("job_country").isNotNull()).select(
        "job_country", "company_name", F.explode(items).alias("skill")
    )
    postings = F.count_if(F.col("skill").isNull())
    return rows.groupBy("job_country").agg(
        postings.alias("postings"),
        # An estimate can exceed the truth, but no country has more employers than postings.
        F.least(F.approx_count_distinct("company_name", rsd), postings).alias("companies"),
        F.approx_count_distinct("skill", rsd).alias("skills"),
    )
