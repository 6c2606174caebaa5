"""Daily share of missing values per portal and field, with alarms for sudden rises.

When a portal changes its pages, extraction goes on but finds some fields no longer. The
share of postings without such a field then jumps from one day to the next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.numeric import percent
from hirelens.functions.text import strip

USUAL_DAYS = 28


def field_health(raw: DataFrame, fields: Sequence[str], min_postings: int = 20, min_rise: float = 30.0) -> DataFrame:
    """One row per portal, day with postings and field.

    ``raw`` has ``source_portal`` (null: 'Unknown'), ``scraped_date`` as text and ``fields``;
    rows without a real date written ``yyyy-MM-dd`` are left out. ``missing`` counts nulls and
    white space, and ``usual_pct`` is their share over the 28 calendar days before, null if these
    had no postings. ``alarm`` is set when the day's share exceeds the usual one by more than
    ``min_rise`` points and both periods have ``min_postings`` rows.

    Postings are only counted, once, into a row per portal and day; all else works on those.
    """
    day = F.when(F.col("scraped_date").rlike(r"\A\d{4}-\d{2}-\d{2}\z"), F.try_to_date("scraped_date", "yyyy-MM-dd"))
    missing = [F.count_if(F.col(name).isNull() | (strip(F.col(name)) == "")).alias(name) for name in fields]
    portal = F.coalesce("source_portal", F.lit("Unknown"))
    days = raw.withColumn("_day", day).where(F.col("_day").isNotNull()).groupBy(portal.alias("_portal"), "_day").agg(F.count(F.lit(1)).alias("postings"), *missing)

    before = Window.partitionBy("_portal").orderBy(F.unix_date("_day").cast("long")).rangeBetween(-USUAL_DAYS, -1)
    days = days.select("*", F.struct(*(F.sum(name).over(before).alias(name) for name in fields)).alias("_before"), F.sum("postings").over(before).alias("_usual"))
    counts = F.array(*(F.struct(F.lit(name).alias("field"), F.col(name).alias("missing"), F.col("_before")[name].alias("before")) for name in fields))
    shares = days.select("_portal", "_day", "postings", "_usual", F.explode(counts).alias("_f"))
    missing_pct, usual_pct = percent(F.col("_f.missing"), F.col("postings")), percent(F.col("_f.before"), F.col("_usual"))
    enough = (F.col("postings") >= min_postings) & (F.col("_usual") >= min_postings)
    return shares.select(
        F.col("_portal").alias("source_portal"), F.col("_day").alias("scraped_date"), F.col("_f.field").alias("field"), "postings", F.col("_f.missing").alias("missing"),
        missing_pct.alias("missing_pct"), usual_pct.alias("usual_pct"), F.coalesce(enough & (missing_pct - usual_pct > min_rise), F.lit(False)).alias("alarm"),
    )
