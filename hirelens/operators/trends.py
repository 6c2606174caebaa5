"""Skill trend reports: monthly counts and shares, growth, co-occurrence.

By default months are months of the year (1 to 12) with years pooled;
``grain="year_month"`` keeps years apart, with ``month_no`` then holding
``yyyyMM`` (for example 202304) so that it still sorts in time order. Grids such as
month x skill are generated per row from bounded arrays (at most twelve
months, at most ``top_n`` skills) rather than by joining tables to each
other, and the co-occurrence matrix of the top skills is one global
aggregation of per-posting count vectors, so no pairs are ever emitted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.numeric import percent
from hirelens.operators.ranking import number_rows, top_k
from hirelens.operators.skill_reports import skill_summary

SKILLS = "job_skills"
# English month abbreviations, January first.
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


MONTH_OF_YEAR = "month_of_year"
YEAR_MONTH = "year_month"


def _month_no(grain: str = MONTH_OF_YEAR, ts: str = "job_posted_date"):
    """The period key of each posting: month of year, or yyyyMM."""
    if grain == MONTH_OF_YEAR:
        return F.month(F.col(ts))
    if grain == YEAR_MONTH:
        return F.year(F.col(ts)) * 100 + F.month(F.col(ts))
    raise ValueError(f"unknown grain {grain!r}; use {MONTH_OF_YEAR!r} or {YEAR_MONTH!r}")


def _month_label(key, grain: str):
    """'Jan' ... 'Dec' for months of the year, 'yyyy-MM' for year-months."""
    if grain == MONTH_OF_YEAR:
        return F.element_at(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), key)
    return F.concat((key / 100).cast("int").cast("string"), F.lit("-"), F.lpad((key % 100).cast("string"), 2, "0"))


def top_dated_skills(segment: DataFrame, n: int) -> DataFrame:
    """The ``n`` skills with most mentions in postings with a posting time,
    with their rank (a top-k: each partition keeps its best ``n``)."""
    dated = segment.where(F.col("job_posted_date").isNotNull())
    per_skill = dated.select(F.explode(SKILLS).alias("skill")).groupBy("skill").agg(
        F.count(F.lit(1)).alias("total")
    )
    return top_k(per_skill, [F.desc("total"), F.asc("skill")], n, "skill_rank")


def monthly_skill_counts(segment: DataFrame, grain: str = MONTH_OF_YEAR) -> DataFrame:
    """Mentions per month and skill on the full grid of mentioned months and
    skills, zero-filled, with each skill's overall rank."""
    dated = segment.where(F.col("job_posted_date").isNotNull())
    counts = dated.select(_month_no(grain).alias("month_no"), F.explode(SKILLS).alias("skill")).groupBy(
        "month_no", "skill"
    ).agg(F.count(F.lit(1)).alias("mentions"))
    months = counts.select(F.array_sort(F.collect_set("month_no"))).scalar()
    per_skill = counts.groupBy("skill").agg(
        F.map_from_entries(F.collect_list(F.struct("month_no", "mentions"))).alias("_by_month"),
        F.sum("mentions").alias("total"),
    )
    ranked = number_rows(per_skill, [F.desc("total"), F.asc("skill")], "skill_rank")
    grid = ranked.select("skill", "skill_rank", "_by_month", F.explode(months).alias("month_no"))
    return grid.select(
        F.col("month_no").cast("int"),
        "skill",
        F.coalesce(F.element_at("_by_month", F.col("month_no")), F.lit(0)).cast("long").alias("mentions"),
        F.col("skill_rank").cast("int"),
    )


def monthly_skill_share(segment: DataFrame, top_n: int = 5, grain: str = MONTH_OF_YEAR) -> DataFrame:
    """For the ``top_n`` skills, mentions in each month as a % of that month's
    postings (with or without skills); 0 when a month has none."""
    dated = segment.where(F.col("job_posted_date").isNotNull())
    top = top_dated_skills(segment, top_n)
    top_list = top.select(F.sort_array(F.collect_list(F.struct("skill_rank", "skill")))).scalar()
    top_names = top_list.getField("skill")

    items = F.concat(F.col(SKILLS), F.array(F.lit(None).cast("string")))
    rows = dated.select(_month_no(grain).alias("month_no"), F.explode(items).alias("skill")).where(
        F.col("skill").isNull() | F.array_contains(top_names, F.col("skill"))
    )
    counts = rows.groupBy("month_no", "skill").agg(F.count(F.lit(1)).alias("n"))
    per_month = counts.groupBy("month_no").agg(
        F.sum(F.when(F.col("skill").isNull(), F.col("n"))).alias("postings"),
        F.map_from_entries(
            F.collect_list(F.when(F.col("skill").isNotNull(), F.struct("skill", "n")))
        ).alias("_by_skill"),
    )
    grid = per_month.select("month_no", "postings", "_by_skill", F.explode(top_list).alias("_t"))
    return grid.select(
        F.col("month_no").cast("int"),
        _month_label(F.col("month_no"), grain).alias("month_label"),
        F.col("_t.skill").alias("skill"),
        F.col("_t.skill_rank").cast("int").alias("skill_rank"),
        percent(F.coalesce(F.element_at("_by_skill", F.col("_t.skill")), F.lit(0)), F.col("postings")).alias("pct"),
    )


def skill_mom_change(shares: DataFrame) -> DataFrame:
    """% change of each skill's share from the previous month present; null in
    the first month and after a zero share."""
    prev = F.lag("pct").over(Window.partitionBy("skill").orderBy("month_no"))
    change = F.when(prev != 0, (F.col("pct") - prev) / prev * 100.0)
    return shares.select("month_no", "skill", "pct", change.alias("mom_pct"))


def skill_net_growth(shares: DataFrame) -> DataFrame:
    """(last - first) / first x 100 of each skill's share; null when first is 0."""
    per_skill = shares.groupBy("skill").agg(
        F.min_by("pct", "month_no").alias("first_pct"), F.max_by("pct", "month_no").alias("last_pct")
    )
    growth = F.when(
        F.col("first_pct") != 0, (F.col("last_pct") - F.col("first_pct")) / F.col("first_pct") * 100.0
    )
    return per_skill.select("skill", "first_pct", "last_pct", growth.alias("net_growth"))


def skill_summary_growth(segment: DataFrame, grain: str = MONTH_OF_YEAR) -> DataFrame:
    """The ranked skill summary with every skill's ``net_growth``: the change of
    its share of postings from the first month to the last, in % of the first.
    Null for skills that the first month doesn't mention.

    Only the first and last month's mentions are counted, so no grid of months
    and skills is built.
    """
    dated = segment.where(F.col("job_posted_date").isNotNull()).withColumn("month_no", _month_no(grain))
    months = dated.groupBy("month_no").agg(F.count(F.lit(1)).alias("n"))
    ends = months.agg(
        F.struct(
            F.min("month_no").alias("first"), F.min_by("n", "month_no").alias("first_n"),
            F.max("month_no").alias("last"), F.max_by("n", "month_no").alias("last_n"),
        )
    ).scalar()
    in_ends = dated.select("month_no", SKILLS, ends.alias("ends")).where(F.col("month_no").isin(F.col("ends.first"), F.col("ends.last")))
    rows = in_ends.select("month_no", "ends", F.explode(SKILLS).alias("skill"))
    per_skill = rows.groupBy("skill", "ends").agg(
        F.count_if(F.col("month_no") == F.col("ends.first")).alias("first"),
        F.count_if(F.col("month_no") == F.col("ends.last")).alias("last"),
    )
    first, last = percent(F.col("first"), F.col("ends.first_n")), percent(F.col("last"), F.col("ends.last_n"))
    growth = per_skill.select("skill", F.when(first != 0, (last - first) / first * 100.0).alias("net_growth"))
    return skill_summary(segment).join(growth, "skill", "left").select(
        "rank", "skill", "job_count", "pct_of_postings", "median_salary", "salary_count", "net_growth"
    )


def skill_movers(growth: DataFrame, k: int = 3) -> DataFrame:
    """Up to ``k`` risers (growth > 0, largest first) and ``k`` fallers
    (growth < 0, largest drop first)."""
    g = F.col("net_growth")
    direction = F.when(g > 0, "rising").when(g < 0, "falling")
    order = Window.partitionBy("direction").orderBy(F.desc(F.abs(g)), F.asc("skill"))
    ranked = growth.withColumn("direction", direction).where(F.col("direction").isNotNull())
    ranked = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("direction", F.col("rank").cast("int"), "skill", "net_growth")


def top_skill_list(segment: DataFrame, n: int):
    """Scalar subquery: the ``n`` most mentioned skills, best first (bounded by n)."""
    per_skill = segment.select(F.explode(SKILLS).alias("skill")).groupBy("skill").agg(F.count(F.lit(1)).alias("m"))
    ranked = top_k(per_skill, [F.desc("m"), F.asc("skill")], n, "_r")
    return ranked.select(F.sort_array(F.collect_list(F.struct("_r", "skill"))).getField("skill")).scalar()


def skill_cooccurrence(segment: DataFrame, n: int = 15) -> DataFrame:
    """Symmetric co-occurrence of the ``n`` most mentioned skills as an edge
    list over every ordered pair, zeros included.

    Off the diagonal: the sum over postings of mentions(a) x mentions(b); on
    it, the skill's mentions. Each posting becomes a vector of its mention
    counts over the top list (at most ``n`` entries); only the cells of its
    outer product between skills it mentions are generated, and they are
    summed per cell, combining map-side, so at most ``n * n`` partial sums
    per partition are shuffled.
    """
    top = top_skill_list(segment, n)
    cells = n * n
    # The list is projected first: higher-order functions cannot hold subqueries.
    with_top = segment.select(top.alias("_top"), SKILLS)
    vec = F.transform(F.col("_top"), lambda s: F.size(F.filter(F.col(SKILLS), lambda x: x == s)))
    vectors = with_top.select(vec.alias("v")).where(F.exists("v", lambda c: c > 0))
    k = F.col("cell")
    a, b = (k / n).cast("int"), k % n
    va, vb = F.get(F.col("v"), a), F.get(F.col("v"), b)
    present = F.filter(F.sequence(F.lit(0), F.size("v") - 1), lambda i: F.get(F.col("v"), i) > 0)
    pairs = F.flatten(F.transform(present, lambda i: F.transform(present, lambda j: i * n + j)))
    products = vectors.select("v", F.explode(pairs).alias("cell")).select(
        "cell", F.when(a == b, va).otherwise(va * vb).cast("long").alias("c")
    )
    sums = products.groupBy("cell").agg(F.sum("c").alias("total"))
    by_cell = sums.select(F.map_from_entries(F.collect_list(F.struct("cell", "total")))).scalar()

    size = F.size(top)
    grid = segment.sparkSession.range(cells).select(F.col("id").cast("int").alias("cell"))
    grid = grid.where((a < size) & (b < size))
    return grid.select(
        F.get(top, a).alias("skill_a"),
        F.get(top, b).alias("skill_b"),
        (a + 1).alias("rank_a"),
        (b + 1).alias("rank_b"),
        F.coalesce(F.element_at(by_cell, F.col("cell")), F.lit(0)).cast("long").alias("co_occurrences"),
    )


def top_skill_pairs(edges: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` commonest pairs of distinct top skills, labelled 'a + b' with
    the better-ranked skill first; zero counts are eligible."""
    pairs = edges.where(F.col("rank_a") < F.col("rank_b"))
    order = [F.desc("co_occurrences"), F.asc("rank_a"), F.asc("rank_b")]
    limited = pairs.orderBy(*order).limit(k)
    ranked = limited.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(
        F.col("rank").cast("int"),
        F.concat_ws(" + ", "skill_a", "skill_b").alias("skill_pair"),
        "co_occurrences",
    )
