"""Postings that advertise the same vacancy, on several portals or again on later days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.text import WHITESPACE_CLASS
from hirelens.operators.cleaning import DESCRIPTION_CHARS
from hirelens.operators.current_postings import has_url
from hirelens.session import checkpoint_root

RUN_WORDS = 5
NOT_BLANK = WHITESPACE_CLASS.replace("[", "[^", 1)
SAME_PLACE = ("job_title", "company_name", "location")


def with_runs(texts: DataFrame) -> DataFrame:
    """``texts`` (``text``, ``place``, ``description``) with ``runs`` instead of the description: hashes
    of the different runs of five successive words at that place. Fewer words are one run, none give [].
    """
    # The words are a column of their own, so that a text is split once and not again for every run.
    texts = texts.withColumn("words", F.filter(F.split(F.lower("description"), " "), lambda word: word != ""))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - RUN_WORDS + 1, F.lit(1)))
    runs = F.array_distinct(F.transform(starts, lambda start: F.xxhash64("place", F.slice("words", start, RUN_WORDS))))
    return texts.select("text", "place", F.when(F.size("words") > 0, runs).otherwise(F.array().cast("array<bigint>")).alias("runs"))


def _similar_texts(texts: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of ``texts`` (``text``, ``place``, ``description``) of one place that share at
    least 80 % of their runs.

    A text of n runs must share one of its n/5 + 1 rarest with any text so similar. Only texts that
    do are compared, so common phrases lead to no comparisons.
    """
    texts = with_runs(texts).checkpoint()
    listed = texts.select("text", F.explode("runs").alias("run"))
    shared = listed.groupBy("run").agg(F.count(F.lit(1)).alias("texts"))
    ordered = listed.join(shared, "run").groupBy("text")
    ordered = ordered.agg(F.array_sort(F.collect_list(F.struct("texts", "run"))).alias("runs"))
    rarest = F.slice("runs", 1, F.floor(F.size("runs") / 5).cast("int") + 1)
    rare = ordered.select("text", F.size("runs").alias("size"), F.explode(rarest).alias("run"))
    rare = rare.where("run.texts > 1").select("text", "size", "run.run").checkpoint()
    other = rare.select(F.col("text").alias("b"), "run", F.col("size").alias("size_b"))
    pairs = rare.join(other, "run").where("text < b and 5 * size >= 4 * size_b and 5 * size_b >= 4 * size")
    pairs = pairs.select(F.col("text").alias("a"), "b").distinct()
    pairs = pairs.join(texts.select(F.col("text").alias("a"), "place", F.col("runs").alias("runs_a")), "a")
    pairs = pairs.join(texts.select(F.col("text").alias("b"), "place", F.col("runs").alias("runs_b")), ["b", "place"])
    both = F.size(F.array_intersect("runs_a", "runs_b"))
    return pairs.where(5 * both >= 4 * (F.size("runs_a") + F.size("runs_b") - both)).select("a", "b")


def connected(links: DataFrame) -> DataFrame:
    """The smallest number reachable from each linked number: ``id`` and ``first``, without the
    smallest ones themselves.

    ``links`` has numbers ``a`` and ``b``. Every round hangs larger neighbours, then smaller ones,
    on the smallest, until nothing changes; that takes few rounds even for long chains.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("first"))
        before = state
        ways = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = ways.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = ways.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = smaller.unionByName(least.select("a", F.col("least").alias("b"))).distinct().checkpoint()


def distinct_vacancies(postings: DataFrame) -> DataFrame:
    """One row per vacancy: a whole posting of it, and how often, where and when it was advertised.

    ``postings`` are cleaned ones with whole descriptions and a number ``id`` of their own. Two
    belong together if they share a source URL, or title, company and place (ignoring case) and most
    of the description; a vacancy is all that such pairs connect. Its row is the posting scraped
    last, the smallest in column order where several are, with its description cut as in cleaned
    postings. Copies hang on the first one, so only different texts are ever compared.
    """
    checkpoint_root(postings.sparkSession)  # sets the folder in local sessions
    by_url = postings.where(has_url()).select("id", "source_url")
    first = by_url.groupBy("source_url").agg(F.min("id").alias("b"))
    links = by_url.join(first, "source_url").select(F.col("id").alias("a"), "b")

    place = F.sha2(F.to_json(F.struct(*[F.lower(name).alias(name) for name in SAME_PLACE])), 256).alias("place")
    described = postings.where(F.col("job_description").rlike(NOT_BLANK))
    described = described.select("id", place, F.sha2(F.lower("job_description"), 256).alias("digest")).checkpoint()
    texts = described.groupBy("place", "digest").agg(F.min("id").alias("text"))
    copies = described.join(texts, ["place", "digest"]).where("id != text")
    links = links.unionByName(copies.select(F.col("id").alias("a"), F.col("text").alias("b")))
    # Texts alone at their place have none to be compared with.
    crowded = texts.groupBy("place").count().where("count > 1").select("place")
    different = texts.select("text", "place").join(crowded, "place", "left_semi")
    different = different.join(postings.select(F.col("id").alias("text"), F.col("job_description").alias("description")), "text")
    groups = connected(links.unionByName(_similar_texts(different)))

    whole = [name for name in postings.columns if name != "id"]
    rows = postings.join(groups, "id", "left").withColumn("vacancy", F.coalesce("first", "id"))
    # Days first: a vacancy advertised very often is no large group.
    span = [F.min("scraped_date").alias("first_scraped"), F.max("scraped_date").alias("last_scraped")]
    days = rows.groupBy("vacancy", "scraped_date").agg(F.min(F.struct(*whole)).alias("row"), F.count(F.lit(1)).alias("postings"), F.collect_set("source_portal").alias("portals"))
    latest = F.max_by("row", F.struct("scraped_date")).alias("row")
    portals = F.array_sort(F.array_distinct(F.flatten(F.collect_set("portals")))).alias("portals")
    result = days.groupBy("vacancy").agg(latest, F.sum("postings").alias("postings"), portals, *span)
    result = result.select("row.*", "postings", "portals", "first_scraped", "last_scraped")
    return result.withColumn("job_description", F.substring("job_description", 1, DESCRIPTION_CHARS))
