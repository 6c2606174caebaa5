"""Role buckets of job titles, learned from postings that have both."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions.text import collapse_whitespace

MAX_WORDS = 1 << 14
"""Most words and pairs that get a weight, the ones in most titles first."""
HELD_OUT = 5
"""One in so many titles is left out when the model is tested."""


def title_key(title: Column) -> Column:
    """The form in which titles are compared: lower case, single spaces."""
    return F.lower(collapse_whitespace(title))


def _with_words(titles: DataFrame) -> DataFrame:
    """Adds ``_words``: the words of ``_key`` and its pairs of neighbouring words."""
    words = F.filter(F.split("_key", r"[^\p{L}\p{N}+#]+"), lambda word: word != "")
    pairs = F.zip_with("_words", F.slice("_words", 2, 1 << 30), lambda a, b: F.concat_ws(" ", a, b))
    pairs = F.slice(pairs, 1, F.greatest(F.size("_words") - 1, F.lit(0)))
    return titles.withColumn("_words", words).withColumn("_words", F.concat("_words", pairs))


@dataclass
class RoleModel:
    """``titles`` has the usual role of each known title (``_key``, ``_known``); ``words`` judges
    all others, and is None if nothing was learned."""

    titles: DataFrame
    words: PipelineModel | None

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "RoleModel":
        """What :func:`learn_roles` stored under ``folder``."""
        titles = spark.read.parquet(f"{folder}/titles")
        return cls(titles, None if titles.isEmpty() else PipelineModel.load(f"{folder}/words"))


def _learn_words(counts: DataFrame) -> PipelineModel:
    labels = StringIndexer(inputCol="role", outputCol="_label", stringOrderType="alphabetAsc").fit(counts)
    known = _with_words(labels.transform(counts))
    encoder = CountVectorizer(inputCol="_words", outputCol="_features", vocabSize=MAX_WORDS, binary=True).fit(known)
    regression = LogisticRegression(featuresCol="_features", labelCol="_label", weightCol="n", regParam=1e-3, maxIter=50)
    regression.setParams(predictionCol="_class", probabilityCol="", rawPredictionCol="")
    model = regression.fit(encoder.transform(known))
    return PipelineModel([encoder, model, IndexToString(inputCol="_class", outputCol="_judged", labels=labels.labels)])


def learn_roles(postings: DataFrame, folder: str) -> float | None:
    """Learn which role (``job_title_short``) each ``job_title`` belongs to and store it under ``folder``.

    A known title takes the role it has most often. Others are judged by their words and pairs of
    words. Returns the share of postings whose role the words alone tell, measured on a fifth of the
    different titles that the tested model has not seen; None where there are too few titles.
    """
    spark = postings.sparkSession
    titled = postings.select(title_key(F.col("job_title")).alias("_key"), F.col("job_title_short").alias("role"))
    titled.where("_key != '' and role is not null").groupBy("_key", "role").agg(F.count(F.lit(1)).alias("n")).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    counts.groupBy("_key").agg(F.min(F.struct(-F.col("n"), "role")).alias("best")).select("_key", F.col("best.role").alias("_known")).write.parquet(f"{folder}/titles")
    if counts.isEmpty():
        return None
    _learn_words(counts).save(f"{folder}/words")
    unseen = F.pmod(F.xxhash64("_key"), F.lit(HELD_OUT)) == 0
    if counts.where(unseen).isEmpty() or counts.where(~unseen).isEmpty():
        return None
    judged = _learn_words(counts.where(~unseen)).transform(_with_words(counts.where(unseen)))
    right = F.sum(F.when(F.col("_judged") == F.col("role"), F.col("n")).otherwise(0))
    return judged.agg(right / F.sum("n")).first()[0]


def assign_roles(titles: DataFrame, model: RoleModel) -> DataFrame:
    """``titles``, best one row per ``job_title``, with their ``role``: null only if nothing was learned."""
    if model.words is None:
        return titles.withColumn("role", F.lit(None).cast("string"))
    keyed = titles.withColumn("_key", title_key(F.col("job_title"))).join(model.titles, "_key", "left")
    judged = model.words.transform(_with_words(keyed))
    return judged.select(*titles.columns, F.coalesce("_known", "_judged").alias("role"))
