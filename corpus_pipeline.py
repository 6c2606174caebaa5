"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns documents
with the same columns; the last returns where their tokens lie in sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.language_id import keep_identified
from hirelens.llm.mixing import mix_sources
from hirelens.llm.ngram_join import join_similar_documents
from hirelens.llm.packing import pack_documents
from hirelens.llm.passage_dedup import cut_repeated_passages
from hirelens.llm.queries import tokenizer_path
from hirelens.llm.staging import stored
from hirelens.sources.tables import table_path


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in no language: null texts and those without a letter."""
    return keep_identified(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of similar ones."""
    classes = join_similar_documents(docs)
    return docs.join(classes.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")


def cut_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds, and drop documents of which nothing is left."""
    cut = cut_repeated_passages(docs).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source comes near its share of the words."""
    chosen = mix_sources(docs.select("doc_id", "text", F.array("source").alias("sources"))).where("repeats > 0")
    copies = chosen.select("doc_id", F.sequence(F.lit(1), F.col("repeats")).alias("copies"))
    used = docs.select("doc_id", F.struct(*docs.columns).alias("row")).join(copies, "doc_id")
    return used.select("row", F.explode("copies")).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokens of all documents in sequences of 1024."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("language identification", identify_language),
    ("n-gram similarity join", drop_near_copies),
    ("repeated passages", cut_passages),
    ("source mix", mix),
    ("sequence packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder, each stored before the next reads it."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), "documents")
    return STAGES[-1][1](spark, docs, sf_dir)
