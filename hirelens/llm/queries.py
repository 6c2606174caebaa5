"""The operators applied to the stored tables of a data folder.

Each function takes a session and the folder and returns a digest of the
operator's result for every row of its table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.collocations import mine_phrases
from hirelens.llm.hilbert_shards import shard_documents
from hirelens.llm.language_id import identify_languages
from hirelens.llm.mixing import mix_sources
from hirelens.llm.ngram_join import join_similar_documents
from hirelens.llm.packing import pack_documents
from hirelens.llm.passage_dedup import find_repeated_passages
from hirelens.llm.quality_model import score_quality
from hirelens.llm.token_counts import count_tokens
from hirelens.llm.vector_dedup import link_near_vectors
from hirelens.llm.vector_search import search_vectors
from hirelens.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """A fixed quarter of the documents that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    return pack_documents(_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents that share four fifths of their five-word shingles."""
    return join_similar_documents(_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a weighted mix takes from each document, beside its source's size and target."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text", F.array("source").alias("sources"))
    mix = mix_sources(documents)
    mix = mix.select("doc_id", F.get("sources", F.lit(0)).alias("source"), "size", F.get("targets", F.lit(0)).alias("target"), (F.col("repeats") * F.col("size")).alias("taken"))
    sizes = mix.groupBy("source").agg(F.sum("size").alias("source_size"))
    sizes = sizes.withColumnRenamed("source", "name")
    return mix.join(sizes, F.col("source").eqNullSafe(F.col("name"))).select("doc_id", "size", "source_size", "target", "taken", "source")


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings of one label that nearly coincide, and the one kept of each class."""
    return link_near_vectors(_table(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    languages = identify_languages(_table(spark, data_dir, "documents"), learn_from=~held_out())
    return languages.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 4096 tokens."""
    return count_tokens(_table(spark, data_dir, "documents"), tokenizer_path("piece_bpe_32k.model"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of each document, in shards of equal row counts along a Hilbert curve."""
    shards = shard_documents(_table(spark, data_dir, "documents"))
    return shards.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "curve")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return search_vectors(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses when passages of twenty words or more are kept only once."""
    return find_repeated_passages(_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of each document, learned from labels of three quarters of them."""
    scores = score_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"), learn_from=~held_out())
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of two and three words in each language."""
    return mine_phrases(_table(spark, data_dir, "documents"))
