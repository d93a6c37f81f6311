"""From raw documents to packed training sequences, stage by stage.

Each stage reads all that the one before kept and returns documents again, the last
one packed sequences.  :func:`run` writes every stage's result to the shared folder,
so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.llm import lines, packing, quality, queries, simhash
from riskbook.llm.queries import BOILERPLATE_DOCS, END_ID, GOOD_SCORE, SEQUENCE_TOKENS, word_tokenizer
from riskbook.llm.storage import SharedTables


def reject_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    score = quality.fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.score_documents(docs, score).where(F.col("score") >= GOOD_SCORE).select(docs.columns)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines whose template recurs in three or more unlike texts."""
    return lines.drop_boilerplate(docs, BOILERPLATE_DOCS).withColumn("n_chars", F.length("text").cast("long"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_one_per_group(docs, shingle_words=3, max_bits=2)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents sampled to the target share of each domain."""
    return queries.mix_domains(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids laid out in training sequences."""
    return packing.pack_sequences(docs, word_tokenizer(), SEQUENCE_TOKENS, END_ID)


STAGES = [
    ("quality classifier", reject_poor),
    ("line dedup", drop_boilerplate_lines),
    ("near dedup", drop_near_copies),
    ("mixing", mix_domains),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    tables = SharedTables(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = tables.write(stage(spark, docs, sf_dir))
    return docs
