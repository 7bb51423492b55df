"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and returns the next stage's documents;
the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inclusio.llm import decontamination, packing, personal_data, quality, simhash
from inclusio.session import run_dir
from inclusio.sources.tables import table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.good_documents(docs, table(spark, sf_dir, "labels"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Documents are told apart by id and text, so those that share an id, or have
    none, are judged one by one.  Of a row that is stored twice one stays.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    # Documents without an id come last in a group.
    key = F.struct(F.col("doc_id").isNull().cast("int"), "doc_id", F.xxhash64("text")).cast(f"struct<no_id:int,id:{id_type},text_hash:bigint>")
    groups = simhash.near_duplicates(docs.select(key.alias("doc_id"), "text"), shingle_words=3)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("key")).distinct()
    keyed = docs.select(key.alias("key"), F.struct("*").alias("doc"))
    return keyed.join(first, "key", "left_semi").dropDuplicates(["key"]).select("doc.*")


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.without_benchmark(docs, table(spark, sf_dir, "benchmark"))


def mask_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    masked = personal_data.masked(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the documents into sequences of 2,048 tokens."""
    return packing.pack(docs, length=2048)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_copy),
    ("benchmark", drop_benchmark),
    ("personal data", mask_private),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``.  Every stage is written to the shared
    folder and read again, so a lost executor never repeats an earlier one."""
    docs, folder = table(spark, sf_dir, "documents"), run_dir(spark, "corpus")
    for i, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{i}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
