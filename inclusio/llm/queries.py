"""Named queries over stored corpora: each runs one operator over a whole
table and reduces its output to what can be compared between runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inclusio.llm import bpe, collocations, decontamination, language_model, packing, personal_data, quality, repeats, simhash, toxicity, whitening
from inclusio.llm.texts import crc_remainder
from inclusio.sources.tables import table


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Where each document's tokens lie in sequences of 2,048, with a checksum
    of each piece."""
    pieces = packing.pack(table(spark, base, "documents"), length=2048)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def private_spans(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in each document: counts by rule, and all spans."""
    found = personal_data.find(table(spark, base, "documents"))
    kinds = F.transform("base", lambda s: s.kind)
    counts = [F.size(F.filter(kinds, lambda k: k == F.lit(kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.BASE_KINDS]
    listed = personal_data.listed
    return found.select("doc_id", *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Each document's chance of good quality, and whether it is kept."""
    docs = table(spark, base, "documents")
    model = quality.learn(docs, table(spark, base, "labels"))
    return docs.select("doc_id", quality.score(docs, model).alias("score")).withColumn("keep", F.col("score") >= quality.THRESHOLD)


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Each document's chance of being toxic.  A quarter of the documents is
    held out: their labels are never read for learning."""
    docs, held_out = table(spark, base, "documents"), crc_remainder("doc_id", 4) == 2
    weights = toxicity.learn(docs.where(~held_out), table(spark, base, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.score(F.col("text"), weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What is left of each document without repeated passages of 200 bytes."""
    found = repeats.without_repeats(table(spark, base, "documents"), length=200)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r.end - r.start)
    return found.select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Each document's SimHash over three-word shingles and its group."""
    found = simhash.near_duplicates(table(spark, base, "documents"), shingle_words=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return decontamination.contaminated(table(spark, base, "documents"), table(spark, base, "benchmark"))


def text_likelihood(spark: SparkSession, base: str) -> DataFrame:
    """Log probability of each document under the word suffix tree, which does
    not learn from every tenth document."""
    return language_model.score(table(spark, base, "documents"), crc_remainder("doc_id", 10) == 0)


def frequent_phrases(spark: SparkSession, base: str) -> DataFrame:
    """The 2,000 phrases of each language whose words most belong together."""
    return collocations.collocations(table(spark, base, "documents"))


def encoded_texts(spark: SparkSession, base: str) -> DataFrame:
    """Number and digest of each text's token ids, and the digest of the text
    that is decoded from them."""
    decoded = bpe.decode(bpe.encode(table(spark, base, "documents")))
    ids = F.col("ids")
    return decoded.select(
        "doc_id", (F.octet_length(ids) / 4).cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256")
    )


def whitened_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Each embedding's position along the first 16 principal components."""
    found = whitening.whiten(table(spark, base, "embeddings"), components=16)
    parts = found.select("*", F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "part"))
    return parts.select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", F.expr("try_cast(deviation AS BIGINT)").alias("deviation"), "part.whitened", "part.explained", "identity_error"
    )
