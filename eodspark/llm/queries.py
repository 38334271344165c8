"""Jobs over a folder of input tables, one per published result.

Each function takes a ``SparkSession`` and the folder that holds the tables
(``documents``, ``embeddings``, ``pages``, ``labels``, one Parquet table each)
and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eodspark.llm import (
    bpe, compression, licenses, mixing, quality, resampling, sharding, simhash, toxicity, urls,
)
from eodspark.llm.learning import id_remainder, labelled_sample


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def compression_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of every document and whether it is kept."""
    return compression.quality_rules(read(spark, folder, "documents"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def byte_bpe(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text
    that they decode to."""
    ranks = bpe.default_ranks()
    return (bpe.encode(read(spark, folder, "documents"), ranks)
            .select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                    F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
                    F.sha2(bpe.decode(F.col("ids"), ranks), 256).alias("decoded_sha256")))


def quality_model(spark: SparkSession, folder: str) -> quality.Discriminant:
    return quality.fit(labelled_sample(read(spark, folder, "documents"), read(spark, folder, "labels"),
                                       "quality", id_remainder(3) != 1))


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    return toxicity.fit(labelled_sample(read(spark, folder, "documents"), read(spark, folder, "labels"),
                                        "toxic", id_remainder(5) != 0))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document. A third of the ids is never learned from."""
    model = quality_model(spark, folder)
    return (read(spark, folder, "documents")
            .select("doc_id", (id_remainder(3) == 1).alias("held_out"), model.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document. A fifth of the ids is never learned from."""
    model = toxicity_model(spark, folder)
    return (read(spark, folder, "documents")
            .select("doc_id", (id_remainder(5) == 0).alias("held_out"), model.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What the training mix takes of every document, in training order."""
    rows = (read(spark, folder, "documents")
            .select("doc_id", "source", mixing.word_count(F.col("text")).alias("words")))
    return (mixing.mix(rows, F.col("words")).orderBy(F.get("mix.moments", F.lit(0)).asc_nulls_last(), "doc_id")
            .select("doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken", "source", "mix.moments"))


URL_RULES = {"net/": urls.BLOCK, "example.net/en/": urls.ALLOW, "example.com/de/": urls.BLOCK, "org/fr/": urls.ALLOW}


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the URL of every page is blocked or allowed."""
    return urls.judge(read(spark, folder, "pages"), URL_RULES, urls.fit(bpe.default_ranks()))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every paragraph of every document that holds a licence notice."""
    return licenses.scan(read(spark, folder, "documents"), licenses.fit(spark))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document among 24 equal ones, its slot there, and
    the shard that it would have among 25."""
    text = F.coalesce("text", F.lit(""))
    rows = read(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + F.lit(8)).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return (sharding.place(rows, "doc_id", [1] * 24)
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
                    sharding.shard(F.col("doc_id"), [1] * 25).alias("grown_shard")))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of all documents, drawn towards the words of the benchmark."""
    return resampling.resample(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
