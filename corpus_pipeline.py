"""From raw documents to token ids: the stages that prepare a training corpus.

Every stage takes what the stage before it kept, writes it as Parquet and
passes it on, so a lost executor or a stopped job costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eodspark.llm import bpe, mixing, queries, simhash
from eodspark.session import fresh_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    return docs.filter(queries.toxicity_model(spark, sf_dir).score(F.col("text")) < 0.5)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    return docs.filter(queries.quality_model(spark, sf_dir).score(F.col("text")) >= 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest
    id, null ids last. Ids tell no texts apart here: different texts stay even
    if they share an id or have none, and rows that repeat both are copies."""
    copy = F.xxhash64("text")
    groups = simhash.grouped(docs.select("doc_id", "text", copy.alias("copy")))
    first = (groups.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "copy")).alias("kept"))
             .select(F.col("kept.doc_id").alias("first"), F.col("kept.copy").alias("first_copy")))
    # Of equal rows, any one stays.
    return (docs.withColumn("_copy", copy)
            .join(first, F.col("doc_id").eqNullSafe(F.col("first")) & (F.col("_copy") == F.col("first_copy")), "left_semi")
            .dropDuplicates(["doc_id", "_copy"]).drop("_copy"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, as often as their source's target asks."""
    return mixing.training_order(mixing.mix(docs, mixing.word_count(F.col("text"))))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the place in the text of each.

    ``docs`` is read from the files that the source mix wrote in training
    order. Sorting by ``part``, the file's name, and ``position``, the row in
    it, restores that order, whichever way Spark deals out and rereads files.
    """
    placed = docs.select("*", F.col("_metadata.file_name").alias("part"), F.col("_metadata.row_index").alias("position"))
    return (bpe.encode(placed, bpe.default_ranks(), ("part", "position", "doc_id", "source"))
            .select("part", "position", "doc_id", "source", F.size("ids").alias("n_tokens"), "ids", "ends"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality classifier", drop_poor),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return what the last one made."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        written = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
