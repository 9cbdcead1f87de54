"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept, stored as Parquet, so a lost
executor costs no more than its share of the running stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equilens.llm import decontamination, packing, repeats, similar_sets, toxicity
from equilens.llm.queries import labelled_for_toxicity
from equilens.session import shared_dir, work_dir

TOXIC = 0.5


def _set_aside(docs: DataFrame) -> DataFrame:
    """doc_id and text, with all other columns in one, so that none clashes with what a stage adds."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("doc_id"), *others).alias("_others"))


def _put_back(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """``rows`` with the columns of ``docs`` as they were."""
    return rows.select(*(c if c in ("doc_id", "text") else F.col("_others").getField(c).alias(c) for c in docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the lexicon learnt from ``labels`` does not find toxic."""
    shared_dir(spark)
    model = toxicity.train(labelled_for_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return _put_back(toxicity.score(_set_aside(docs), model).where(F.col("score") < TOXIC), docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares most shingles; a repeated row, with the same id and text, stays once.

    It is the one with the smallest id. Rows without an id come last, and rows
    that share an id but not the text are documents of their own.
    """
    own = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    groups = similar_sets.similar_groups(own.select(F.col("_key").alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias("_key"), "component_id").distinct()
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_key")
    kept = own.select("_key", "doc_id").join(groups, "_key").groupBy("component_id").agg(F.min_by("_key", order).alias("_key"))
    return own.join(kept, "_key", "left_semi").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of twenty words or more that an earlier one has; ``n_chars`` follows the text.

    Those without an id come last, in an order that their texts give.
    """
    last = F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1)) + F.lit(1 << 62)
    left = repeats.remove_repeats(_set_aside(docs).withColumn("_id", F.col("doc_id")).withColumn("doc_id", F.coalesce("doc_id", last)))
    left = _put_back(left.withColumn("doc_id", F.col("_id")), docs)
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no ten words of a ``benchmark`` item, nor a shorter item whole."""
    found = decontamination.benchmark_hits(_set_aside(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _put_back(found.where("n_hit = 0"), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens."""
    return packing.pack(packing.token_pieces(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_similar),
    ("repeated_passages", cut_repeats),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored in a new folder and read back."""
    folder = f"{work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
