"""One job per operation over the landed tables, each a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import shared_dir, work_dir
from . import decontamination, language, main_text, neighbours, packing, repeats, sharding, similar_sets, token_files, toxicity
from .batches import bounded_sample


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place, length and checksum in the compressed token table written from it."""
    return token_files.stored_token_table(_table(spark, data_dir, "documents"), work_dir(spark))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces of at most 4096 tokens, packed into sequences of that length."""
    return packing.pack(packing.token_pieces(_table(spark, data_dir, "documents")))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt at random to 16 shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return sharding.shuffle_into_shards(rows, 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats ten words or more of a benchmark item."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.benchmark_hits(documents, _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def _fold(folds: int) -> Column:
    """A fixed fold of each document, by its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def labelled_for_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts with their toxic label, one fifth of the documents held out; a document labelled twice counts as toxic if either says so."""
    known = labels.where(_fold(5) != 0).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = bounded_sample(known, "doc_id", toxicity.TRAINING_ROWS)
    # No more labels than the training bound.
    return documents.select("doc_id", "text").join(F.broadcast(known), "doc_id")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score and verdict, learnt from four fifths of the labels."""
    shared_dir(spark)
    documents = _table(spark, data_dir, "documents")
    model = toxicity.train(labelled_for_toxicity(documents, _table(spark, data_dir, "labels")))
    scored = toxicity.score(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learnt from three quarters of the documents with a known one."""
    documents = _table(spark, data_dir, "documents")
    model = language.train(documents.where(_fold(4) != 2))
    found = language.predict(documents.select("doc_id", "text"), model)
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text.main_text(_table(spark, data_dir, "pages")).select("page_id", "url", "text", "n_chars")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors to every hundredth one."""
    vectors = _table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of documents that share three quarters of its five-word shingles."""
    return similar_sets.similar_groups(_table(spark, data_dir, "documents"))


def without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages that occur earlier are cut."""
    left = repeats.remove_repeats(_table(spark, data_dir, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
