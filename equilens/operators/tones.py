"""Tone scores of daily news texts.

Replies of a tone-scoring service are validated, parsed and pivoted to one
column per declared tone. Where no service is available, a lexicon job scores
texts from word matches instead; it returns the same shape with different
scores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from .news import TEXT_KEYS, normal_ticker

# Tones kept as features, in column order.
DEFAULT_TONES = ["joy", "analytical", "tentative", "anger", "sadness", "confident"]

TONE = StructType(
    [
        StructField("score", DoubleType()),
        StructField("tone_id", StringType()),
        StructField("tone_name", StringType()),
    ]
)
REPLY = StructType(
    [StructField("document_tone", StructType([StructField("tones", ArrayType(TONE))]))]
)
# Lexicon weights are summed at this precision.
WEIGHT_DECIMAL = "decimal(20,10)"
# Letters, digits and apostrophes make a word.
WORD = r"[\p{L}\p{N}']+"


def validated_replies(raw: DataFrame) -> DataFrame:
    """Every reply with its parsed tones and, when unusable, the reason."""
    parsed = raw.select(
        "request_id",
        normal_ticker().alias("ticker"),
        "text_date",
        "total_articles",
        "requested_at",
        "status",
        "body",
        F.from_json("body", REPLY).alias("_doc"),
    )
    tones = F.col("_doc.document_tone.tones")
    reason = F.when(F.col("status") != 200, "status").when(tones.isNull(), "bad_json")
    return parsed.select("*", tones.alias("tones"), reason.alias("reason")).drop("_doc")


def clean_replies(validated: DataFrame) -> DataFrame:
    """One valid reply per scored text: the latest request, then the greater id."""
    return (
        validated.filter(F.col("reason").isNull())
        .groupBy(*TEXT_KEYS)
        .agg(F.max(F.struct("requested_at", "request_id", "tones")).alias("_r"))
        .select(
            *TEXT_KEYS,
            F.col("_r.request_id").alias("request_id"),
            F.col("_r.requested_at").alias("requested_at"),
            F.col("_r.tones").alias("tones"),
        )
    )


def reply_counts(validated: DataFrame) -> DataFrame:
    """Replies kept, superseded and quarantined per reason, as one row."""
    per_key = validated.groupBy(*TEXT_KEYS).agg(
        F.count(F.lit(1)).alias("_all"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("_valid"),
        F.count(F.when(F.col("reason") == "status", 1)).alias("_status"),
        F.count(F.when(F.col("reason") == "bad_json", 1)).alias("_bad_json"),
    )
    return per_key.agg(
        F.sum("_all").alias("replies"),
        F.count(F.when(F.col("_valid") > 0, 1)).alias("kept"),
        (F.sum("_valid") - F.count(F.when(F.col("_valid") > 0, 1))).alias("superseded"),
        F.sum("_status").alias("quarantined_status"),
        F.sum("_bad_json").alias("quarantined_bad_json"),
    )


def parse_tones(clean: DataFrame) -> DataFrame:
    """One row per (tone, score) pair; a reply without tones keeps one row."""
    return clean.select(
        *TEXT_KEYS, "request_id", F.posexplode_outer("tones").alias("pos", "_t")
    ).select(
        *TEXT_KEYS,
        "request_id",
        F.col("pos").cast("int").alias("pos"),
        F.col("_t.tone_id").alias("tone_id"),
        F.col("_t.score").alias("score"),
    )


def pivot_tones(clean: DataFrame, tones: Sequence[str] = DEFAULT_TONES) -> DataFrame:
    """One column per declared tone: its score in the reply (the last one when
    repeated), 0 when absent. Works on each reply's array, so no shuffle."""

    def score(t: str):
        hits = F.filter("tones", lambda x: x["tone_id"] == F.lit(t))
        return F.coalesce(F.try_element_at(F.reverse(hits), F.lit(1))["score"], F.lit(0.0)).alias(t)

    return clean.select(*TEXT_KEYS, *[score(t) for t in tones])


def join_text_tones(texts: DataFrame, pivoted: DataFrame, tones: Sequence[str] = DEFAULT_TONES) -> DataFrame:
    """Tone scores attached to each daily text by key; unmatched texts get 0."""
    p = pivoted.withColumn("_scored", F.lit(True))
    return texts.join(p, TEXT_KEYS, "left").select(
        *TEXT_KEYS,
        "text",
        *[F.coalesce(F.col(t), F.lit(0.0)).alias(t) for t in tones],
        F.coalesce("_scored", F.lit(False)).alias("scored"),
    )


def daily_tone_features(table: DataFrame, tones: Sequence[str] = DEFAULT_TONES) -> DataFrame:
    """One row per ticker and day: texts, scored texts and each tone's maximum."""
    return table.groupBy("ticker", "text_date").agg(
        F.count(F.lit(1)).alias("n_texts"),
        F.count(F.when(F.col("scored"), 1)).alias("n_scored"),
        *[F.max(t).alias(t) for t in tones],
    )


def lexicon_scores(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Each tone's share of the lexicon weight matched by a text's words.

    A text may come in several rows, such as its articles: their words are
    counted together, so no long text has to be joined up first. The lexicon, a
    fixed dimension, is sent to the texts, and only weights leave them.
    """
    lex = lexicon.select(F.lower(F.trim("term")).alias("word"), "tone_id", "weight").distinct()
    words = texts.select(*TEXT_KEYS, F.explode(F.regexp_extract_all(F.lower("text"), F.lit(WORD), 0)).alias("word"))
    # Weights are summed as decimals, exact whatever the order of the terms,
    # so every run gives the same scores to the last bit.
    per_tone = (
        words.join(F.broadcast(lex), "word")
        .groupBy(*TEXT_KEYS, "tone_id")
        .agg(F.sum(F.col("weight").cast(WEIGHT_DECIMAL)).alias("_w"))
        .filter(F.col("_w") > 0)
    )
    per_text = per_tone.groupBy(*TEXT_KEYS).agg(F.sum("_w").alias("_total"), F.collect_list(F.struct("tone_id", "_w")).alias("_tones"))
    return per_text.select(*TEXT_KEYS, "_total", F.inline("_tones")).select(
        *TEXT_KEYS, "tone_id", (F.col("_w").cast("double") / F.col("_total").cast("double")).alias("score")
    )


def tone_coverage(panel: DataFrame, features: DataFrame) -> DataFrame:
    """Per panel ticker: trading days, days with news and days with scored news."""
    days = panel.select("ticker", "date", normal_ticker().alias("_t"))
    news = features.select(
        F.col("ticker").alias("_t"), F.col("text_date").alias("date"), F.col("n_scored")
    )
    joined = days.join(news, ["_t", "date"], "left")
    return joined.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.count("n_scored").alias("n_days_with_news"),
        F.count(F.when(F.col("n_scored") > 0, 1)).alias("n_days_scored"),
    ).withColumn("coverage", F.col("n_days_with_news") / F.col("n_days"))
