"""Daily price cleaning, version merging and refresh rules.

Choosing one version per (ticker, date) is a ``max`` over a struct whose
leading fields are the tie-break order, so it is one hash-partitioned
aggregate with map-side combining, never a per-ticker sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from . import refresh

PRICE_KEYS = ["ticker", "date"]
CLEAN_PRICE_COLUMNS = [
    "ticker", "company_id", "date", "close", "adj_close", "dividend", "volume", "shares_outstanding",
]
REFRESH_COLUMNS = ["ticker", "date", "close", "adj_close", "dividend", "volume"]
UPSERT_COLUMNS = [
    "ticker", "date", "close", "adj_close", "dividend", "volume", "shares_outstanding", "batch_id",
]


def price_quarantine(raw: DataFrame) -> DataFrame:
    """Rows without a usable close, with the reason they were set aside."""
    return raw.filter(F.col("close").isNull()).withColumn("reason", F.lit("missing_close"))


def price_counts(raw: DataFrame) -> DataFrame:
    """Rows read, quarantined, repeated and kept, as one row."""
    per_day = raw.groupBy(*PRICE_KEYS).agg(F.count(F.lit(1)).alias("_all"), F.count("close").alias("_priced"))
    kept = F.count_if(F.col("_priced") > 0)
    return per_day.agg(
        F.coalesce(F.sum("_all"), F.lit(0)).alias("rows_read"),
        F.coalesce(F.sum(F.col("_all") - F.col("_priced")), F.lit(0)).alias("quarantined"),
        (F.coalesce(F.sum("_priced"), F.lit(0)) - kept).alias("repeated"),
        kept.alias("kept"),
    )


def clean_prices(raw: DataFrame) -> DataFrame:
    """One row per (ticker, date): the version with the greatest close, then
    volume, then adj_close (the remaining columns only make the pick
    deterministic). Rows without a close are left out; exact repeats collapse.
    """
    pick = F.max(
        F.struct("close", "volume", "adj_close", "company_id", "dividend", "shares_outstanding")
    ).alias("_k")
    return (
        raw.filter(F.col("close").isNotNull())
        .groupBy(*PRICE_KEYS)
        .agg(pick)
        .select(
            "ticker",
            F.col("_k.company_id").alias("company_id"),
            "date",
            *[F.col(f"_k.{c}").alias(c) for c in ["close", "adj_close", "dividend", "volume", "shares_outstanding"]],
        )
    )


def _history_versions(history: DataFrame) -> DataFrame:
    # Stored versions rank below every downloaded batch.
    return history.filter(F.col("close").isNotNull()).select(
        *PRICE_KEYS,
        F.struct(
            F.lit(0).alias("_src"),
            F.lit(None).cast("timestamp").alias("fetched_at"),
            F.lit(None).cast("bigint").alias("batch_id"),
            "close", "volume", "adj_close", "dividend", "shares_outstanding",
        ).alias("_v"),
    )


def _update_versions(updates: DataFrame) -> DataFrame:
    return updates.filter(F.col("close").isNotNull()).select(
        *PRICE_KEYS,
        F.struct(
            F.lit(1).alias("_src"),
            "fetched_at", "batch_id", "close", "volume", "adj_close", "dividend", "shares_outstanding",
        ).alias("_v"),
    )


def newest_versions(versions: DataFrame) -> DataFrame:
    """Reduce (ticker, date, _v) rows to the winning version per key.

    The winner is any downloaded version over a stored one; among downloads
    the latest fetched_at, then the greater batch_id, then the greater close;
    among stored versions the greater close, then volume. The rule is a
    maximum, so it can be applied to batches in any order and any number of
    times with the same result.
    """
    return (
        versions.groupBy(*PRICE_KEYS)
        .agg(F.max("_v").alias("_v"))
        .select(
            *PRICE_KEYS,
            *[F.col(f"_v.{c}").alias(c) for c in ["close", "adj_close", "dividend", "volume", "shares_outstanding", "batch_id"]],
        )
    )


def upsert_prices(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge downloaded batches into the price history, newest version winning."""
    return newest_versions(_history_versions(history).unionByName(_update_versions(updates)))


def price_versions(history: DataFrame, updates: DataFrame) -> DataFrame:
    """All versions of both sources in the merge representation."""
    return _history_versions(history).unionByName(_update_versions(updates))


def union_refresh(history: DataFrame | None, new: DataFrame, columns=REFRESH_COLUMNS) -> DataFrame:
    """History plus new rows with whole-row duplicates removed (NULLs equal).

    A revised row stays beside its older version. A missing history is empty.
    """
    n = new.select(*columns)
    if history is None:
        return n.distinct()
    return history.select(*columns).unionByName(n).distinct()


def unseen_rows(history: DataFrame, new: DataFrame, columns=REFRESH_COLUMNS) -> DataFrame:
    """Distinct rows of ``new`` that ``history`` lacks, comparing whole rows
    with NULLs equal: what a refresh must append to an already distinct table."""
    return refresh.unseen_rows(history.select(*columns), new.select(*columns))


def missing_days(history: DataFrame, updates: DataFrame) -> DataFrame:
    """The newest downloaded version of each (ticker, date) the history lacks."""
    newest = (
        updates.filter(F.col("close").isNotNull())
        .groupBy(*PRICE_KEYS)
        .agg(F.max(F.struct("fetched_at", "batch_id", "close", "adj_close", "dividend", "volume")).alias("_v"))
        .select(*PRICE_KEYS, *[F.col(f"_v.{c}").alias(c) for c in ["close", "adj_close", "dividend", "volume"]])
    )
    return newest.join(history.select(*PRICE_KEYS).distinct(), PRICE_KEYS, "left_anti").select(*REFRESH_COLUMNS)


def append_missing(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Every stored row as is, plus the newest downloaded version of each
    (ticker, date) the history lacks."""
    return history.select(*REFRESH_COLUMNS).unionByName(missing_days(history, updates))


def price_revision_audit(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Trading days with more than one distinct (close, adj_close, volume)
    version across the history and the batches, with the first and final close."""
    h = history.filter(F.col("close").isNotNull())
    u = updates.filter(F.col("close").isNotNull())
    triples = (
        h.select(*PRICE_KEYS, "close", "adj_close", "volume", F.lit(True).alias("_h"))
        .unionByName(u.select(*PRICE_KEYS, "close", "adj_close", "volume", F.lit(False).alias("_h")))
    )
    stats = triples.groupBy(*PRICE_KEYS).agg(
        F.count_distinct(F.struct("close", "adj_close", "volume")).alias("n_versions"),
        F.max(F.when(F.col("_h"), F.col("close"))).alias("first_close"),
    )
    # count_distinct skips a struct only when the struct itself is NULL, so
    # NULL fields inside still count as values.
    final = upsert_prices(history, updates).select(
        *PRICE_KEYS, F.col("close").alias("final_close"), F.col("volume").alias("final_volume")
    )
    return (
        stats.filter(F.col("n_versions") > 1)
        .join(final, PRICE_KEYS, "left")
        .select(
            *PRICE_KEYS,
            "n_versions",
            "first_close",
            "final_close",
            "final_volume",
            (F.try_divide(F.col("final_close"), F.col("first_close")) - F.lit(1.0)).alias("close_change"),
        )
    )


def missing_price_days(clean: DataFrame, updates: DataFrame) -> DataFrame:
    """Every longest run of trading days on which a stock has no clean price.

    A day on which any stock has one is a trading day. ``place`` tells whether
    the run lies before the stock's first price, after its last, or inside;
    ``n_in_updates`` how many of its days the downloaded batches have a close for.
    """
    # The calendar: one row per trading day.
    days = clean.select("date").distinct().select("date", (F.row_number().over(Window.orderBy("date")) - 1).alias("_day")).checkpoint()
    n_days = days.count()
    priced = clean.select("ticker", "date").join(F.broadcast(days), "date")
    series = Window.partitionBy("ticker").orderBy("_day")
    before, after = F.lag("_day").over(series), F.lead("_day").over(series)
    run = lambda first, last, place: F.struct(first.cast("int").alias("_from"), last.cast("int").alias("_to"), F.lit(place).alias("place"))
    gaps = F.array(
        run(F.coalesce(F.col("_before") + 1, F.lit(0)), F.col("_day") - 1, "inside"),
        # After the last price, up to the end of the calendar.
        run(F.when(F.col("_after").isNull(), F.col("_day") + 1), F.lit(n_days - 1), "after"),
    )
    found = priced.select("ticker", "_day", before.alias("_before"), after.alias("_after")).select("ticker", "_before", F.inline(gaps)).where("_from <= _to")
    place = F.when((F.col("place") == "inside") & F.col("_before").isNull(), "before").otherwise(F.col("place"))
    # A stock's days in the batches, no more than the calendar has.
    sent = updates.where("close is not null").select("ticker", "date").distinct().join(F.broadcast(days), "date").groupBy("ticker").agg(F.collect_list("_day").alias("_sent"))
    inside = F.filter("_sent", lambda d: d.between(F.col("_from"), F.col("_to")))
    named = lambda at, name: F.broadcast(days.select(F.col("_day").alias(at), F.col("date").alias(name)))
    return (
        found.withColumn("place", place).join(sent, "ticker", "left").join(named("_from", "first_day"), "_from").join(named("_to", "last_day"), "_to")
        .select(
            "ticker", "first_day", "last_day", (F.col("_to") - F.col("_from") + 1).cast("long").alias("n_days"), "place",
            F.when(F.col("_sent").isNull(), 0).otherwise(F.size(inside)).cast("long").alias("n_in_updates"),
        )
    )
