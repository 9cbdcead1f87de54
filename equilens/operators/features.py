"""Model samples from the comparables and tone tables.

The feature table carries its features as one MAP<STRING, DOUBLE> column, so
the feature list is a parameter rather than a schema. The steps after it work
on an array of the features, by position.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import INF
from ..functions.valuation import RATIO_NAMES
from .peers import PEER_KEYS
from .ridge import covariances, cross_products
from .series import with_history, with_positions
from .tones import DEFAULT_TONES

TARGET = "market_cap"
# Feature names in feature-table order.
FEATURE_NAMES = ["volume", "f_score", "enterprise_value", *RATIO_NAMES, *PEER_KEYS, *DEFAULT_TONES]
WINDOW = 4


def feature_value(name: str) -> Column:
    if name in ("volume", "f_score", "enterprise_value"):
        return F.col(name).cast("double")
    if name in RATIO_NAMES:
        return F.col("ratios")[name]
    if name in DEFAULT_TONES:
        return F.coalesce(F.col(name), F.lit(0.0))
    return F.col("peers")[name]


def _map_of(names: Sequence[str], value) -> Column:
    return F.create_map(*[x for n in names for x in (F.lit(n), value(n))])


def with_tones(days: DataFrame, tone_features: DataFrame) -> DataFrame:
    """Stock-days with the tones of their news, NULL on days without news."""
    tones = tone_features.select("ticker", F.col("text_date").alias("date"), *DEFAULT_TONES)
    return days.join(tones, ["ticker", "date"], "left")


def feature_table(
    comparables: DataFrame,
    tone_features: DataFrame | None,
    start_date: str,
    end_date: str,
    features: Sequence[str] = FEATURE_NAMES,
) -> DataFrame:
    """Target market cap with the chosen features for each stock-day in the
    range; days without news get zero tones; incomplete rows are dropped.

    Without ``tone_features`` the comparables have their tones already, joined
    while their rows were narrow.
    """
    comp = comparables.filter(
        F.col("date").between(F.to_date(F.lit(start_date)), F.to_date(F.lit(end_date)))
    )
    joined = comp if tone_features is None else with_tones(comp, tone_features)
    values = {n: feature_value(n) for n in features}
    complete = F.col(TARGET).isNotNull()
    for v in values.values():
        complete = complete & v.isNotNull()
    return joined.filter(complete).select(
        "ticker", "date", TARGET, _map_of(features, lambda n: values[n]).alias("features")
    )


def lag_features(table: DataFrame, features: Sequence[str] = FEATURE_NAMES) -> DataFrame:
    """Every feature from the stock's previous row; the first row gets NULLs.

    Only the values are moved and sorted by stock: their names, the same in
    every row, take up most of a map.
    """
    hist = with_history(values_only(table, features), ["ticker"], "date", ["_values"], 1)
    names = F.array(*[F.lit(n) for n in features])
    unknown = F.array(*[F.lit(None).cast("double")] * len(features))
    return hist.select(
        "ticker", "date", TARGET, F.map_from_arrays(names, F.coalesce("_values__prev1", unknown)).alias("features")
    )


def finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(INF))


def drop_nonfinite(lagged: DataFrame) -> DataFrame:
    """Rows whose target and every feature are finite numbers."""
    ok = finite(F.col(TARGET)) & F.col("features").isNotNull() & F.forall(F.map_values("features"), finite)
    return lagged.filter(ok)


def _values(features: Sequence[str]) -> Column:
    """The features as an array in the order of ``features``.

    Maps made by ``feature_table`` have that order already; only others are
    searched for each name.
    """
    names = F.array(*[F.lit(n) for n in features])
    searched = F.transform(names, lambda n: F.col("features")[n])
    return F.when(F.map_keys("features") == names, F.map_values("features")).otherwise(searched)


def values_only(rows: DataFrame, features: Sequence[str] = FEATURE_NAMES) -> DataFrame:
    """The rows with ``_values`` in place of ``features``, to be moved, sorted or kept: the names take up most of a map."""
    return rows.select("ticker", "date", TARGET, _values(features).alias("_values"))


def with_names(rows: DataFrame, features: Sequence[str] = FEATURE_NAMES) -> DataFrame:
    """What ``values_only`` was made from."""
    names = F.array(*[F.lit(n) for n in features])
    return rows.select("ticker", "date", TARGET, F.map_from_arrays(names, "_values").alias("features"))


def _per_column(rows: DataFrame, features: Sequence[str], measures: dict[str, Callable[[Column], Column]]) -> DataFrame:
    """``measures`` of the target and each feature per stock, one row per column.

    Rows are aggregated as they are; only a stock's results are spread out.
    """
    names = [TARGET, *features]
    values = F.col("_values")
    results = [F.struct(F.lit(n).alias("column_name"), *[m(values[i]).alias(k) for k, m in measures.items()]) for i, n in enumerate(names)]
    table = rows.select("ticker", F.concat(F.array(TARGET), _values(features)).alias("_values"))
    return table.groupBy("ticker").agg(F.array(*results).alias("_r")).select("ticker", F.inline("_r"))


def training_rows(model_rows: DataFrame) -> DataFrame:
    """Model rows that feed training samples: position below floor(0.7 m) + 4,
    m being the stock's sample count."""
    pos = with_positions(model_rows, ["ticker"], "date")
    m = F.greatest(F.col("_count") - (WINDOW + 1), F.lit(0))
    return pos.filter(F.col("_pos") < F.floor(F.lit(0.7) * m) + WINDOW).drop("_pos", "_count")


def minmax_fit(model_rows: DataFrame, fit_on: str = "all", features: Sequence[str] = FEATURE_NAMES) -> DataFrame:
    """Per stock and column, the minimum and maximum over the chosen rows."""
    rows = model_rows if fit_on == "all" else training_rows(model_rows)
    return _per_column(rows, features, {"min_value": F.min, "max_value": F.max})


def _scaled(x: Column, lo: Column, hi: Column) -> Column:
    return F.when(hi == lo, F.lit(0.0)).otherwise((x - lo) / (hi - lo))


def minmax_scale(model_rows: DataFrame, fit: DataFrame, features: Sequence[str] = FEATURE_NAMES) -> DataFrame:
    """Scale the target and each feature with the stock's fitted range.

    The fit becomes one small array per stock, in feature order, joined on
    ticker, so the rows are transformed in place, never exploded.
    """
    names = F.array(*[F.lit(n) for n in features])
    ranges = fit.withColumn("_at", F.array_position(names, F.col("column_name"))).filter((F.col("_at") > 0) | (F.col("column_name") == TARGET))
    # The target is at place 0, before the features.
    per_stock = ranges.groupBy("ticker").agg(F.sort_array(F.collect_list(F.struct("_at", "min_value", "max_value"))).alias("_fit"))
    fitted = F.col("_fit")
    values = F.transform("_values", lambda v, i: _scaled(v, fitted[i + 1]["min_value"], fitted[i + 1]["max_value"]))
    return values_only(model_rows, features).join(per_stock, "ticker", "inner").select(
        "ticker",
        "date",
        _scaled(F.col(TARGET), fitted[0]["min_value"], fitted[0]["max_value"]).alias(TARGET),
        F.map_from_arrays(names, values).alias("features"),
    )


def sliding_sequences(scaled: DataFrame, features: Sequence[str] = FEATURE_NAMES) -> DataFrame:
    """Windows of four days of features labelled with the next day's target.

    The sample labelled by row j holds the features of rows j-4..j-1; labels
    run from the fifth row to the second-to-last (the last window is skipped).
    """
    vec = scaled.select("ticker", "date", TARGET, _values(features).alias("_vec"))
    hist = with_history(vec, ["ticker"], "date", ["_vec"], WINDOW, positions=True)
    labelled = (F.col("_pos") >= WINDOW) & (F.col("_pos") <= F.col("_count") - 2)
    return hist.filter(labelled).select(
        "ticker",
        F.col("date").alias("label_date"),
        F.array(*[F.col(f"_vec__prev{j}") for j in range(WINDOW, 0, -1)]).alias("x"),
        F.col(TARGET).alias("y"),
    )


def chronological_split(samples: DataFrame) -> DataFrame:
    """'train', 'validation' or 'test' by time order within each stock."""
    ranked = with_positions(samples, ["ticker"], "label_date")
    rank = F.col("_pos") + 1
    n_train = F.floor(F.lit(0.7) * F.col("_count"))
    split = (
        F.when(rank > n_train, "test")
        .when(rank > F.floor(F.lit(0.9) * n_train), "validation")
        .otherwise("train")
    )
    return ranked.select(*samples.columns, split.alias("split"))


def rows_lost(comparables_in_range: DataFrame, table: DataFrame, model_rows: DataFrame) -> DataFrame:
    """Per stock: rows surviving each preparation step and samples left."""
    def counts(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("ticker").agg(F.count(F.lit(1)).alias(name))

    out = (
        counts(comparables_in_range, "n_comparables")
        .join(counts(table, "n_features"), "ticker", "left")
        .join(counts(model_rows, "n_model_rows"), "ticker", "left")
        .fillna(0, ["n_features", "n_model_rows"])
    )
    return out.select(
        "ticker",
        "n_comparables",
        "n_features",
        "n_model_rows",
        (F.col("n_comparables") - F.col("n_model_rows")).alias("n_lost"),
        F.greatest(F.col("n_model_rows") - (WINDOW + 1), F.lit(0)).alias("n_samples"),
    )


DESCRIPTION = "ticker string, column_name string, count long, mean double, std double, min double, q25 double, q50 double, q75 double, max double"


def describe(table: DataFrame, features: Sequence[str] = FEATURE_NAMES) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max per stock and column.

    Exact quartiles need all of a stock's values at once. These are bounded by
    its trading days, so each stock's rows are described together as they are,
    and no table of counted values is kept for each column.
    """
    names = [TARGET, *features]
    columns_out = [c.split()[0] for c in DESCRIPTION.split(", ")]

    def summary(values: np.ndarray) -> tuple:
        """Count, mean, sample deviation, min, quartiles between neighbours in order, and max."""
        n = len(values)
        if not n:
            return (0, *[None] * 7)
        ordered = np.sort(values)
        place = np.array([0.25, 0.5, 0.75]) * (n - 1)
        low, high = np.floor(place).astype(int), np.ceil(place).astype(int)
        below, above = ordered[low], ordered[high]
        with np.errstate(invalid="ignore"):
            quartiles = np.where(below == above, below, np.where(low == high, below, (high - place) * below + (place - low) * above))
            # Taken from the first value, so that equal values deviate by exactly 0.
            std = float((values - values[0]).std(ddof=1)) if n > 1 else None
            return (n, math.fsum(values) / n, std, float(ordered[0]), *quartiles.tolist(), float(ordered[-1]))

    def per_stock(rows: pa.Table) -> pa.Table:
        flat = pa.concat_arrays([c.flatten() for c in rows.column("values").chunks])
        values = flat.to_numpy(zero_copy_only=False).reshape(-1, len(names))
        known = flat.is_valid().to_numpy(zero_copy_only=False).reshape(values.shape)
        found = [summary(values[known[:, i], i]) for i in range(len(names))]
        columns = [[rows.column("ticker")[0].as_py()] * len(names), names, *map(list, zip(*found, strict=True))]
        kinds = [pa.string(), pa.string(), pa.int64(), *[pa.float64()] * 7]
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=columns_out)

    rows = table.select("ticker", F.concat(F.array(TARGET), _values(features)).alias("values"))
    return rows.groupBy("ticker").applyInArrow(per_stock, DESCRIPTION)


def correlations(scaled: DataFrame, features: Sequence[str] = FEATURE_NAMES) -> DataFrame:
    """Pearson's correlation of each two columns, the earlier one first; NULL if either has one value throughout.

    One pass adds up the products of all columns; the pairs come from these sums.
    """
    names = [TARGET, *features]
    products = cross_products(scaled.select(F.lit("all").alias("part"), F.concat(F.array(TARGET), _values(features)).alias("values")))
    found = []
    if products:
        _, covariance = covariances(products["all"])
        spread = np.sqrt(np.diag(covariance))
        for i, j in itertools.combinations(range(len(names)), 2):
            both = spread[i] * spread[j]
            found.append((names[i], names[j], int(products["all"][0, 0]), min(1.0, max(-1.0, float(covariance[i, j] / both))) if both else None))
    return scaled.sparkSession.createDataFrame(found, "column_a string, column_b string, n_rows long, correlation double")


def quartiles_approx(table: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles of every column over all stocks and days from mergeable
    quantile sketches (rank error about n / accuracy)."""
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    entries = F.concat(F.array(F.struct(F.lit(TARGET).alias("key"), F.col(TARGET).alias("value"))), F.map_entries("features"))
    return (
        table.select(F.inline(entries).alias("column_name", "value"))
        .groupBy("column_name")
        .agg(F.count("value").alias("n"), q.alias("_q"))
        .select("column_name", "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"))
    )
