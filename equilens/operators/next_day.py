"""Each stock's market cap on its next trading day, from all that is known today.

The model forecasts how much the market cap changes, as a logarithm, with one
ridge regression for all stocks. An undefined feature counts as its mean, so
it tells nothing and costs no stock its forecast.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .features import FEATURE_NAMES, TARGET, feature_value, finite
from .ridge import cross_products, linear, ridge_path

PENALTIES = np.geomspace(1e3, 1e-3, 200).tolist()
YEARS = 2
# The latest share of the training days, on which the penalty is chosen.
VALIDATION_SHARE = 0.2


@dataclass
class NextDayModel:
    """Weights over features, what an undefined feature counts as, and the least and greatest change ever seen."""

    features: Sequence[str]
    means: list[float]
    weights: np.ndarray
    changes: tuple[float, float]

    def table(self, spark) -> DataFrame:
        rows = [("intercept", None, float(self.weights[0])), *zip(self.features, self.means, self.weights[1:].tolist(), strict=True)]
        return spark.createDataFrame([*rows, ("least_change", None, self.changes[0]), ("greatest_change", None, self.changes[1])], "name string, mean double, weight double")


def known_values(comparables: DataFrame, features: Sequence[str] = FEATURE_NAMES) -> DataFrame:
    """ticker, date, market_cap and ``values``: every feature on a log scale, NULL where it is undefined.

    The comparables have the tones of their days' news.
    """
    values = [F.when(finite(v), F.asinh(v)) for v in map(feature_value, features)]
    return comparables.select("ticker", "date", TARGET, F.array(*values).alias("values"))


def _filled(means: list[float]) -> Column:
    return F.zip_with("values", F.array(*map(F.lit, means)), lambda v, m: F.coalesce(v, m))


def train(rows: DataFrame, last_date, features: Sequence[str] = FEATURE_NAMES) -> NextDayModel:
    """Learn from each stock's consecutive days in the two years up to ``last_date``.

    Without two such days every market cap is forecast to stay as it is.
    """
    last = F.lit(last_date).cast("date")
    recent = rows.where(F.col("date") > F.add_months(last, -12 * YEARS))
    change = F.ln(F.lead(TARGET).over(Window.partitionBy("ticker").orderBy("date")) / F.col(TARGET))
    pairs = recent.where((F.col(TARGET) > 0) & finite(F.col(TARGET))).withColumn("change", change).where(finite(F.col("change"))).checkpoint()
    known = pairs.agg(
        F.array(*[F.coalesce(F.avg(F.col("values")[i]), F.lit(0.0)) for i in range(len(features))]).alias("means"),
        F.min("change").alias("low"), F.max("change").alias("high"), F.min("date").alias("first"),
    ).first()
    if known.low is None:
        return NextDayModel(features, known.means, np.zeros(len(features) + 1), (0.0, 0.0))
    border = F.date_sub(last, F.floor(VALIDATION_SHARE * F.datediff(last, F.lit(known["first"]))).cast("int"))
    part = F.when(F.col("date") <= border, "train").otherwise("validation")
    products = cross_products(pairs.select(part.alias("part"), F.concat(_filled(known.means), F.array("change")).alias("values")))
    if "train" not in products:
        products = {"train": products["validation"]}
    path = ridge_path(products["train"], products.get("validation"), PENALTIES, 30)
    return NextDayModel(features, known.means, path.weights, (known.low, known.high))


def predict(rows: DataFrame, model: NextDayModel) -> DataFrame:
    """The forecast for the next trading day after each row; no change exceeds those seen in training."""
    change = F.greatest(F.lit(model.changes[0]), F.least(F.lit(model.changes[1]), linear(_filled(model.means), model.weights)))
    return rows.select("ticker", F.col("date").alias("last_date"), TARGET, (F.col(TARGET) * F.exp(change)).alias("predicted_market_cap"))
