"""Training, scoring and evaluating market-cap forecasters on the samples,
and reading the training logs of sequence models trained elsewhere."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .features import TARGET
from .ridge import cross_products, linear, ridge_path


# Penalties tried from strongest to weakest; each is one training round.
PENALTY_PATH = np.geomspace(1e3, 1e-7, 500).tolist()


class PooledForecaster:
    """One squared-error model for every stock: the stock's mean training
    target plus a pooled ridge regression of the remainder on the flattened
    window.

    Training walks down a path of ridge penalties, from one so strong that
    the model is the per-stock mean to almost none, and stops after
    ``patience`` rounds without a lower validation loss; the round with the
    lowest one is kept. All rounds come from one pass over the windows.
    """

    def __init__(self, means: DataFrame, overall: float, weights: np.ndarray, history: list[tuple]):
        self.means = means
        self.overall = overall
        self.weights = weights
        self.history = history

    def predict(self, samples: DataFrame) -> DataFrame:
        """A prediction for every sample; a stock without training samples starts from the mean of all."""
        return samples.join(self.means, "ticker", "left").select(
            "ticker", "label_date", "y",
            (F.coalesce("_mean", F.lit(self.overall)) + linear(F.flatten("x"), self.weights)).alias("prediction"),
        )

    def coefficients(self, spark) -> DataFrame:
        """The intercept (at 0) and the weight of each place of the flattened window."""
        return spark.createDataFrame(list(enumerate(self.weights.tolist())), "place int, weight double")

    def loss_history(self, spark) -> DataFrame:
        return spark.createDataFrame(self.history, "round int, reg_param double, train_loss double, val_loss double")


def train_pooled(samples: DataFrame, path: Sequence[float] = PENALTY_PATH, patience: int = 30) -> PooledForecaster:
    """Fit the pooled forecaster on 'train' samples, choosing the penalty on
    'validation' samples. The samples are read twice: for the means, and for
    all that the rounds need."""
    train = samples.filter(F.col("split") == "train")
    means = train.groupBy("ticker").agg(F.avg("y").alias("_mean"), F.count("y").alias("_n")).checkpoint()
    overall = means.agg(F.try_divide(F.sum(F.col("_mean") * F.col("_n")), F.sum("_n"))).first()[0] or 0.0
    means = means.drop("_n")
    rest = F.col("y") - F.coalesce("_mean", F.lit(overall))
    rows = samples.filter(F.col("split") != "test").join(means, "ticker", "left")
    products = cross_products(rows.select(F.col("split").alias("part"), F.concat(F.flatten("x"), F.array(rest)).alias("values")))
    if "train" not in products:
        return PooledForecaster(means, overall, np.zeros(1), [])
    found = ridge_path(products["train"], products.get("validation"), path, patience)
    return PooledForecaster(means, overall, found.weights, found.history)


def mean_of_first_feature(x: Column) -> Column:
    """A fixed stand-in model: the mean of the first feature over the window."""
    return F.aggregate(x, F.lit(0.0), lambda acc, row: acc + row[0]) / F.size(x)


def batch_predict(samples: DataFrame, model: Callable[[Column], Column] = mean_of_first_feature) -> DataFrame:
    """Apply a model given as a column expression of ``x`` to every test sample."""
    return samples.filter(F.col("split") == "test").select(
        "ticker", "label_date", "y", model(F.col("x")).alias("prediction")
    )


def evaluate_mse(predictions: DataFrame) -> DataFrame:
    """Mean squared error in scaled units per stock and over all ('_all_')."""
    err = F.pow(F.col("y") - F.col("prediction"), 2)
    return (
        predictions.rollup("ticker")
        .agg(F.count(F.lit(1)).alias("n_test"), F.avg(err).alias("mse"), F.grouping("ticker").alias("_g"))
        .select(F.when(F.col("_g") == 1, F.lit("_all_")).otherwise(F.col("ticker")).alias("ticker"), "n_test", "mse")
    )


def inverse_scale(predictions: DataFrame, fit: DataFrame, value: str = "prediction") -> DataFrame:
    """Predictions back in market-cap units with each stock's fitted range."""
    rng = fit.filter(F.col("column_name") == TARGET).select("ticker", "min_value", "max_value")
    lo, hi = F.col("min_value"), F.col("max_value")
    return predictions.join(rng, "ticker", "inner").select(
        "ticker",
        "label_date",
        F.when(hi == lo, lo).otherwise(F.col(value) * (hi - lo) + lo).alias("predicted_market_cap"),
    )


def actual_vs_predicted(unscaled: DataFrame, model_rows: DataFrame) -> DataFrame:
    """Each prediction beside the actual market cap of the same stock and date."""
    actual = model_rows.select("ticker", F.col("date"), F.col(TARGET).alias("actual_market_cap"))
    return (
        unscaled.withColumnRenamed("label_date", "date")
        .join(actual, ["ticker", "date"], "left")
        .select(
            "ticker", "date", "actual_market_cap", "predicted_market_cap",
            (F.col("predicted_market_cap") - F.col("actual_market_cap")).alias("error"),
        )
    )


# -- one model per stock ---------------------------------------------------------

PER_TICKER_SCHEMA = (
    "ticker string, label_date date, y double, prediction double, "
    "train_loss double, val_loss double, test_mse double, reason string"
)


def ridge_trainer(x_train: np.ndarray, y_train: np.ndarray, alpha: float = 1e-2):
    """Default per-stock trainer: ridge regression on the flattened window."""

    def flat(x: np.ndarray) -> np.ndarray:
        return np.hstack([x.reshape(len(x), -1), np.ones((len(x), 1))])

    xt = flat(x_train)
    reg = alpha * np.eye(xt.shape[1])
    reg[-1, -1] = 0.0
    w = np.linalg.solve(xt.T @ xt + reg, xt.T @ y_train)
    return lambda x: flat(x) @ w


def fit_per_ticker(samples: DataFrame, trainer=ridge_trainer) -> DataFrame:
    """Train a separate model on each stock's samples, all stocks in parallel.

    ``trainer(x_train, y_train)`` returns a predict function; a user's
    sequence model plugs in here. Windows have the shape (samples, days,
    features). A stock without training samples keeps its test rows, with a
    NULL prediction and the reason. A stock's samples are bounded by its
    trading days, so one group fits in one task.
    """

    def per_stock(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("label_date")
        x = np.array([np.stack(list(w)) for w in pdf["x"]], dtype=float)
        y = pdf["y"].to_numpy(dtype=float)
        split = pdf["split"].to_numpy()
        tr, va, te = split == "train", split == "validation", split == "test"
        out = pdf.loc[te, ["ticker", "label_date", "y"]].copy()
        if not tr.any() or not te.any():
            return out.assign(prediction=None, train_loss=None, val_loss=None, test_mse=None, reason="no training samples")
        predict = trainer(x[tr], y[tr])
        pred = predict(x)

        def mse(mask):
            return float(np.mean((y[mask] - pred[mask]) ** 2)) if mask.any() else float("nan")

        out["prediction"] = pred[te]
        out["train_loss"], out["val_loss"], out["test_mse"] = mse(tr), mse(va), mse(te)
        return out.assign(reason=None)

    return samples.groupBy("ticker").applyInPandas(per_stock, PER_TICKER_SCHEMA)


# -- training logs ----------------------------------------------------------------

def loss_history_summary(log: DataFrame) -> DataFrame:
    """One clean loss history per model: the last training attempt only, one
    row per epoch (its latest log line), with the running best validation loss.

    A model's log is bounded by its epochs and restarts, so it is windowed
    per model.
    """
    rows = log.distinct()
    by_time = Window.partitionBy("model_id").orderBy("logged_at", "epoch")
    restart = F.coalesce((F.col("epoch") <= F.lag("epoch").over(by_time)).cast("int"), F.lit(0))
    attempts = rows.withColumn("_restart", restart).withColumn(
        "attempt", (F.sum("_restart").over(by_time.rowsBetween(Window.unboundedPreceding, 0)) + 1).cast("int")
    )
    last = attempts.withColumn("_last", F.max("attempt").over(Window.partitionBy("model_id"))).filter(
        F.col("attempt") == F.col("_last")
    )
    per_epoch = last.groupBy("model_id", "epoch").agg(
        F.max(F.struct("logged_at", "train_loss", "val_loss", "attempt")).alias("_r")
    ).select(
        "model_id", "epoch",
        F.col("_r.train_loss").alias("train_loss"),
        F.col("_r.val_loss").alias("val_loss"),
        F.col("_r.attempt").alias("attempt"),
    )
    upto = Window.partitionBy("model_id").orderBy("epoch").rowsBetween(Window.unboundedPreceding, 0)
    best = F.min(F.when(F.col("val_loss").isNotNull(), F.struct("val_loss", "epoch"))).over(upto)
    return per_epoch.select(
        "model_id", "epoch", "train_loss", "val_loss",
        best["val_loss"].alias("best_val_loss"),
        (F.col("epoch") - best["epoch"]).cast("int").alias("epochs_since_best"),
        "attempt",
    )


def early_stopping(summary: DataFrame, patience: int = 30, max_epoch: int = 499) -> DataFrame:
    """Where early stopping on validation loss with the given patience stops."""
    order = Window.partitionBy("model_id").orderBy("epoch")
    before = F.min("val_loss").over(order.rowsBetween(Window.unboundedPreceding, -1))
    improves = F.col("val_loss").isNotNull() & (before.isNull() | (F.col("val_loss") < before))
    marked = summary.withColumn("_improves", improves)
    marked = marked.withColumn(
        "_last_improve",
        F.max(F.when(F.col("_improves"), F.col("epoch"))).over(order.rowsBetween(Window.unboundedPreceding, 0)),
    )
    per_model = Window.partitionBy("model_id")
    patience_stop = F.min(
        F.when(F.col("epoch") - F.col("_last_improve") >= patience, F.col("epoch"))
    ).over(per_model)
    marked = marked.withColumn("_patience_stop", patience_stop).withColumn(
        "_stop", F.coalesce(F.col("_patience_stop"), F.max("epoch").over(per_model))
    )
    best = F.max(F.when(F.col("_improves") & (F.col("epoch") <= F.col("_stop")), F.struct("epoch", "val_loss")))
    return marked.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("n_epochs"),
        best.alias("_best"),
        F.first("_stop").alias("stop_epoch"),
        F.first("_patience_stop").alias("_ps"),
        F.max("attempt").alias("n_attempts"),
    ).select(
        "model_id",
        "n_epochs",
        F.col("_best.epoch").cast("int").alias("best_epoch"),
        F.col("_best.val_loss").alias("best_val_loss"),
        F.col("stop_epoch").cast("int").alias("stop_epoch"),
        (F.col("_ps").isNotNull() & (F.col("stop_epoch") < max_epoch)).alias("stopped_early"),
        F.col("n_attempts").cast("int").alias("n_attempts"),
    )
