"""The forecasting job: model samples from the comparables and daily tones,
a pooled forecaster over every stock, its predictions and their errors, and
summaries of sequence-model training logs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import features as fts
from ..operators import forecast as fc
from ..operators import next_day as nxt
from ..operators import peers as prs
from ..operators.series import tasks_for
from ..operators.tones import DEFAULT_TONES
from ..session import shared_dir, table_store
from ..sources import read_landed
from .fundamentals import FUNDAMENTAL_INPUTS, input_fingerprint, saved_comparables, saved_days
from .news import NEWS_INPUTS, saved_tone_features

START_DATE = "2018-03-13"
END_DATE = "2020-03-23"


def _key(spark: SparkSession, data_dir: str) -> str:
    return input_fingerprint(spark, data_dir, [*FUNDAMENTAL_INPUTS, *NEWS_INPUTS])


def _comparables_with_tones(spark: SparkSession, data_dir: str, start_date: str | None, end_date: str) -> DataFrame:
    """The comparables of some days with the tones of their news, each stock's rows in one task.

    All moving is done while rows are narrow: peer values, most of a row, are attached last.
    """
    wanted = F.col("date") <= F.to_date(F.lit(end_date))
    if start_date is not None:
        wanted = wanted & (F.col("date") >= F.to_date(F.lit(start_date)))
    base, aggregates = (t.where(wanted) for t in saved_days(spark, data_dir))
    days = fts.with_tones(base, saved_tone_features(spark, data_dir)).repartition(tasks_for(base), "ticker")
    return prs.comparables(days, aggregates, keep=DEFAULT_TONES)


def _features(
    spark: SparkSession, data_dir: str, start_date: str, end_date: str, features: Sequence[str]
) -> DataFrame:
    comp = _comparables_with_tones(spark, data_dir, start_date, end_date)
    return fts.feature_table(comp, None, start_date, end_date, features)


def feature_table(
    spark: SparkSession,
    data_dir: str,
    start_date: str = START_DATE,
    end_date: str = END_DATE,
    features: Sequence[str] = fts.FEATURE_NAMES,
) -> DataFrame:
    return _features(spark, data_dir, start_date, end_date, features)


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return fts.lag_features(feature_table(spark, data_dir))


def model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return fts.drop_nonfinite(lag_features(spark, data_dir))


def drop_nonfinite_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_rows(spark, data_dir)


def rows_lost_per_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    comp = saved_comparables(spark, data_dir).filter(
        F.col("date").between(F.to_date(F.lit(START_DATE)), F.to_date(F.lit(END_DATE)))
    )
    table = feature_table(spark, data_dir)
    return fts.rows_lost(comp, table, fts.drop_nonfinite(fts.lag_features(table)))


def minmax_fit(spark: SparkSession, data_dir: str, fit_on: str = "all") -> DataFrame:
    return fts.minmax_fit(model_rows(spark, data_dir), fit_on)


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = model_rows(spark, data_dir)
    return fts.minmax_scale(rows, fts.minmax_fit(rows, "all"))


def sliding_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return fts.sliding_sequences(minmax_scale(spark, data_dir))


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return fts.chronological_split(sliding_sequences(spark, data_dir)).select("ticker", "label_date", "split")


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return fts.describe(feature_table(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson's correlation of each pair of model columns over all stocks, to
    find features that tell nothing about the target or repeat another."""
    return fts.correlations(minmax_scale(spark, data_dir))


def feature_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return fts.quartiles_approx(feature_table(spark, data_dir))


def forecast_samples_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole sample-preparation job. Stores the fitted scaling, the
    labelled samples and the rows each stock lost, and returns the samples
    as read back (a written table also cuts the long lineage for the
    training steps that follow)."""
    store = table_store(spark)
    key = _key(spark, data_dir)
    comp = saved_comparables(spark, data_dir)
    table = feature_table(spark, data_dir)
    # Model rows feed the fit, the loss report and the scaling: checkpoint once.
    shared_dir(spark)
    rows = fts.with_names(fts.values_only(fts.drop_nonfinite(fts.lag_features(table))).checkpoint())
    fit = store.replace(f"minmax_fit_{key}", fts.minmax_fit(rows, "all"))
    in_range = comp.filter(F.col("date").between(F.to_date(F.lit(START_DATE)), F.to_date(F.lit(END_DATE))))
    store.replace(f"rows_lost_{key}", fts.rows_lost(in_range, table, rows))
    samples = fts.chronological_split(fts.sliding_sequences(fts.minmax_scale(rows, fit)))
    return store.replace(f"samples_{key}", samples, sort_within=["ticker", "label_date"])


def stored_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    existing = table_store(spark).read_or_none(f"samples_{_key(spark, data_dir)}")
    return existing if existing is not None else forecast_samples_build(spark, data_dir)


def stored_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    store = table_store(spark)
    name = f"minmax_fit_{_key(spark, data_dir)}"
    if not store.exists(name):
        forecast_samples_build(spark, data_dir)
    return store.read(name)


def forecast_train_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the pooled forecaster, store its coefficients, its loss per round
    and the test predictions, and return the predictions."""
    samples = stored_samples(spark, data_dir)
    shared_dir(spark)
    model = fc.train_pooled(samples)
    key = _key(spark, data_dir)
    store = table_store(spark)
    store.replace(f"pooled_weights_{key}", model.coefficients(spark))
    store.replace(f"pooled_means_{key}", model.means)
    store.replace(f"pooled_loss_history_{key}", model.loss_history(spark))
    predictions = model.predict(samples.filter(F.col("split") == "test"))
    return store.replace(f"pooled_predictions_{key}", predictions)


def fit_per_ticker(spark: SparkSession, data_dir: str, trainer=fc.ridge_trainer) -> DataFrame:
    return fc.fit_per_ticker(stored_samples(spark, data_dir), trainer)


def batch_predict(spark: SparkSession, data_dir: str, model=fc.mean_of_first_feature) -> DataFrame:
    return fc.batch_predict(stored_samples(spark, data_dir), model)


def evaluate_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.evaluate_mse(batch_predict(spark, data_dir))


def inverse_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.inverse_scale(batch_predict(spark, data_dir), stored_fit(spark, data_dir))


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.actual_vs_predicted(inverse_scale(spark, data_dir), model_rows(spark, data_dir))


def next_day_forecast(spark: SparkSession, data_dir: str, as_of: str = END_DATE) -> DataFrame:
    """Each traded stock's market cap on its next trading day, told from what is dated up to ``as_of``.

    The fitted model and the forecasts are stored.
    """
    shared_dir(spark)
    rows = nxt.known_values(_comparables_with_tones(spark, data_dir, None, as_of))
    base, _ = saved_days(spark, data_dir)
    last_date = base.where(F.col("date") <= F.to_date(F.lit(as_of))).agg(F.max("date")).first()[0]
    model = nxt.train(rows, last_date)
    store = table_store(spark)
    key = f"{_key(spark, data_dir)}_{as_of}"
    store.replace(f"next_day_model_{key}", model.table(spark))
    return store.replace(f"next_day_forecast_{key}", nxt.predict(rows.where(F.col("date") == F.lit(last_date)), model))


def loss_history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.loss_history_summary(read_landed(spark, data_dir, "training_log"))


def early_stopping_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.early_stopping(loss_history_summary(spark, data_dir))
