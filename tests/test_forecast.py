import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from equilens.operators.forecast import batch_predict, evaluate_mse, fit_per_ticker, train_pooled
from equilens.operators.ridge import cross_products, ridge_path


def planted_samples(spark, n=120):
    rng = random.Random(3)
    rows = []
    for t in ["A", "B"]:
        for i in range(n):
            x = [[rng.random(), rng.random()] for _ in range(4)]
            y = 0.6 * x[3][0] + 0.3 * x[2][1] + 0.05 * rng.random()
            split = "train" if i < 0.6 * n else ("validation" if i < 0.7 * n else "test")
            rows.append((t, dt.date(2019, 1, 1) + dt.timedelta(days=i), x, y, split))
    return spark.createDataFrame(rows, "ticker string, label_date date, x array<array<double>>, y double, split string")


def _mse_vs_mean(spark, predictions, samples):
    means = samples.filter(F.col("split") == "train").groupBy("ticker").agg(F.avg("y").alias("m"))
    joined = predictions.join(means, "ticker")
    row = joined.agg(
        F.avg(F.pow(F.col("y") - F.col("prediction"), 2)).alias("model"),
        F.avg(F.pow(F.col("y") - F.col("m"), 2)).alias("baseline"),
    ).first()
    return row.model, row.baseline


def test_pooled_model_beats_per_ticker_mean(spark):
    samples = planted_samples(spark)
    model = train_pooled(samples)
    preds = model.predict(samples.filter(F.col("split") == "test"))
    mse, baseline = _mse_vs_mean(spark, preds, samples)
    assert mse < baseline
    assert len(model.history) >= 2
    again = train_pooled(samples).predict(samples.filter(F.col("split") == "test"))
    assert sorted(r.prediction for r in preds.collect()) == sorted(r.prediction for r in again.collect())


def test_patience_ends_training(spark):
    history = train_pooled(planted_samples(spark)).history
    losses = [h[3] for h in history]
    best = losses.index(min(losses))
    assert 0 < best and len(history) == best + 31 < 500
    assert train_pooled(planted_samples(spark), patience=3).history[-1][0] <= best + 3


def test_ridge_path_solves_its_equations(spark):
    rng = np.random.default_rng(4)
    x = np.hstack([rng.normal(2, 3, (80, 3)), np.full((80, 1), 7.0)])
    y = x[:, 0] - 2 * x[:, 1] + rng.normal(0, 1, 80)
    rows = spark.createDataFrame([("train", [*map(float, a), float(b)]) for a, b in zip(x, y)], "part string, values array<double>").repartition(5)
    products = cross_products(rows)["train"]
    full = np.hstack([np.ones((80, 1)), x, y[:, None]])
    assert np.allclose(products, full.T @ full)
    path = ridge_path(products, None, [0.3], 1)
    spread = x[:, :3].std(0)
    z, centred = (x[:, :3] - x[:, :3].mean(0)) / spread, y - y.mean()
    want = np.linalg.solve(z.T @ z / 80 + 0.3 * np.eye(3), z.T @ centred / 80) / spread
    assert np.allclose(path.weights[1:4], want) and path.weights[4] == 0
    assert np.isclose(path.history[0][2], np.mean((y - path.weights[0] - x @ path.weights[1:]) ** 2))


def test_per_ticker_models_and_fixed_model(spark):
    samples = planted_samples(spark)
    per = fit_per_ticker(samples)
    mse, baseline = _mse_vs_mean(spark, per.select("ticker", "label_date", "y", "prediction"), samples)
    assert mse < baseline
    fixed = batch_predict(samples)
    first = samples.filter(F.col("split") == "test").first()
    want = sum(w[0] for w in first.x) / 4
    got = fixed.filter((F.col("ticker") == first.ticker) & (F.col("label_date") == first.label_date)).first()
    assert abs(got.prediction - want) < 1e-12
    overall = {r.ticker: r for r in evaluate_mse(fixed).collect()}
    assert overall["_all_"].n_test == overall["A"].n_test + overall["B"].n_test


def test_pooled_job_beats_mean_on_landed_tables(spark, data_root):
    from equilens.plans import forecast

    data = f"{data_root}/sf0.01"
    preds = forecast.forecast_train_score(spark, data)
    samples = forecast.stored_samples(spark, data)
    mse, baseline = _mse_vs_mean(spark, preds, samples)
    assert preds.count() == samples.filter(F.col("split") == "test").count()
    assert mse <= baseline


def few_samples(spark):
    """Stocks with 1, 2, 3 and 60 samples, split as the jobs split them."""
    from equilens.operators.features import chronological_split

    rows = [
        (f"N{n}", dt.date(2019, 1, 1) + dt.timedelta(days=i), [[i / 60.0, 0.5]] * 4, i / 60.0)
        for n in (1, 2, 3, 60) for i in range(n)
    ]
    return chronological_split(spark.createDataFrame(rows, "ticker string, label_date date, x array<array<double>>, y double"))


def test_every_test_sample_is_predicted(spark):
    samples = few_samples(spark)
    test = samples.filter(F.col("split") == "test")
    preds = train_pooled(samples).predict(test).collect()
    assert len(preds) == test.count() and {r.ticker for r in preds} == {"N1", "N2", "N3", "N60"}
    assert all(r.prediction is not None and abs(r.prediction) < 10 for r in preds)


def test_stocks_without_training_samples_keep_their_rows(spark):
    def mean_trainer(x, y):
        assert x.shape[1:] == (4, 2)
        return lambda rows: rows[:, 0, 0] * 0 + y.mean()

    samples = few_samples(spark)
    rows = fit_per_ticker(samples, mean_trainer).collect()
    assert len(rows) == samples.filter(F.col("split") == "test").count()
    for r in rows:
        assert (r.prediction is None) == (r.reason is not None) == (r.ticker in ("N1", "N2") and r.reason is not None)
    assert any(r.reason for r in rows if r.ticker == "N1")
