import datetime as dt

from equilens.operators.forecast import early_stopping, loss_history_summary

LOG = "model_id string, epoch int, train_loss double, val_loss double, logged_at timestamp"


def test_last_attempt_and_patience(spark):
    t0 = dt.datetime(2021, 1, 1)
    rows = [("m", e, 1.0, 1.0, t0 + dt.timedelta(minutes=e)) for e in range(5)]
    # A restarted run logs from epoch 0 again; val loss improves until epoch 10.
    t1 = dt.datetime(2021, 2, 1)
    for e in range(60):
        rows.append(("m", e, 1.0, float(max(10 - e, 0) + 1 if e <= 10 else 2.0), t1 + dt.timedelta(minutes=e)))
    rows.append(rows[-1])
    summary = loss_history_summary(spark.createDataFrame(rows, LOG))
    s = {r.epoch: r for r in summary.collect()}
    assert len(s) == 60 and s[59].attempt == 2
    assert s[10].best_val_loss == 1.0 and s[20].epochs_since_best == 10
    stop = early_stopping(summary).collect()[0]
    assert (stop.best_epoch, stop.stop_epoch, stop.stopped_early, stop.n_attempts) == (10, 40, True, 2)
