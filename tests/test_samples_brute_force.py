"""The sample-preparation chain against a plain-Python rebuild of the same rules."""

import math

import pytest

from equilens.operators import features as fts
from equilens.plans import forecast


def _finite(v):
    return v is not None and not math.isnan(v) and not math.isinf(v)


def brute_force(table_rows, names):
    by_ticker = {}
    for r in table_rows:
        by_ticker.setdefault(r.ticker, []).append(r)
    samples = {}
    for ticker, rows in by_ticker.items():
        rows.sort(key=lambda r: r.date)
        lagged = []
        for i, r in enumerate(rows):
            feats = {n: (rows[i - 1].features[n] if i > 0 else None) for n in names}
            lagged.append((r.date, r.market_cap, feats))
        model = [x for x in lagged if _finite(x[1]) and all(_finite(v) for v in x[2].values())]
        if not model:
            continue
        cols = {"market_cap": [m[1] for m in model], **{n: [m[2][n] for m in model] for n in names}}
        lo = {c: min(v) for c, v in cols.items()}
        hi = {c: max(v) for c, v in cols.items()}

        def scale(c, v):
            return 0.0 if hi[c] == lo[c] else (v - lo[c]) / (hi[c] - lo[c])

        scaled = [(d, scale("market_cap", t), [scale(n, f[n]) for n in names]) for d, t, f in model]
        windows = [
            (scaled[i + 4][0], [scaled[i + k][2] for k in range(4)], scaled[i + 4][1])
            for i in range(len(scaled) - 5)
        ]
        m = len(windows)
        n_train = math.floor(0.7 * m)
        for rank, (d, x, y) in enumerate(windows, start=1):
            split = "test" if rank > n_train else ("validation" if rank > math.floor(0.9 * n_train) else "train")
            samples[(ticker, d)] = (x, y, split)
    return samples


@pytest.mark.parametrize("scale_factor", ["sf0.01"])
def test_samples_match_brute_force(spark, data_root, scale_factor):
    data = f"{data_root}/{scale_factor}"
    names = fts.FEATURE_NAMES
    table = forecast.feature_table(spark, data)
    want = brute_force(table.collect(), names)
    rows = fts.drop_nonfinite(fts.lag_features(table))
    got_df = fts.chronological_split(fts.sliding_sequences(fts.minmax_scale(rows, fts.minmax_fit(rows))))
    got = {(r.ticker, r.label_date): (r.x, r.y, r.split) for r in got_df.collect()}
    assert set(got) == set(want) and len(got) > 0
    for key, (x, y, split) in want.items():
        gx, gy, gsplit = got[key]
        assert gsplit == split
        assert gy == pytest.approx(y, abs=1e-9)
        for grow, wrow in zip(gx, x):
            assert grow == pytest.approx(wrow, abs=1e-9)
