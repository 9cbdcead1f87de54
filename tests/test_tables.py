import tempfile
from pathlib import Path

import pytest

from equilens.sources import TableExistsError, TableStore


def test_create_refuses_existing_and_replace_is_atomic(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="equilens-test-"))
    df = spark.createDataFrame([(1,), (2,)], "x int")
    assert store.create("t", df).count() == 2
    with pytest.raises(TableExistsError):
        store.create("t", spark.createDataFrame([(3,)], "x int"))
    assert sorted(r.x for r in store.read("t").collect()) == [1, 2]
    # Rebuilding a table from its own rows is safe: the old version stays readable.
    store.replace("t", store.read("t").selectExpr("x * 10 AS x"))
    assert sorted(r.x for r in store.read("t").collect()) == [10, 20]


def test_uncommitted_copy_is_rebuilt(spark):
    root = tempfile.mkdtemp(prefix="equilens-test-")
    store = TableStore(spark, root)
    # A version folder without its commit marker is what a stopped run leaves.
    spark.createDataFrame([(9,)], "x int").write.parquet(f"{root}/p/v00000000000000000001_partial")
    assert not store.exists("p")
    built = store.read_or_build("p", lambda: spark.createDataFrame([(1,)], "x int"))
    assert [r.x for r in built.collect()] == [1]
    resumed = store.read_or_build("p", lambda: pytest.fail("a committed copy must be reused"))
    assert [r.x for r in resumed.collect()] == [1]


def test_append_keeps_stored_folders(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="equilens-test-"))
    store.replace("t", spark.createDataFrame([(1,)], "x int"))
    store.append("t", spark.createDataFrame([(2,)], "x int"))
    store.append("t", spark.createDataFrame([(3,)], "x int"))
    assert sorted(r.x for r in store.read("t").collect()) == [1, 2, 3]
    store.replace("t", spark.createDataFrame([(9,)], "x int"))
    assert [r.x for r in store.read("t").collect()] == [9]


def test_competing_writers_lose_nothing(spark, monkeypatch):
    store = TableStore(spark, tempfile.mkdtemp(prefix="equilens-test-"))
    one = lambda x: spark.createDataFrame([(x,)], "x int")
    store.replace("t", one(1))
    latest, raced = store._latest_commit, []

    def overtaken(name):
        # Another writer appends between this one's look at the table and its commit.
        seen = latest(name)
        if not raced:
            raced.append(True)
            TableStore(spark, store.root).append(name, one(2))
        return seen

    monkeypatch.setattr(store, "_latest_commit", overtaken)
    assert sorted(r.x for r in store.append("t", one(3)).collect()) == [1, 2, 3]
    raced.clear()
    with pytest.raises(TableExistsError):
        store.create("new", one(4))
    assert [r.x for r in store.read("new").collect()] == [2]


def test_values_repeated_between_stocks_are_stored_once(spark):
    root = tempfile.mkdtemp(prefix="equilens-test-")
    days, stocks, values = 2500, 4, 64
    rows = spark.range(days * stocks, numPartitions=1).selectExpr(
        f"id div {days} AS stock", f"id % {days} AS day", f"transform(sequence(1, {values}), k -> xxhash64(id % {days}, k) / 7.0D) AS peers"
    )
    stored = TableStore(spark, root).replace("t", rows)
    assert stored.exceptAll(rows).isEmpty() and stored.count() == days * stocks
    assert sum(f.stat().st_size for f in Path(root).rglob("*.parquet")) < days * stocks * values * 8 / 2
