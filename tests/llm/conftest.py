import random

import pytest


@pytest.fixture(scope="session")
def texts():
    """Documents made up for the tests: copies, shared passages, repeated rows, and null, empty and odd texts."""
    rng = random.Random(5)
    word = [f"w{i}" for i in range(300)] + ["Über", "naïve", "x,", "THE", "the"]
    base = [[rng.choice(word) for _ in range(rng.randint(1, 120))] for _ in range(40)]
    passage = [rng.choice(word) for _ in range(30)]
    rows = [" ".join(w) for w in base]
    rows += [" ".join(w[:-2] + ["changed"]) for w in base[:15]] + rows[:5]
    rows += [" ".join(w[:9] + passage + w[9:]) for w in base[20:30]]
    rows += [None, "", " \n\t ", "one", "same " * 60, "a b c \r\n d", "<|endoftext|> x!! ISN'T 12,5"]
    rows = list(enumerate(rows))
    return rows + [rows[3], rows[16]]


@pytest.fixture(scope="session")
def documents(spark, texts):
    return spark.createDataFrame(texts, "doc_id long, text string").repartition(3)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], "doc_id long, text string")
