"""Tone scores learnt from a service's replies, so that later texts need no service.

A text is its words, hashed to a fixed number of columns; each tone has one
ridge regression on them. All tones and penalties share one pass over the texts.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ridge import cross_products, linear, ridge_path
from .tones import DEFAULT_TONES, WORD

COLUMNS = 512
PENALTIES = np.geomspace(1e3, 1e-3, 100).tolist()


def with_words(texts: DataFrame, columns: int = COLUMNS) -> DataFrame:
    """Add ``words``: for each column the logarithm of how often its words occur; a null text has none."""
    found = F.regexp_extract_all(F.lower(F.coalesce("text", F.lit(""))), F.lit(WORD), 0)
    counted = HashingTF(numFeatures=columns, inputCol="_found", outputCol="_counts").transform(texts.withColumn("_found", found))
    return counted.withColumn("words", F.transform(vector_to_array("_counts"), F.log1p)).drop("_found", "_counts")


def train(scored: DataFrame, tones: Sequence[str] = DEFAULT_TONES, columns: int = COLUMNS) -> dict[str, np.ndarray]:
    """Each tone's weights (the intercept first), learnt from texts with known scores.

    A fifth of the texts, picked by the text itself, chooses the penalty.
    Without any texts all weights are 0.
    """
    part = F.when(F.crc32(F.coalesce("text", F.lit(""))) % 5 == 0, "validation").otherwise("train")
    values = F.concat("words", F.array(*[F.col(t).cast("double") for t in tones]))
    products = cross_products(with_words(scored, columns).select(part.alias("part"), values.alias("values")))
    if not products:
        return {t: np.zeros(columns + 1) for t in tones}
    if "train" not in products:
        products = {"train": products["validation"]}
    found = {}
    for k, tone in enumerate(tones):
        own = np.append(np.arange(columns + 1), columns + 1 + k)
        parts = {name: matrix[np.ix_(own, own)] for name, matrix in products.items()}
        found[tone] = ridge_path(parts["train"], parts.get("validation"), PENALTIES, 30).weights
    return found


def score(texts: DataFrame, model: dict[str, np.ndarray]) -> DataFrame:
    """``texts`` with one column per tone, from 0 to 1, as told by the text alone."""
    columns = len(next(iter(model.values()))) - 1
    bounded = {t: F.greatest(F.lit(0.0), F.least(F.lit(1.0), linear(F.col("words"), w))) for t, w in model.items()}
    return with_words(texts.drop(*model), columns).withColumns(bounded).drop("words")


def weights_table(spark, model: dict[str, np.ndarray]) -> DataFrame:
    """The model as a table: the intercept at place 0, then each column's weight."""
    return spark.createDataFrame([(t, i, float(w)) for t, own in model.items() for i, w in enumerate(own)], "tone_id string, place int, weight double")
