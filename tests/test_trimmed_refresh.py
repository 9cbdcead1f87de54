from pyspark.sql import functions as F

from equilens.plans import fundamentals
from equilens.session import NAMESPACE_CONF


def test_first_trimmed_refresh_stores_the_full_history(spark, data_root):
    data = f"{data_root}/sf0.01"
    spark.conf.set(NAMESPACE_CONF, "first-trimmed-refresh")
    try:
        trimmed = fundamentals.fundamentals_trimmed_refresh(spark, data)
        stored = fundamentals.stored_comparables(spark, data)
        full = fundamentals.comparables_table(spark, data)
        assert stored.count() == full.count() > trimmed.count() > 0
        assert trimmed.agg(F.min("date")).first()[0].isoformat() >= "2018-12-31"
    finally:
        spark.conf.unset(NAMESPACE_CONF)
