import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from equilens.sources.jdbc import read_table, write_table


def test_round_trip_through_embedded_database(spark):
    # Embedded Derby runs inside the JVM: no server and no port.
    url = f"jdbc:derby:{tempfile.mkdtemp(prefix='equilens-db-')}/db;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    rows = [("A", dt.date(2020, 1, d), float(d)) for d in range(1, 11)]
    df = spark.createDataFrame(rows, "ticker string, date date, close double")
    write_table(df, url, "PRICES", properties=props)
    with pytest.raises(Exception):
        write_table(df, url, "PRICES", properties=props)
    back = read_table(spark, url, "PRICES", partition_column="date", lower="2020-01-01", upper="2020-01-10",
                      num_partitions=3, properties=props)
    assert back.rdd.getNumPartitions() == 3
    got = back.filter(F.col("date").between(dt.date(2020, 1, 3), dt.date(2020, 1, 5)))
    assert sorted(r.close for r in got.collect()) == [3.0, 4.0, 5.0]
    write_table(df.filter(F.col("date") <= dt.date(2020, 1, 2)), url, "PRICES", mode="overwrite", properties=props)
    assert read_table(spark, url, "PRICES", properties=props).count() == 2
