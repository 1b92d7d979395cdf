"""Universe files and the range-based row numbering."""

import pytest
from pyspark.sql import functions as F

from panelspark.operators.numbering import row_positions


@pytest.mark.parametrize("digits", [0, 1, 3])
def test_row_positions_match_a_window(spark, digits):
    from pyspark.sql import Window

    df = spark.range(5000).select((F.col("id") % 7).alias("g"), F.sha2(F.col("id").cast("string"), 256).alias("k"))
    numbered = row_positions(df, [F.col("k").asc()], F.substring("k", 1, digits), partition_by=["g"], name="pos")
    expected = df.withColumn("pos", F.row_number().over(Window.partitionBy("g").orderBy("k")) - 1)
    assert sorted(numbered.collect()) == sorted(expected.collect())


def test_small_side_over_the_limit_is_not_broadcast(spark):
    from panelspark.session import join_small

    big = spark.range(1000).withColumnRenamed("id", "k")
    small = spark.range(100).withColumnRenamed("id", "k")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan_small = join_small(big, small, "k", limit=10**9)._jdf.queryExecution().executedPlan().toString()
        plan_big = join_small(big, small, "k", limit=10)._jdf.queryExecution().executedPlan().toString()
        assert "Broadcast" in plan_small
        assert "Broadcast" not in plan_big
        assert join_small(big, small, "k", limit=10).count() == 100
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_row_positions_without_groups_across_parts(spark):
    df = spark.range(3000).select(F.sha2(F.col("id").cast("string"), 256).alias("k"))
    numbered = row_positions(df, [F.desc("k")], F.substring("k", 1, 2), name="pos", descending=True)
    got = [r["k"] for r in numbered.orderBy("pos").collect()]
    assert got == sorted(got, reverse=True) and numbered.select("pos").distinct().count() == 3000


def test_salted_fallback_join_equals_broadcast_join(spark):
    from panelspark.session import join_small

    big = spark.range(2000).select((F.col("id") % 3).alias("d"), F.col("id").cast("string").alias("s"))
    small = spark.range(3).select(F.col("id").alias("d"), (F.col("id") * 10).alias("v"))
    broadcast = join_small(big, small, "d", "left")
    salted = join_small(big, small, "d", "left", limit=0, salt_by="s", salts=7)
    assert "_salt" not in salted.columns
    assert sorted(broadcast.collect()) == sorted(salted.select(*broadcast.columns).collect())
