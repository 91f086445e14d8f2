"""Running sums within groups that are spread over several tasks."""


def test_prefix_sums_on_one_hot_day_match_brute_force(spark):
    import random

    from pyspark.sql import functions as F

    from turnscope.operators.ranking import prefix_sums_within

    rng = random.Random(7)
    # Made-up rows: one day holds most of them, with many tied values.
    rows = [("2025-01-01" if i % 10 else "2025-01-02", float(rng.randint(0, 50)), rng.randint(1, 3)) for i in range(5000)]
    df = spark.createDataFrame(rows, "day string, v double, w int").withColumn("id", F.monotonically_increasing_id())
    got = prefix_sums_within(df, "day", [F.col("v").asc(), F.col("id").asc()], F.col("w"), partitions=8).toPandas()
    pdf = df.toPandas().sort_values(["day", "v", "id"])
    pdf["expected"] = pdf.groupby("day")["w"].cumsum() - pdf["w"]
    pdf["total"] = pdf.groupby("day")["w"].transform("sum")
    merged = got.merge(pdf[["id", "expected", "total"]], on="id")
    assert len(merged) == 5000
    assert (merged["_before"] == merged["expected"]).all()
    assert (merged["_total"] == merged["total"]).all()
    ranged = df.where(F.col("day") == "2025-01-01").repartitionByRange(8, "day", "v", "id")
    assert ranged.select(F.spark_partition_id().alias("p")).distinct().count() > 1
