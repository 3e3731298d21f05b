"""The filter before a join keeps every member and few others."""

from pyspark.sql import functions as F

from welldex.llm.membership import likely_members


def test_members_stay_and_others_mostly_go(spark):
    rows = spark.range(-5000, 95_000).select("id", F.lit("x").alias("node")).union(
        spark.createDataFrame([(None, "no id")], "id long, node string"))
    members = spark.range(-5000, 95_000, 50).withColumnRenamed("id", "node")
    kept = {r.id for r in likely_members(rows, "id", members.union(members), "node").collect()}
    assert kept >= set(range(-5000, 95_000, 50)) and len(kept) < 2100


def test_no_members_keep_no_rows(spark):
    assert likely_members(spark.range(10), "id", spark.range(0), "id").count() == 0
