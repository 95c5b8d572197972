from poolmart.session import use_utc


def test_shuffles_start_with_many_partitions(spark):
    plan = use_utc(spark).range(9).groupBy("id").count().repartition("count")._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(count" in plan and ", 1000)" in plan


def test_partitions_are_merged_up_to_32_mb(spark):
    assert use_utc(spark).conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "32m"
