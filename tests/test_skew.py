"""Rows of a key that holds many of them are spread over tasks when per-key results are joined on."""

from pyspark.sql import functions as F

from ticketlake.operators.skew import join_key_aggregates


def test_a_hot_key_is_spread_over_tasks(spark):
    changed = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    before = {k: spark.conf.get(k) for k in changed}
    for k, v in changed.items():
        spark.conf.set(k, v)
    try:
        # made-up keys: half of the rows hold one, a tenth none
        rows = spark.range(40_000).select(
            "id", F.expr("case when id % 2 = 0 then 'hot' when id % 10 = 1 then null else concat('k', id % 9000) end").alias("key")
        )
        counts = rows.where("key is not null").groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("last"))
        joined = join_key_aggregates(rows, counts, "key", "n", hot_share=0.01)
        # the sum keeps the optimizer from leaving the join out
        tasks = joined.groupBy(F.spark_partition_id()).agg(F.count(F.lit(1)).alias("rows"), F.sum("last"))
        per_task = [r["rows"] for r in tasks.collect()]
        assert sum(per_task) == 40_000
        assert max(per_task) < 2 * 40_000 / 16
        assert joined.where("key = 'hot' and last = 39998 and n = 20000").count() == 20_000
        assert joined.where("key is null and last is null").count() == 4_000
        assert joined.where("key like 'k%' and last is null").count() == 0
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
