from keepstep.llm.joins import skew_join_totals
from keepstep.operators.frames import aggregate


def test_skewed_join_key_is_split_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
    )
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    skewed_df = session.range(30_000, numPartitions=6).selectExpr(
        "id", "IF(id % 3 = 0, -1, id) AS key"
    )

    joined_df = skew_join_totals(
        skewed_df, aggregate(skewed_df, ["key"], size="count(*)"), ["key"]
    )

    assert {row.id: row.size for row in joined_df.collect()} == {
        n: 1 if n % 3 else 10_000 for n in range(30_000)
    }
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()
