"""The many-to-many join and the score detail write use more tasks as the row count grows."""

from pathlib import Path

from pyspark.sql import functions as F

from furlong.operators import skew
from furlong.sources import workspace as layout
from tests.comparing import assert_same_rows


def test_join_side_with_high_row_count_is_not_broadcast_despite_small_size(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 10_000)
    monkeypatch.setattr(skew, "JOINED_ROWS_PER_TASK", 100, raising=False)
    left_df = spark.range(1_000, numPartitions=1).selectExpr(
        "nullif(id % 500, 7) as key", "id"
    )
    right_df = spark.range(600).selectExpr("nullif(id % 400, 9) as key", "id as paid")
    joined_df = skew.many_to_many_join(left_df, right_df, ["key"], "left")
    assert_same_rows(joined_df, left_df.join(right_df, "key", "left"))
    assert (
        joined_df.withColumn("task", F.spark_partition_id())
        .toPandas()
        .task.value_counts()
        .max()
        < 200
    )


def test_large_partition_of_identical_score_rows_is_written_by_multiple_tasks(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr(layout, "SCORE_LINES_PER_TASK", 100, raising=False)
    table = workspace.score_detail
    null_columns = [
        F.lit(None).cast(data_type).alias(name)
        for name, data_type in table.columns.items()
        if name != "folder"
    ]
    scores_df = spark.range(500, numPartitions=1).select(
        F.expr("if(id < 495, '03 2024', '') as folder"), *null_columns
    )
    table.replace(scores_df)
    assert (
        max(
            len(file.read_text().splitlines())
            for file in Path(table.path).glob("*/*.csv")
        )
        < 130
    )
    assert_same_rows(table.read(spark), scores_df)
