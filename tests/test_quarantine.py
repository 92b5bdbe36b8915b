"""Test that the quarantine table stores each rejected record exactly once."""

from pyspark.sql import functions as F

from furlong.sources.quarantine import to_quarantine_rows


def make_rejects(spark, source, first_id, last_id):
    null_cols = dict.fromkeys(["race_date", "origin", "content"], F.lit(None))
    return to_quarantine_rows(
        spark.range(first_id, last_id + 1),
        source,
        record_id=F.col("id"),
        reason=F.lit("bad_json"),
        **null_cols
    )


def test_add_deduplicates_overlapping_batches(spark, workspace):
    quarantine = workspace.quarantine
    quarantine.add(
        make_rejects(spark, "runners", 1, 5), make_rejects(spark, "payouts", 4, 6)
    )
    quarantine.add(
        make_rejects(spark, "runners", 5, 7),
        make_rejects(spark, "payouts", 3, 4),
        make_rejects(spark, "lines", 5, 5),
    )
    quarantine.add(make_rejects(spark, "runners", 1, 0))
    ids_by_source_df = (
        spark.read.parquet(quarantine.path)
        .groupBy("source")
        .agg(F.sort_array(F.collect_list("record_id")))
    )
    assert dict(ids_by_source_df.collect()) == {
        "runners": [1, 2, 3, 4, 5, 6, 7],
        "payouts": [3, 4, 5, 6],
        "lines": [5],
    }
