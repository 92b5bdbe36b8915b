"""Interleaved rows from many vector spaces are assigned to cells in a few batches per space."""

import numpy as np

from furlong.operators.cells import CellIndex, Vectoriser
from furlong.session import pin
from tests.test_operators import AXES, VECTOR_SPACE, make_points_df

MAX_BATCH_ROWS_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


def test_interleaved_rows_are_grouped_by_space_before_vectorising(spark):
    call_count = spark.sparkContext.accumulator(0)
    vectorise = VECTOR_SPACE.of
    points_df = pin(
        make_points_df(
            spark,
            np.random.default_rng(0).normal(size=(401, 3)),
            np.r_[np.arange(400) % 10, 99],
        ).coalesce(1)
    )
    cell_index = CellIndex(
        points_df,
        Vectoriser(AXES, 3, lambda *args: call_count.add(1) or vectorise(*args)),
        20,
    )
    call_count.value = 0
    spark.conf.set(MAX_BATCH_ROWS_KEY, 20)
    try:
        assignments = cell_index.locate(points_df).collect()
    finally:
        spark.conf.unset(MAX_BATCH_ROWS_KEY)
    assert call_count.value == 10
    assert sorted(row.id for row in assignments) == list(range(401))
    assert [row.id for row in assignments if row.cell == 1] == [400]
