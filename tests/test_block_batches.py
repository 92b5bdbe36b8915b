"""Tests that training passes send blocks to Python workers in small Arrow batches."""

from furlong.learning import passes, training
from furlong.learning.training import TrainingSession
from furlong.plans.features import materialise_features
from furlong.plans.splits import BY_SPECIALITY
from tests.building import make_df, runners
from tests.test_passes import StubEstimator, RowCountStatistic

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_passes_use_small_arrow_batches_and_restore_config(spark, monkeypatch):
    original_limit = spark.conf.get(MAX_BATCH_BYTES_KEY, None)
    observed_limits = set()
    original_measure = passes._measure
    monkeypatch.setattr(
        passes,
        "_measure",
        lambda *args: observed_limits.add(spark.conf.get(MAX_BATCH_BYTES_KEY))
        or original_measure(*args),
    )
    monkeypatch.setattr(training, "BLOCK_ROWS", 5)
    with TrainingSession(
        materialise_features(make_df(spark, "runner_history", runners(100))),
        BY_SPECIALITY,
    ) as session:
        (counts,) = session.fit(
            {("plat",): {"census": StubEstimator([RowCountStatistic()])}}
        )[
            "plat",
        ][
            "census"
        ]
    assert counts.sum() == 100
    assert observed_limits == {str(2**20)}
    assert spark.conf.get(MAX_BATCH_BYTES_KEY, None) == original_limit
