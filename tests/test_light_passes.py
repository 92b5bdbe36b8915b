"""Training passes that need no bins skip both the binned cache and the blocks of finished groups."""

from furlong.learning import passes, training
from furlong.learning.training import TrainingSession
from furlong.plans.features import materialise_features
from furlong.plans.splits import BY_SPECIALITY
from tests.building import make_df, runners
from tests.test_passes import StubEstimator, BinnedRowCountStatistic, RowCountStatistic


def test_later_passes_scan_only_active_groups_without_bins(spark, monkeypatch):
    scans = []
    original_measure = passes._measure
    parallelism = spark.sparkContext.defaultParallelism

    def spy_measure(blocks_df, *args):
        group_bin_flags = {
            tuple(row)
            for row in blocks_df.selectExpr("groups[0]", "bins is not null").collect()
        }
        scans.append((group_bin_flags, blocks_df.rdd.getNumPartitions()))
        return original_measure(blocks_df, *args)

    monkeypatch.setattr(passes, "_measure", spy_measure)
    monkeypatch.setattr(passes, "REDEAL_ROWS", 1)
    monkeypatch.setattr(passes, "ROWS_PER_TASK", 20, raising=False)
    monkeypatch.setattr(training, "BLOCK_ROWS", 10)
    history = runners(20 * parallelism) + runners(
        20 * parallelism, "obstacle", first_id=100_000
    )
    estimators_by_group = {
        ("obstacle",): {"tree": StubEstimator([BinnedRowCountStatistic()])},
        ("plat",): {"line": StubEstimator([RowCountStatistic(), RowCountStatistic()])},
    }
    with TrainingSession(
        materialise_features(make_df(spark, "runner_history", history)), BY_SPECIALITY
    ) as session:
        results = session.fit(estimators_by_group)["plat",]["line"]
    assert [counts.sum() for counts in results] == [20 * parallelism] * 2
    assert scans[-1] == ({(1, False)}, parallelism)
    assert scans[-2] == ({(0, True), (1, True)}, 2 * parallelism)
