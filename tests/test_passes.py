"""Test that a training pass reads only the data that active fits need and distributes it across cores."""

from dataclasses import dataclass

import numpy as np
import pytest
from pyspark import TaskContext

from furlong.learning import passes, training
from furlong.learning.passes import Statistic
from furlong.learning.training import TrainingSession
from furlong.plans.features import materialise_features
from furlong.plans.splits import BY_SPECIALITY
from furlong.sources.tables import read_table
from tests.building import runners, write_tables


class RowCountStatistic(Statistic):
    """Count rows per partition. The last element holds the number of rows that include bins."""

    def measure(self, block):
        counts = np.zeros(100)
        counts[TaskContext.get().partitionId() % 99] = len(block.labels)
        counts[-1] = 0 if block.bins is None else block.bins.shape[1]
        return counts

    def conclude(self, total, rows):
        return total


class BinnedRowCountStatistic(RowCountStatistic):
    needs_bins = True


@dataclass
class StubEstimator:
    statistics: list

    needs_bins = True

    def fit(self, group):
        results = []
        for statistic in self.statistics:
            results.append((yield statistic))
        return results


@pytest.fixture(scope="module")
def groups(spark, tmp_path_factory):
    history = runners(200) + runners(600, "obstacle", first_id=10_000)
    data_dir = write_tables(tmp_path_factory.mktemp("passes"), runner_history=history)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(training, "BLOCK_ROWS", 25)
        with TrainingSession(
            materialise_features(read_table(spark, data_dir, "runner_history")),
            BY_SPECIALITY,
        ) as session:
            yield session


def test_last_active_fit_is_repartitioned_across_all_cores(spark, groups, monkeypatch):
    monkeypatch.setattr(passes, "REDEAL_ROWS", 1, raising=False)
    estimators = {
        ("obstacle",): {"short": StubEstimator([RowCountStatistic()])},
        ("plat",): {
            "long": StubEstimator([RowCountStatistic(), BinnedRowCountStatistic()])
        },
    }
    *rows_per_partition, num_binned_rows = groups.fit(estimators)["plat",]["long"][-1]
    assert sum(rows_per_partition) == num_binned_rows == 200
    assert np.count_nonzero(rows_per_partition) == min(
        spark.sparkContext.defaultParallelism, 8
    )


def test_bins_are_loaded_only_for_groups_that_need_them(groups):
    fitted = groups.fit(
        {
            ("obstacle",): {"tree": StubEstimator([BinnedRowCountStatistic()])},
            ("plat",): {"line": StubEstimator([RowCountStatistic()])},
        }
    )
    assert fitted["obstacle",]["tree"][0][-1] == 600
    assert fitted["plat",]["line"][0][-1] == 0
