"""Test that studies fitting many models on overlapping data cache each row only once."""

import pickle

import pytest

from furlong.learning import ablation, studies
from furlong.learning.training import TrainingSession
from furlong.plans.features import split_features
from furlong.queries import models
from furlong.sources.tables import read_table
from tests.brute_force import history_of


@pytest.fixture
def cached_lines(monkeypatch):
    line_ids = []
    original_pack_blocks = TrainingSession._pack_blocks

    def pack_blocks_spy(*args):
        blocks = original_pack_blocks(*args)
        line_ids.extend(
            line_id
            for row in blocks.collect()
            for line_id in pickle.loads(row.block).line_ids
        )
        return blocks

    monkeypatch.setattr(TrainingSession, "_pack_blocks", pack_blocks_spy)
    return line_ids


def test_ablation_caches_each_runner_once(spark, small_dir, cached_lines, monkeypatch):
    monkeypatch.setattr(ablation, "_SCORES_PER_TASK", 30)
    features_df = split_features(read_table(spark, small_dir, "runner_history"))
    result = ablation.evaluate_feature_ablation(
        features_df, "decisiontreeclassifier", ["none", "deferre"]
    ).toPandas()
    assert sorted(cached_lines) == list(
        history_of(small_dir).query("not held_out").line_id
    )
    assert result.n_test.sum() == 2 * history_of(small_dir).held_out.sum()


def test_learning_curve_caches_each_runner_once(spark, small_dir, cached_lines):
    result = models.learning_curve(spark, small_dir).toPandas()
    assert (
        len(cached_lines)
        == len(set(cached_lines))
        == result.query("step == 1").n_valid.sum()
        > 0
    )


def test_clustering_partition_count_scales_with_input_size(
    spark, small_dir, monkeypatch
):
    partition_counts = []
    original_kmeans_centres = studies._kmeans_centres

    def kmeans_centres_spy(vectors_df, num_clusters):
        partition_counts.append(vectors_df.rdd.getNumPartitions())
        return original_kmeans_centres(vectors_df, num_clusters)

    monkeypatch.setattr(studies, "_kmeans_centres", kmeans_centres_spy)
    monkeypatch.setattr(studies, "VECTORS_PER_TASK", 20)
    assert (
        0 < models.cluster_runners(spark, small_dir).count() <= 20 * partition_counts[0]
    )
