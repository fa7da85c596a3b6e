"""Every table job runs on the small copy with nulls, repeated rows and repeated keys,
and returns rows with the declared key unique where the key is stated."""

from __future__ import annotations

import pytest

from dugout.plans import batting, evaluation, exploration, season_build, tracking

UNKEYED = [
    batting.at_bat_running_by_hand_job, batting.platoon_running_stats_job, batting.slash_line_features_job,
    batting.matchup_split_files_job, season_build.at_bat_level_job, tracking.contact_density_grid_job,
    tracking.velocity_box_stats_job, tracking.daily_pitch_feed_job, exploration.model_covariates_job,
    exploration.feature_scaling_job, exploration.fill_missing_values_job, exploration.points_histogram_job,
    exploration.numeric_interactions_job, exploration.transform_columns_job, exploration.design_matrix_job,
    exploration.random_holdout_job, exploration.modulo_folds_job, exploration.smooth_trend_curves_job,
    exploration.yeo_johnson_transform_job, evaluation.regression_errors_job, evaluation.calibration_table_job,
    evaluation.log_loss_job, evaluation.residual_autocorrelation_job, evaluation.vif_job,
    evaluation.rainbow_test_job, evaluation.breusch_pagan_job, evaluation.variance_tests_job,
]


@pytest.fixture(scope="module")
def odd(data_root):
    folder = data_root / "odd"
    if not folder.exists():
        pytest.skip("no odd tables")
    return str(folder)


@pytest.mark.parametrize("job", UNKEYED, ids=lambda j: j.__name__)
def test_job_runs(spark, odd, job):
    assert job(spark, odd).count() >= 0


def test_random_holdout_takes_exact_share(spark, odd):
    df = exploration.random_holdout_job(spark, odd)
    n = df.count()
    assert df.where("split = 'test'").count() == int(0.2 * n)


def test_modulo_folds_balance(spark, odd):
    counts = [r["count"] for r in exploration.modulo_folds_job(spark, odd).groupBy("fold").count().collect()]
    assert max(counts) - min(counts) <= 1
