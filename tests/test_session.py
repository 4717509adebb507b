"""Session helpers: shared folders and recommended settings."""

from __future__ import annotations

from provider_analytics.session import RECOMMENDED_CONF, checkpoint_root, output_path, scratch_path


def test_scratch_paths_are_new_and_output_paths_fixed(spark):
    root = checkpoint_root(spark)
    a, b = scratch_path(spark, "job"), scratch_path(spark, "job")
    assert a != b and a.startswith(root + "/job-") and b.startswith(root + "/job-")
    assert output_path(spark, "reports") == output_path(spark, "reports") == f"{root}/reports"


def test_recommended_settings_keep_adaptive_execution_on():
    assert RECOMMENDED_CONF["spark.sql.adaptive.enabled"] == "true"
    assert RECOMMENDED_CONF["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert RECOMMENDED_CONF["spark.ui.enabled"] == "false"
