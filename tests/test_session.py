"""Tests for scoped Spark settings and concurrent jobs."""

import pytest

from lapwise.session import default_settings, run_concurrently
from tests.support import settings

CONFIG_KEY = "spark.sql.files.openCostInBytes"


def test_default_persists_until_last_overlapping_context_exits(spark):
    first, second = (default_settings(spark, {CONFIG_KEY: "7"}) for _ in range(2))
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(CONFIG_KEY) == "7"
    assert spark.conf.get(CONFIG_KEY, None) is None


def test_explicit_session_setting_overrides_default(spark):
    with settings(spark, {CONFIG_KEY: "9"}):
        with default_settings(spark, {CONFIG_KEY: "7"}):
            assert spark.conf.get(CONFIG_KEY) == "9"
        assert spark.conf.get(CONFIG_KEY) == "9"


def test_job_error_is_raised_after_remaining_jobs_complete(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda divisor: results.append(1 / divisor), range(20))
    assert len(results) == 19
