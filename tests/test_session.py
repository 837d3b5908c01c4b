"""Tests for temporary session settings and parallel execution."""

import pytest

from celltrail.parallel import map_in_parallel, run_in_parallel
from celltrail.session import temporary_settings

SET = "spark.sql.shuffle.partitions"
UNSET = "spark.sql.files.maxRecordsPerFile"


def test_settings_are_restored_even_after_an_error(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(InterruptedError), temporary_settings(
        spark, {SET: "99", UNSET: "99"}
    ):
        assert (spark.conf.get(SET), spark.conf.get(UNSET)) == ("99", "99")
        raise InterruptedError
    assert spark.conf.getAll == original_conf


def test_existing_settings_take_precedence_without_override(spark):
    original_value = spark.conf.get(SET)
    with temporary_settings(spark, {SET: "99", UNSET: "99"}, override=False):
        assert (spark.conf.get(SET), spark.conf.get(UNSET)) == (original_value, "99")


def test_map_in_parallel_preserves_order_and_inherits_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "registry")
    try:
        results = map_in_parallel(
            spark, lambda item: (item, sc.getLocalProperty("team")), range(6)
        )
    finally:
        sc.setLocalProperty("team", None)
    assert results == [(item, "registry") for item in range(6)]


def test_run_in_parallel_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, lambda: 1, lambda: 1 / 0)
