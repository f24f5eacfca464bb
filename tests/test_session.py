"""Tests for intermediate data storage and parallel execution."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from fareloom.session import (
    SHARED_DIR_CONFIG_KEY,
    in_parallel,
    materialize,
    get_shared_dir,
)


def test_materialize_writes_to_configured_shared_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get(SHARED_DIR_CONFIG_KEY) in path for path in files
    )


def test_get_shared_dir_raises_when_not_configured_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=SHARED_DIR_CONFIG_KEY):
        get_shared_dir(cluster_session)


def test_in_parallel_preserves_result_order_and_propagates_errors(spark):
    assert in_parallel(spark, [spark.range(3).count, spark.range(1).count]) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        in_parallel(spark, [spark.range(3).count, lambda: 1 / 0])
