"""Tests for materialization to shared storage, caching and temporary session defaults."""

from contextlib import ExitStack

import pytest

from cellmeter import workspace
from cellmeter.session import default_settings


def test_materialize_writes_to_checkpoint_dir(spark):
    df = workspace.materialize(spark.range(10), "numbers")
    assert df.count() == 10
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file for file in df.inputFiles()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster(monkeypatch, spark):
    monkeypatch.setattr(
        type(spark.conf), "get", lambda _conf, _key, default=None: default
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.make_scratch_path(spark, "numbers")


def test_cached_df_is_unpersisted_on_error(spark):
    df = spark.range(10)
    with pytest.raises(InterruptedError), workspace.cached(df):
        assert df.storageLevel.useMemory
        raise InterruptedError
    assert not df.storageLevel.useMemory


def test_default_settings_apply_until_last_overlapping_context_exits(spark):
    key = "spark.sql.files.maxRecordsPerFile"
    with ExitStack() as first_context:
        first_context.enter_context(default_settings(spark, {key: "5"}))
        with default_settings(spark, {key: "5"}):
            first_context.close()
            assert spark.conf.get(key) == "5"
    assert spark.conf.get(key, None) is None
