"""Tests that intermediate data is written to the directory shared by all executors."""

from __future__ import annotations

import pytest
from pyspark import SparkContext
from pyspark.sql.conf import RuntimeConfig

from payvigil.session import conf_set
from payvigil.sources.database import embedded_database
from payvigil.workspace import (
    IterationState,
    materialize,
    get_shared_folder,
    working_tables,
)


def patch_shared_folder(monkeypatch, folder):
    """Mock spark.checkpoint.dir, since it cannot be changed after the session starts."""
    original_get = RuntimeConfig.get
    monkeypatch.setattr(
        RuntimeConfig,
        "get",
        lambda conf, key, *args: (
            folder if key == "spark.checkpoint.dir" else original_get(conf, key, *args)
        ),
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark, monkeypatch, tmp_path):
    patch_shared_folder(monkeypatch, str(tmp_path))
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(file.startswith(tmp_path.as_uri()) for file in files)


def test_iteration_state_keeps_only_latest_step(spark, monkeypatch, tmp_path):
    patch_shared_folder(monkeypatch, str(tmp_path))
    state, df = IterationState(spark), spark.range(1)
    for _ in range(3):
        df = state.advance(df.union(df))
    assert df.count() == 8
    assert [folder.name for folder in tmp_path.rglob("step-*")] == ["step-3"]


def test_cluster_does_not_fall_back_to_local_storage(spark, monkeypatch):
    patch_shared_folder(monkeypatch, None)
    monkeypatch.setattr(SparkContext, "getCheckpointDir", lambda _: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(spark)
    with pytest.raises(RuntimeError, match="name a server"), embedded_database(spark):
        pass


def test_spark_conf_is_restored_after_error(spark):
    original_timezone = spark.conf.get("spark.sql.session.timeZone")
    overrides = {
        "spark.sql.session.timeZone": "Asia/Tokyo",
        "spark.payvigil.unused": "1",
    }
    with pytest.raises(KeyError), conf_set(spark, overrides):
        raise KeyError
    assert [spark.conf.get(key, None) for key in overrides] == [original_timezone, None]


def test_working_tables_are_deleted_on_context_exit(spark, tmp_path, monkeypatch):
    patch_shared_folder(monkeypatch, str(tmp_path))
    with working_tables(spark) as store:
        assert store(spark.range(3)).union(store(spark.range(4))).count() == 7
        assert list(tmp_path.rglob("*.parquet"))
    assert not list(tmp_path.rglob("*.parquet"))
