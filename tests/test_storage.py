"""Tests for scratch storage, session settings and incremental tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from ordermill import storage
from ordermill.session import JOB_SETTINGS, map_concurrently, job_settings
from ordermill.sources.increments import IncrementalTable
from tests.samples import collect_sorted_rows, table


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_its_own_path(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    other_scratch = storage.Scratch(spark)
    with storage.Scratch(spark) as scratch:
        assert scratch.store(spark.range(3)).count() == 3
        assert Path(scratch.path).parent == checkpoint_dir
    assert not Path(scratch.path).exists()
    assert Path(other_scratch.path).exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_job_settings_preserve_overrides_and_restore_session_config(spark):
    session = spark.newSession()
    overridden_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    unset_key = "spark.sql.codegen.hugeMethodLimit"
    session.conf.set(overridden_key, "false")
    with job_settings(session):
        assert (session.conf.get(overridden_key), session.conf.get(unset_key)) == (
            "false",
            JOB_SETTINGS[unset_key],
        )
    assert (session.conf.get(overridden_key), session.conf.get(unset_key, None)) == (
        "false",
        None,
    )


def test_map_concurrently_waits_for_all_jobs_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        map_concurrently(
            spark,
            [0, 1, 2],
            lambda divisor: results.append(spark.range(2 // divisor).count()),
        )
    assert sorted(results) == [1, 2]


def test_incremental_append_is_idempotent_and_atomic(spark, tmp_path):
    target_table = IncrementalTable(
        spark, str(tmp_path / "a table"), {"k": "string", "v": "int"}
    )
    assert (
        collect_sorted_rows(target_table.read())
        == collect_sorted_rows(target_table.latest("k"))
        == collect_sorted_rows(target_table.newest())
        == []
    )

    target_table.append(table(spark, "k string, v int", [("a", 1), ("b", 1)]))
    changes_df = table(spark, "k string, v int", [("b", 2), ("c", 2)])
    with pytest.raises(Exception, match="lost"):
        target_table.append(changes_df.withColumn("v", F.raise_error("lost")), 1)
    assert target_table.next_number() == 1

    target_table.append(changes_df, 1)
    assert collect_sorted_rows(
        target_table.append(changes_df.withColumn("v", F.lit(9)), 1)
    ) == [("b", 2, 1), ("c", 2, 1)]
    target_table.append(table(spark, "k string, v int", [("c", None)]))
    assert collect_sorted_rows(target_table.latest("k")) == [
        ("a", 1, 0),
        ("b", 2, 1),
        ("c", None, 2),
    ]
    assert (
        target_table.read().count(),
        target_table.read(before=1).count(),
        target_table.newest().count(),
    ) == (5, 2, 1)
