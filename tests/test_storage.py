from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import lit, raise_error

from tasteloom.sources.storage import shared_folder, create_small_df
from tasteloom.sources.stored import StoredTable
from tests.support import collect_rows


def rows(spark, pairs):
    return create_small_df(spark, pairs, "id BIGINT, value STRING").coalesce(1)


def test_upserts_keep_latest_values_without_rewriting_large_snapshot(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), ["id"])
    table.replace(spark.range(5000).withColumn("value", lit("first")))
    snapshot = table.versions.current()
    table.upsert(rows(spark, [(1, "second"), (2, "second"), (-1, "second")]))
    table.upsert(rows(spark, [(2, None)]))

    assert table.versions.current()[:1] == snapshot
    result = collect_rows(StoredTable(spark, str(tmp_path)).read())
    assert len(result) == 5001
    changes = {1: "second", 2: None, -1: "second"}
    assert dict(result) == dict.fromkeys(range(5000), "first") | changes


def test_changes_larger_than_snapshot_trigger_compaction(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), ["id"])
    table.upsert(rows(spark, [(-1, "first")]))
    table.upsert(spark.range(5000).withColumn("value", lit("second")))
    (version,) = table.versions.current()
    assert spark.read.parquet(version.path).count() == 5001


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(rows(spark, [(1, "kept")]))
    with pytest.raises(Exception, match="no luck"):
        table.replace(
            spark.range(1).withColumn("value", raise_error("no luck").cast("string"))
        )
    assert collect_rows(table.read()) == [(1, "kept")]


def test_cleanup_removes_only_stale_versions_from_current_run(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not a version")
    StoredTable(spark, str(tmp_path)).replace(rows(spark, [(0, "earlier run")]))
    table = StoredTable(spark, str(tmp_path))
    for i in range(1, 5):
        table.replace(rows(spark, [(i, "this run")]))
    names = sorted(path.name[:10] for path in tmp_path.iterdir())
    assert names == ["0000000000", "0000000003", "0000000004", "notes.txt"]


def test_missing_table_or_upsert_keys_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, f"{tmp_path}/absent").read()
    with pytest.raises(ValueError, match="keys"):
        StoredTable(spark, str(tmp_path)).upsert(rows(spark, []))


def session_without_folder(master, configured_dir):
    session = Mock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = configured_dir
    return session


def test_uses_configured_checkpoint_dir():
    session = session_without_folder("yarn", "hdfs:///shared")
    shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_checkpoint_dir_falls_back_to_temp_dir_only_in_local_mode():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(session_without_folder("yarn", None))
    local_session = session_without_folder("local[2]", None)
    shared_folder(local_session)
    assert Path(*local_session.sparkContext.setCheckpointDir.call_args.args).is_dir()
