from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from ridgebeam import runtime
from ridgebeam.runtime import create_small_dataframe
from ridgebeam.sources.keyed_table import KeyedTable
from tests.support import assert_same_rows, plan_of

SCHEMA = "k int, version int, payload string"


def test_overwrite_replaces_table_and_retains_previous_version(spark, store):
    original_df = store.write("numbers", spark.range(3))
    store.write("numbers", spark.range(1))
    assert (store.read("numbers").count(), original_df.count()) == (1, 3)


def test_interrupted_write_is_not_committed(spark, store):
    with pytest.raises(InterruptedError), store.publish("numbers") as output_dir:
        spark.range(5).write.parquet(output_dir)
        raise InterruptedError
    assert store.names() == []
    with pytest.raises(FileNotFoundError, match="numbers"):
        store.read("numbers")
    assert store.write_once("numbers", lambda: spark.range(2)).count() == 2
    assert store.write_once("numbers", pytest.fail).count() == 2


def test_job_resumes_only_with_matching_settings(store):
    store.pin("grid", {"depth": (1, 2)})
    store.pin("grid", {"depth": (1, 2)})
    with pytest.raises(ValueError, match="other grid"):
        store.pin("grid", {"depth": (1, 3)})


@pytest.mark.parametrize("broadcast_rows", [0, 1000], ids=["shuffled", "broadcast"])
def test_upserts_are_idempotent_and_order_independent(
    spark, store, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("ridgebeam.sources.keyed_table.BROADCAST_ROWS", broadcast_rows)
    table = KeyedTable(store, "rows", SCHEMA, ("k",), ("version",), compact_after=3)
    assert table.read().isEmpty()
    newer_rows = [(1, 2, "new"), (1, 2, "new"), (None, 1, "keyless")]
    older_rows = [(1, 1, "old"), (2, 1, "only")]
    for changes in (newer_rows, older_rows, newer_rows, older_rows):
        table.upsert(create_small_dataframe(spark, changes, SCHEMA))
    assert_same_rows(
        table.read(), [(1, 2, "new"), (2, 1, "only"), (None, 1, "keyless")]
    )
    assert "Exchange" not in plan_of(table.read())

    table.upsert(
        create_small_dataframe(spark, [(2, 5, "later"), (1, 0, "stale")], SCHEMA)
    )
    assert_same_rows(
        table.read(), [(1, 2, "new"), (2, 5, "later"), (None, 1, "keyless")]
    )


def test_small_deltas_are_compacted_without_rewriting_large_base(spark, store):
    table = KeyedTable(store, "rows", SCHEMA, ("k",), ("version",), compact_after=3)
    base_df = spark.range(5000).selectExpr("int(id)", "0", "sha1(string(id))")
    table.replace(base_df.toDF("k", "version", "payload"))
    for version in range(1, 6):
        table.upsert(
            create_small_dataframe(
                spark, [(1, version, "hot"), (-version, 1, "new")], SCHEMA
            )
        )
    current_df = table.read()
    input_dirs = sorted({Path(path).parent.name for path in current_df.inputFiles()})
    assert (
        len(input_dirs) == 2 and input_dirs[0] == Path(store.versions("rows")[0]).name
    )
    expected = [(1, 5, "hot"), *((-version, 1, "new") for version in range(1, 6))]
    assert_same_rows(current_df.filter("version > 0"), expected)
    assert current_df.count() == 5005


def test_mixed_size_deltas_are_compacted_into_one_delta_directory(spark, store):
    table = KeyedTable(store, "rows", SCHEMA, ("k",), ("version",), compact_after=4)
    for version, row_count in enumerate((20_000, 4000, 1, 1, 1)):
        changes_df = spark.range(row_count).selectExpr(
            "int(id)", str(version), "sha1(string(id))"
        )
        table.upsert(changes_df.toDF("k", "version", "payload"))
    current_df = table.read()
    input_dirs = sorted({Path(path).parent.name for path in current_df.inputFiles()})
    assert (
        len(input_dirs) == 2 and input_dirs[0] == Path(store.versions("rows")[0]).name
    )
    assert_same_rows(
        current_df.groupBy("version").count(), [(0, 16_000), (1, 3999), (4, 1)]
    )


def test_directory_with_unknown_tag_is_read_as_regular_delta(spark, store):
    table = KeyedTable(store, "rows", SCHEMA, ("k",), ("version",))
    table.replace(
        create_small_dataframe(spark, [(1, 0, "old"), (2, 0, "base")], SCHEMA)
    )
    changes_df = table.upsert(create_small_dataframe(spark, [(1, 1, "new")], SCHEMA))
    with store.publish("rows", "-after1") as output_dir:
        changes_df.write.parquet(output_dir)
    assert_same_rows(table.read(), [(1, 1, "new"), (2, 0, "base")])


def make_stub_session(master, conf):
    """Create a stub Spark session with no checkpoint directory set."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_only_local_session_falls_back_to_temp_directory():
    configured_session = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert runtime.get_shared_folder(configured_session) == "hdfs:///shared"
    assert Path(runtime.get_shared_folder(make_stub_session("local[2]", {}))).is_dir()
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(make_stub_session("yarn", {}))
