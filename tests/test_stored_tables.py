"""Test sinks, upsert and append tables, and the shared scratch directory."""

from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from storelens.runtime import staging
from storelens.sources.append_table import AppendTable
from storelens.sources.keyed_table import KeyedTable
from storelens.sources.sinks import write_table
from storelens.sources.tables import cast_to_schema, create_small_dataframe
from tests.builders import day, values
from tests.recording import get_physical_plans

SCHEMA = "store bigint, label string"


def rows(spark, *records):
    return create_small_dataframe(spark, records, SCHEMA)


def test_overwrite_removes_stale_partitions(spark, tmp_path):
    write_table(rows(spark, (1, "old")), str(tmp_path), partition_by=["store"])
    assert write_table(
        rows(spark, (2, "new")), str(tmp_path), partition_by=["store"]
    ).collect() == [(2, "new")]


def test_cast_to_schema_casts_declared_columns_and_preserves_extra_columns(spark):
    raw_df = create_small_dataframe(
        spark,
        [("7", 12, "x"), ("seven", 3, "y")],
        "store string, sales_amount int, till string",
    )
    typed_df = cast_to_schema(raw_df, "store_sales")
    assert typed_df.dtypes == [
        ("store", "bigint"),
        ("sales_amount", "double"),
        ("till", "string"),
    ]
    assert values(typed_df, "store", "till") == [(None, "y"), (7, "x")]


@pytest.mark.parametrize("snapshot_every", [1, 2, 16])
def test_upserts_insert_update_and_delete(spark, tmp_path, snapshot_every):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["store"], snapshot_every)
    assert table.read().isEmpty()
    table.upsert(rows(spark, (1, "a"), (2, "b"), (None, "c")), "first")
    table.upsert(rows(spark, (2, None), (3, "d"), (None, "e")), "second")
    table.upsert(
        create_small_dataframe(
            spark, [(1, None, True)], f"{SCHEMA}, is_deleted boolean"
        ),
        "third",
    )
    table.upsert(rows(spark, (3, "ignored")), "second")

    assert values(table.read(), "store", "label") == [(None, "e"), (2, None), (3, "d")]
    assert values(table.written_by("second"), "store") == [None, 2, 3]
    assert values(table.read(as_of="second"), "store") == [None, 1, 2, 3]
    assert values(
        table.read(matching=rows(spark, (None, ""), (1, "")).select("store")), "label"
    ) == ["e"]


def test_month_partitions_compact_independently_and_superseded_files_can_be_expired(
    spark, tmp_path
):
    schema = "sales_date date, label string"
    table = KeyedTable(
        spark,
        str(tmp_path),
        schema,
        ["sales_date"],
        snapshot_every=2,
        dated_by="sales_date",
    )
    loads = [
        [(day(0), "a"), (day(1), "b"), (day(40), "c"), (None, "d")],
        [(day(0), "e")],
        [(day(2), "f")],
    ]
    for load_index, records in enumerate(loads):
        table.upsert(
            create_small_dataframe(spark, records, schema), f"load-{load_index}"
        )

    superseded_dirs = [
        Path(urlparse(folder).path) for folder in table.superseded_folders()
    ]
    assert (
        len(superseded_dirs) == 2
        and len({folder.parent.name for folder in superseded_dirs}) == 1
    )
    assert not {
        Path(urlparse(file).path).parent for file in table.read().inputFiles()
    } & set(superseded_dirs)
    assert values(table.read(), "label") == ["b", "c", "d", "e", "f"]
    assert values(table.written_by("load-2"), "label") == ["f"]


@pytest.mark.parametrize(("limit", "is_broadcast"), [(6, True), (2, True), (1, False)])
def test_keys_are_broadcast_when_distinct_count_is_within_limit(
    spark, many_partitions, tmp_path, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(staging, "MAX_BROADCAST_ROWS", limit)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["store"])
    table.upsert(rows(spark, (1, "a"), (2, "b"), (None, "c")), "first")
    matched_df = table.read(
        matching=rows(spark, (None, ""), *[(1, "")] * 5).select("store")
    )
    assert ("Broadcast" in get_physical_plans([matched_df])) == is_broadcast
    assert values(matched_df, "label") == ["a", "c"]


def test_workspace_removes_intermediate_tables_and_preserves_result(spark):
    checkpoint_dir = Path(spark.conf.get(staging.CHECKPOINT_SETTING))
    with staging.workspace(spark, "inner") as materialize:
        result_df = staging.stage(materialize(rows(spark, (1, "a")), "step"), "result")
        assert list(checkpoint_dir.glob("storelens-inner-*"))
    assert not list(checkpoint_dir.glob("storelens-inner-*")) and result_df.count() == 1


def test_overlapping_workspaces_restore_config_only_after_last_exit(spark):
    config_key = "spark.sql.parquet.compression.codec"
    original_codec = spark.conf.get(config_key)
    with ExitStack() as stack:
        with staging.workspace(spark, "earlier"):
            stack.enter_context(staging.workspace(spark, "later"))
        assert spark.conf.get(config_key) == "zstd" != original_codec
    assert spark.conf.get(config_key) == original_codec


def test_uncommitted_upsert_is_not_visible_and_can_be_retried(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["store"])
    table.upsert(rows(spark, (1, "a")), "first")
    table.upsert(rows(spark, (1, "half")), "second")
    next(tmp_path.glob("*second/_SUCCESS")).unlink()
    assert values(table.read(), "label") == ["a"]
    table.upsert(rows(spark, (1, "whole")), "second")
    assert values(table.read(), "label") == ["whole"]


def test_append_is_idempotent_per_load_id(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    for load_id in ("first", "second", "first"):
        assert values(table.append(rows(spark, (1, load_id)), load_id), "label") == [
            load_id
        ]
    assert values(table.read(), "label") == ["first", "second"]
    assert values(table.read(without="second"), "label") == ["first"]


def test_rejects_path_traversal_in_load_id(spark, tmp_path):
    with pytest.raises(ValueError, match="load id"):
        KeyedTable(spark, str(tmp_path), SCHEMA, ["store"]).upsert(
            rows(spark), "../elsewhere"
        )
    with pytest.raises(ValueError, match="load id"):
        AppendTable(spark, str(tmp_path), SCHEMA).append(rows(spark), "../elsewhere")


def test_scratch_uses_checkpoint_dir_and_cleanup_preserves_other_runs(spark):
    checkpoint_dir = Path(spark.conf.get(staging.CHECKPOINT_SETTING))
    (checkpoint_dir / "storelens-of-another-run").mkdir()
    staging.stage(rows(spark, (1, "a")), "example")
    assert list(checkpoint_dir.glob("storelens-example-*"))
    staging.cleanup_scratch(spark)
    assert [path.name for path in checkpoint_dir.glob("storelens-*")] == [
        "storelens-of-another-run"
    ]


def mock_session_without_checkpoint_dir(master):
    return SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_local_mode_falls_back_to_single_temp_dir():
    [checkpoint_dir] = {
        staging.get_checkpoint_dir(mock_session_without_checkpoint_dir(master))
        for master in ("local", "local[8]")
    }
    assert Path(checkpoint_dir).is_dir()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        staging.get_checkpoint_dir(mock_session_without_checkpoint_dir(master))
