"""Tests for table storage and the shared work folder."""

import shutil
from itertools import count
from types import SimpleNamespace

import pytest

from shelfcast.sources.files import HadoopFolder
from shelfcast.sources.store import ArtifactBundle, Table, partition_by_product_bucket
from shelfcast.sources.tables import collect_bounded, create_small_dataframe
from shelfcast.sources.workspace import new_work_folder, get_checkpoint_folder
from tests.comparison import rows_of

SCHEMA = "stock_code string, units int"


def test_replace_exposes_only_latest_version_to_all_readers(spark, out_dir):
    table = Table(spark, out_dir)
    table.replace(spark.range(5))
    first_version = table.version()
    table.replace(spark.range(2))
    for df in (
        table.read(),
        spark.read.parquet(out_dir),
        spark.read.parquet(out_dir, recursiveFileLookup=True),
    ):
        assert rows_of(df) == [(0,), (1,)]
    assert table.version() != first_version


def test_failed_or_rejected_write_preserves_existing_rows(spark, out_dir):
    def fail_validation(_df):
        raise ValueError("refused")

    table = Table(spark, out_dir)
    table.replace(spark.range(1))
    with pytest.raises(Exception, match="disk on fire"):
        table.replace(
            spark.range(9).selectExpr(
                "IF(id = 8, raise_error('disk on fire'), id) AS id"
            )
        )
    with pytest.raises(ValueError, match="refused"):
        table.replace(spark.range(7), check=fail_validation)
    assert rows_of(table.read()) == [(0,)]
    table.replace(spark.range(3, 4))
    assert rows_of(table.read()) == [(3,)]


def create_keyed_table(spark, path, buckets=3):
    return Table(
        spark, path, SCHEMA, ["stock_code"], partition_by_product_bucket(buckets)
    )


def test_upserts_stay_idempotent_after_table_is_rewritten_and_copied(
    spark, out_dir, tmp_path
):
    table = create_keyed_table(spark, out_dir)
    expected = {}
    assert rows_of(table.read_or_empty()) == []
    for batch_index, rows in enumerate(
        [[], [("a", 1), ("b", 1)], [("b", 3), ("c", 3)], [], [("a", 5)]]
    ):
        table.apply(f"day-{batch_index}", create_small_dataframe(spark, rows, SCHEMA))
        table.apply("day-0", create_small_dataframe(spark, [("a", 99)], SCHEMA))
        expected.update(rows)
        assert rows_of(table.read()) == sorted(expected.items())
    table.replace(table.read())

    copied_table = create_keyed_table(
        spark, shutil.copytree(out_dir, tmp_path / "elsewhere" / "copy")
    )
    copied_table.apply("day-2", create_small_dataframe(spark, [("a", 99)], SCHEMA))
    with pytest.raises(ValueError, match="not partitioned"):
        create_keyed_table(spark, copied_table.path, buckets=4).partitions()
    assert copied_table.superseded() == []
    assert rows_of(
        spark.read.parquet(copied_table.path), "stock_code", "units"
    ) == sorted(expected.items())


@pytest.mark.parametrize("is_replaced", [False, True])
def test_crash_between_renames_causes_no_data_loss(
    spark, out_dir, monkeypatch, is_replaced
):
    table = create_keyed_table(spark, out_dir, buckets=2)
    original_move = HadoopFolder.move
    table.apply(
        "first", create_small_dataframe(spark, [(code, 0) for code in "abcdef"], SCHEMA)
    )
    for crash_at in range(1, 5):
        move_counter, rows = count(), [(code, crash_at) for code in "abcdef"]

        def move_or_crash(*args):
            if next(move_counter) == crash_at:
                raise KeyboardInterrupt
            original_move(*args)

        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(HadoopFolder, "move", move_or_crash)
            df = create_small_dataframe(spark, rows, SCHEMA)
            table.replace(df) if is_replaced else table.apply(f"next-{crash_at}", df)
        assert rows_of(table.read()) == rows
        assert (
            table.has_delivery("first")
            and table.has_delivery(f"next-{crash_at}") != is_replaced
        )


def test_batches_are_appended_when_table_has_no_key(spark, out_dir):
    table = Table(spark, out_dir, SCHEMA)
    for batch_id in ("first", "second", "first"):
        table.apply(batch_id, create_small_dataframe(spark, [("a", 1)], SCHEMA))
    assert rows_of(table.read()) == [("a", 1), ("a", 1)]


def test_rejects_path_traversal_in_batch_id(spark, out_dir):
    with pytest.raises(ValueError, match="named with"):
        Table(spark, out_dir).apply("../elsewhere", spark.range(1))


def test_artifact_bundle_loads_latest_files(spark, out_dir):
    bundle = ArtifactBundle(spark, out_dir)
    with pytest.raises(FileNotFoundError):
        bundle.load("a")
    bundle.save({"a": b"old"})
    bundle.save({"a": bytes(range(256)), "b": b""})
    assert bundle.load("a", "b") == [bytes(range(256)), b""]


def test_folder_listing_handles_special_characters(spark, tmp_path):
    folder = HadoopFolder(spark, str(tmp_path / "north, south é 5%"))
    assert folder.names() == []
    folder.write_all({"b,c": b"", "a": b""})
    assert folder.names() == ["a", "b,c"]


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rules")) == 3
    with pytest.raises(ValueError, match="more than 3 rules"):
        collect_bounded(spark.range(4), 3, "rules")


def test_work_folders_are_unique_and_under_checkpoint_dir(spark):
    first, second = (new_work_folder(spark, "job") for _ in range(2))
    assert first != second
    assert first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_requires_configured_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(cluster_session)


def test_upsert_anti_join_does_not_broadcast_batch(spark, out_dir, monkeypatch, capsys):
    table = Table(
        spark, out_dir, SCHEMA, ["stock_code"], partition_by_product_bucket(1)
    )
    original_write = Table._write
    table.apply("first", create_small_dataframe(spark, [("A", 1), ("B", 1)], SCHEMA))

    def explain_and_write(table, df, staging_dir):
        df.explain()
        original_write(table, df, staging_dir)

    monkeypatch.setattr(Table, "_write", explain_and_write)
    table.apply("second", create_small_dataframe(spark, [("B", 2), ("C", 2)], SCHEMA))
    plan = capsys.readouterr().out
    assert "LeftAnti" in plan and "Broadcast" not in plan
    assert rows_of(table.read()) == [("A", 1), ("B", 2), ("C", 2)]
