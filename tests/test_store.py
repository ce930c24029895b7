"""Test that table commits are atomic and idempotent."""

import pytest

from specworth.sources.files import Files
from specworth.sources.keyed_table import KeyedTable
from specworth.sources.store import AppendTable, OutOfOrderError, SnapshotTable
from tests.comparison import assert_rows_equal
from tests.samples import make_df
from tests.stops import stopped_at

SCHEMA = "name string, amount bigint"


@pytest.fixture
def rows(spark):
    return lambda *records: make_df(spark, records, SCHEMA).coalesce(1)


def test_snapshot_replace_is_atomic(spark, tmp_path, rows):
    table = SnapshotTable(spark, str(tmp_path))
    table.replace(rows(("a", 1)))
    prev_snapshot_df = table.read()
    with stopped_at("commit-"):
        table.replace(rows(("half", 0)))
    assert_rows_equal(table.read(), [("a", 1)])
    assert [path.name for path in tmp_path.iterdir()] == ["commit-00000000"]

    table.replace(rows(("b", 2)))
    assert_rows_equal(table.read(), [("b", 2)])
    assert_rows_equal(prev_snapshot_df, [("a", 1)])


def test_orphaned_staging_directory_is_ignored_and_preserved(spark, tmp_path, rows):
    rows(("stale", 9)).write.parquet(str(tmp_path / "_draft-0" / "content"))
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    table.append(rows(("a", 1)))
    assert_rows_equal(table.read(), [("a", 1)])
    assert (tmp_path / "_draft-0").exists()


def test_missing_table_reads_as_empty_only_with_schema(spark, tmp_path):
    empty_df = SnapshotTable(spark, str(tmp_path / "new"), SCHEMA).read()
    assert (empty_df.dtypes, empty_df.count()) == (
        [("name", "string"), ("amount", "bigint")],
        0,
    )
    with pytest.raises(FileNotFoundError):
        SnapshotTable(spark, str(tmp_path / "new")).read()


def test_append_is_idempotent_per_batch_id(spark, tmp_path, rows):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    for batch_id in (0, 0, 1):
        table.append(rows(("a", batch_id)), batch_id)
    assert_rows_equal(table.read(), [("a", 0), ("a", 1)])


def test_upsert_writes_only_incoming_rows(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["name"])
    table.upsert(rows(("a", 1), ("b", 2), (None, 3)))
    table.upsert(rows(("b", None), (None, 4), ("c", 5)))
    assert_rows_equal(table.read(), [("a", 1), ("b", None), ("c", 5), (None, 4)])
    assert_rows_equal(
        table.read(before=1, matching=rows((None, 0), ("c", 0))), [(None, 3)]
    )
    assert spark.read.parquet(table.folder(1)).count() == 3


def test_compaction_preserves_totals(spark, tmp_path, rows, monkeypatch):
    monkeypatch.setattr(KeyedTable, "FOLDED_FROM", 3)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["name"])
    for batch_id in (0, 1, 2, 3, 3, 4):
        table.add(rows((None, 1), (f"key {batch_id}", batch_id)), batch_id)
    assert_rows_equal(table.read(), [(None, 5), *((f"key {n}", n) for n in range(5))])
    commits_read = {file.split("/")[-2] for file in table.read().inputFiles()}
    assert commits_read == {"commit-00000003", "commit-00000004"}


@pytest.mark.usefixtures("as_if_large")
def test_inserts_with_one_update_scan_and_compact_only_one_key_range(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "FOLDED_FROM", 1)
    table = KeyedTable(spark, str(tmp_path), "id bigint, amount bigint", ["id"])
    table.upsert(spark.range(8000).selectExpr("id", "1L AS amount"))
    batch_df = make_df(
        spark, [(key, 2) for key in (17, *range(8000, 8100))], table.schema
    )

    matched_df = table.read(matching=batch_df)
    assert_rows_equal(matched_df, [(17, 1)])
    assert (len(matched_df.inputFiles()), len(table.read().inputFiles())) == (1, 8)

    table.upsert(batch_df)
    assert 101 < spark.read.parquet(table.folder(1)).count() < 2000
    assert_rows_equal(
        table.read().selectExpr("count(*)", "sum(amount)"), [(8100, 8201)]
    )


def test_out_of_order_commit_is_rejected(spark, tmp_path, rows):
    table = SnapshotTable(spark, str(tmp_path))
    table.replace(rows(("a", 1)), 5)
    with pytest.raises(OutOfOrderError):
        table.replace(rows(("b", 2)), 1)


def test_publish_does_not_overwrite_directory(spark, tmp_path):
    (tmp_path / "precious").mkdir()
    (tmp_path / "draft").write_text("new")
    fs = Files(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        fs.publish(f"{tmp_path}/draft", f"{tmp_path}/precious", replace=True)


@pytest.mark.parametrize(
    "file_system",
    ["fs.LocalFileSystem", "fs.RawLocalFileSystem", "hive.ql.io.ProxyLocalFileSystem"],
    ids=["plain", "joins files itself", "refuses to rename over a file"],
)
def test_part_files_are_concatenated_on_each_file_system(
    spark, tmp_path, configure, file_system
):
    configure("fs.file.impl", f"org.apache.hadoop.{file_system}")
    configure("fs.file.impl.disable.cache", "true")
    target = tmp_path / "whole.txt"
    target.write_text("earlier")
    fs = Files(spark, str(target))
    with fs.draft(str(target)) as staging_dir:
        for name, text in {
            "part-2": "ç\n",
            "part-0": "a\n",
            "part-1": "",
            "_SUCCESS": "x",
        }.items():
            fs.write_text(f"{staging_dir}/{name}", text)
        fs.publish(fs.join_parts(staging_dir), str(target), replace=True)
    assert target.read_text(encoding="utf-8") == "a\nç\n"
