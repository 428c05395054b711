"""Test output tables, input readers and scratch directories."""

import json
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error

from postroom.scratch import materialize, new_scratch_path, workspace
from postroom.session import run_concurrently
from postroom.sources.inputs import FAILURES
from postroom.sources.ledgers import MergeOnReadTable
from postroom.sources.tables import Table, batch_label
from tests.rows import assert_same_rows


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(values, "part string, number int")


@pytest.fixture(params=["parquet", "json"])
def open_table(request, spark, tmp_path):
    return lambda: Table(
        spark,
        str(tmp_path),
        split_by=("folder", col("part")),
        file_format=request.param,
    )


def test_partitions_are_read_and_overwritten_independently(open_table, rows):
    open_table().replace(rows(("a/b", 1), ("007", 2), ("c", 3))).append(
        rows(("007", 4))
    )
    open_table().replace_parts(["a/b", "c"], rows(("a/b", 5)))
    assert open_table().parts() == {"a/b", "007"}
    assert_same_rows(open_table().read(), [("a/b", 5), ("007", 2), ("007", 4)])
    assert_same_rows(open_table().read(["007"]), [("007", 2), ("007", 4)])
    assert_same_rows(open_table().read(["c"]), [])


def test_labelled_write_is_idempotent(open_table, rows):
    for _ in range(2):
        open_table().append(rows(("a", 1)), label="2025-03-10")
    assert_same_rows(open_table().read(), [("a", 1)])


def test_failed_or_uncommitted_write_leaves_table_unchanged(open_table, rows):
    open_table().replace(rows(("a", 1)))
    with pytest.raises(PySparkException):
        open_table().replace(
            rows(("a", 2)).withColumn("number", raise_error(col("part")).cast("int"))
        )
    with pytest.raises(ZeroDivisionError):
        open_table().replace_after(lambda: 1 / 0, rows(("a", 3)), label="never")
    assert_same_rows(open_table().read(), [("a", 1)])


def test_overwrite_retires_old_data_files_and_preserves_unmanaged_files(
    open_table, rows, tmp_path
):
    open_table().replace(rows(("a", 1)))
    old_files = {file.name for file in tmp_path.glob("folder=a/write-*")}
    (tmp_path / "folder=a/notes.txt").write_text("mine")
    assert_same_rows(open_table().replace(rows(("a", 2))).read(), [("a", 2)])
    assert old_files and old_files == {
        file.name for file in tmp_path.glob("_retired/folder=a/write-*")
    }
    assert (tmp_path / "folder=a/notes.txt").read_text() == "mine"


def test_native_reader_sees_no_duplicates_and_history_is_pruned(
    spark, open_table, rows, tmp_path
):
    table = open_table()
    for batch in [0, 1, 2, 2, 1]:
        table.replace_parts(
            ["a"], rows(("a", batch), ("b", batch)), batch_label("stream", batch)
        )
    actual_df = (
        spark.read.format(table.file_format)
        .load(str(tmp_path))
        .select("part", "number")
    )
    assert_same_rows(actual_df, [("a", 2), ("b", 0), ("b", 1), ("b", 2)])
    assert table.labels() == ["stream"]
    assert len(list(tmp_path.glob("_state*"))) == 2 and not list(tmp_path.glob("_*/*"))


def test_write_interrupted_during_file_moves_is_recovered(
    open_table, rows, monkeypatch
):
    open_table().replace(rows(("a", 1), ("b", 2)))
    table = open_table()
    moves = iter([table._move] * 3)
    monkeypatch.setattr(table, "_move", lambda *paths: next(moves)(*paths))
    with pytest.raises(StopIteration):
        table.replace(rows(("a", 3), ("c", 4)), label="once")
    assert_same_rows(
        open_table().replace(rows(), label="once").read(), [("a", 3), ("c", 4)]
    )


def test_merge_on_read_table_appends_only_changes_and_reads_latest_versions(
    spark, tmp_path
):
    def make_files_df(*values):
        return spark.createDataFrame(values, "name string, version int, content binary")

    table = MergeOnReadTable(
        Table(spark, str(tmp_path), ("folder", lit("all"))),
        ["name"],
        payload=["content"],
    )
    old = [("same", 1, b"s"), (None, 1, b"z"), ("gone", 1, b"g")]
    new = [("same", 1, b"s"), (None, 2, b"a")]
    table.change(None, make_files_df(*old))
    for _ in range(2):
        table.change(
            make_files_df(*old).drop("content"), make_files_df(*new), label="once"
        )
    changes = [(None, 2, b"a", False, 1), ("gone", 1, None, True, 1)]
    assert_same_rows(
        spark.read.parquet(str(tmp_path)).drop("folder"),
        [(*row, False, 0) for row in old] + changes,
    )
    assert_same_rows(table.read(), new)
    table.change(None, make_files_df(old[2]))
    table.drop_history(["all"])
    assert_same_rows(
        spark.read.parquet(str(tmp_path)).select("name", "version", "content"),
        [*new, old[2]],
    )


def test_reading_unwritten_table_raises_file_not_found(open_table):
    with pytest.raises(FileNotFoundError):
        open_table().read()


def test_input_reader_supports_json_lines(spark, tmp_path):
    path = tmp_path / "failures.jsonl"
    path.write_text(json.dumps({"conn_id": "c1", "relay_id": "007", "seq": 5}))
    assert_same_rows(FAILURES.read(spark, str(path)), [("007", 5, "c1")])


def test_malformed_json_lines_are_quarantined_or_fail_the_read(spark, tmp_path):
    path = tmp_path / "failures.jsonl"
    malformed_lines = ['{"relay_id": "r0", "se', '{"relay_id": "r0"}']
    path.write_text(
        "\n".join(
            [
                *malformed_lines,
                "",
                json.dumps({"conn_id": "c1", "relay_id": "007", "seq": 5}),
            ]
        )
    )
    assert_same_rows(FAILURES.read(spark, str(path), str(tmp_path)), [("007", 5, "c1")])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/torn_failures"),
        [(line,) for line in malformed_lines],
    )
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        FAILURES.read(spark, str(path)).collect()


def test_scratch_paths_are_under_shared_checkpoint_dir(spark):
    assert new_scratch_path(spark, "anything").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_workspace_cleans_up_only_its_own_materialized_files(spark):
    def materialize_file():
        return Path(materialize(spark.range(1)).inputFiles()[0].removeprefix("file://"))

    external_file = materialize_file()
    with workspace(spark):
        workspace_files = run_concurrently(spark, materialize_file, materialize_file)
    assert [file.exists() for file in (external_file, *workspace_files)] == [
        True,
        False,
        False,
    ]
