"""Tests for idempotent writes, temporary directories and importing a fetcher's page folder."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from shelfwatch.operators.frames import local_frame
from shelfwatch.sources.files import (
    materialize,
    write_new_table,
    scratch,
    shared_folder,
    staging,
)
from shelfwatch.sources.page_folder import import_page_folder
from shelfwatch.sources.sinks import BatchLog, KeyedTable, RunTable, StreamLog
from shelfwatch.sources.tables import stream_table
from tests.support import timestamp_at, make_capture_frame, rows_of

SCHEMA = "run_id bigint, text string"


@pytest.fixture
def rows(spark):
    return lambda *values: local_frame(spark, values, SCHEMA)


def test_run_table_replaces_only_the_specified_runs(spark, tmp_path, rows):
    table = RunTable(spark, str(tmp_path / "table"), SCHEMA)
    assert (table.read().columns, table.read().count()) == (["run_id", "text"], 0)
    table.replace(rows((1, "a"), (2, "b"), (3, "c")), [1, 2, 3])
    table.replace(rows((2, "new")), [2, 3])
    assert rows_of(table.read()) == [(1, "a"), (2, "new")]


def test_batch_log_ignores_uncommitted_and_duplicate_batches(spark, tmp_path, rows):
    log = BatchLog(spark, str(tmp_path), SCHEMA, ["run_id"])
    log.append(rows((1, "a")))
    log.append(rows((2, "half written")))
    next(tmp_path.glob("batch=1/*/_SUCCESS")).unlink()
    assert rows_of(log.read()) == [(1, "a")]
    log.append(rows((2, "b")))
    log.append(rows((2, "again")), batch=1)
    log.append(rows())
    assert log.batches() == [0, 1, 2]
    assert rows_of(log.read()) == [(1, "a"), (2, "b")]
    assert rows_of(log.read([0, 9])) == [(1, "a")]


def test_stream_log_compaction_limits_directories_read(spark, tmp_path, rows):
    log = StreamLog(spark, f"{tmp_path}/log", SCHEMA, "run_id")
    for batch_id in range(100):
        log.append(rows((batch_id, "a")), batch_id)
        assert (
            len({Path(file).parent for file in log.read_before(batch_id).inputFiles()})
            <= 14
        )
    assert rows_of(log.read_before(73)) == [(batch_id, "a") for batch_id in range(73)]
    next(tmp_path.glob("log_merged/level=2/*/*/_SUCCESS")).unlink()
    reopened = StreamLog(spark, f"{tmp_path}/log", SCHEMA, "run_id")
    assert rows_of(reopened.read()) == [(batch_id, "a") for batch_id in range(100)]


def test_keyed_table_upserts_deletes_and_compacts(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["run_id"], compact_every=2)
    table.upsert(rows((1, "a"), (2, "b")), version=-1)
    table.upsert(rows((2, None), (3, "c")), version=5)
    table.upsert(rows((3, "repeat")), version=5)
    assert rows_of(table.read()) == [(1, "a"), (2, None), (3, "c")]
    table.revise(
        table.read().filter("run_id < 3"), rows((2, None), (4, "d")), version=6
    )
    assert all("/full/batch=6/" in path for path in table.read().inputFiles())
    table.upsert(rows((1, "back")), version=7)
    assert rows_of(table.read()) == [(1, "back"), (2, None), (3, "c"), (4, "d")]
    assert rows_of(table.read(before=7)) == [(2, None), (3, "c"), (4, "d")]
    assert rows_of(table.read(before=5)) == [(1, "a"), (2, "b")]


def test_write_new_table_fails_if_path_exists(tmp_path, rows):
    with pytest.raises(AnalysisException, match="already exists"):
        write_new_table(rows((1, "a")), str(tmp_path))


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark, rows):
    with scratch(spark) as checkpoint:
        path = Path(checkpoint(rows((1, "a"))).inputFiles()[0].removeprefix("file://"))
        assert (
            path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and path.exists()
        )
    assert not path.exists()


def test_staging_deletes_files_materialized_in_its_scope(spark, rows):
    with staging(spark):
        inside = materialize(rows((1, "a"))).inputFiles()
    outside = materialize(rows((1, "a"))).inputFiles()
    assert [Path(f[0].removeprefix("file://")).exists() for f in (inside, outside)] == [
        False,
        True,
    ]


def test_shared_folder_requires_checkpoint_dir_on_a_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=sc, conf={}))


def test_stream_table_preserves_run_id_partition_column(spark, tmp_path):
    captures = make_capture_frame(
        spark, {"html": "", "run_id": 7}, {"html": "", "run_id": 8}
    )
    write_new_table(captures, f"{tmp_path}/page_captures.parquet", "run_id")
    writer = stream_table(spark, str(tmp_path), "page_captures").writeStream
    writer = writer.option("checkpointLocation", f"{tmp_path}/progress").trigger(
        availableNow=True
    )
    writer.start(f"{tmp_path}/copy").awaitTermination()
    assert rows_of(
        spark.read.parquet(f"{tmp_path}/copy"), *captures.columns
    ) == rows_of(captures)


def test_page_folder_import_preserves_exact_bytes(spark, tmp_path):
    html = "\N{BYTE ORDER MARK}<p>残り\r\n3点</p>\r\n\n"
    fetches = [(1, " padded ", "2025-01-06T00:00:00.000001"), (2, "", None)]
    manifest_lines = [
        json.dumps(
            {
                "capture_id": n,
                "run_id": 7,
                "platform": "runway",
                "target": t,
                "as_of": as_of,
            }
        )
        for n, t, as_of in fetches * 2
    ]
    (tmp_path / "manifest").write_text("\n".join(manifest_lines))
    (tmp_path / "pages").mkdir()
    (tmp_path / "pages" / "1.html").write_bytes(html.encode())
    (tmp_path / "pages" / "unlisted.html").write_text("ignored")
    for _ in range(2):
        assert rows_of(
            import_page_folder(spark, str(tmp_path), str(tmp_path / "table"))
        ) == [
            (1, 7, "runway", " padded ", html, timestamp_at(microseconds=1)),
            (2, 7, "runway", "", None, None),
        ]
