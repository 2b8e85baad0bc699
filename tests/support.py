"""Test helpers for building small inputs and comparing results."""

import datetime as dt
import uuid
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfwatch import schemas
from shelfwatch.operators.frames import local_frame
from shelfwatch.sources.files import materialize
from shelfwatch.sources.tables import TABLE_SCHEMAS, StoreTables

START = dt.datetime(2025, 1, 6)
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
DERBY_TYPES = {"text_type": "CLOB", "key_type": "VARCHAR(8000)"}
ENRICHED_HISTORY_SQL = """
    FROM sku_status JOIN sku_specs USING (specs_id)
    JOIN (SELECT DISTINCT ON (platform_id, item_id) * FROM shop_items ORDER BY ALL)
    USING (platform_id, item_id)"""


def timestamp_at(hours=0, **kwargs):
    return START + dt.timedelta(hours=hours, **kwargs)


@contextmanager
def settings(spark, values):
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


@contextmanager
def stages_of(spark):
    """Yield a list that is populated on exit with metrics for each Spark stage run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    stages.extend(
        s for s in map(status_store.lastStageAttempt, stage_ids) if s.numCompleteTasks()
    )


def rows_of(frame, *columns):
    """Collect the DataFrame's rows as a sorted list of tuples."""
    return _sort_rows((frame.select(*columns) if columns else frame).collect())


def _sort_rows(rows):
    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    rows = [tuple(row) for row in rows]
    try:
        return sorted(rows)
    except TypeError:
        return sorted(rows, key=sort_key)


def assert_same_rows(frame, expected):
    """Assert that the rows are equal as multisets, within a floating-point tolerance."""
    actual = rows_of(frame)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_values = (
                pytest.approx(v, 1e-9, 1e-9) if isinstance(v, float) else v
                for v in expected_row
            )
            assert actual_row == tuple(
                approx_values
            ), f"got {actual_row}, wanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def connect_duckdb(data_dir):
    """Return a DuckDB connection with the tables in `data_dir` registered as views."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).to_view(name)
    return connection


def fetch_rows(data_dir, sql):
    return connect_duckdb(data_dir).sql(sql).fetchall()


def area_under_roc(labels, scores):
    ranks = scores.rank()
    return 0.5 + (ranks[labels].mean() - ranks[~labels].mean()) / len(ranks)


def assert_matches_sql(frame, sql, data_dir):
    expected = connect_duckdb(data_dir).sql(sql)
    assert frame.columns == expected.columns
    assert_same_rows(frame, expected.fetchall())


def records(data_dir, name):
    """Read a Parquet table as a list of objects with one attribute per column."""
    return [
        SimpleNamespace(**r)
        for r in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def write_input_file(folder, name, table: pa.Table):
    """Write a new Parquet part file to the table's directory and return its path."""
    table_dir = Path(folder, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    file_path = table_dir / f"part-{len(list(table_dir.iterdir())):04}.parquet"
    pq.write_table(table, file_path)
    return file_path


def new_database_url(spark):
    """Return the JDBC URL of a new in-memory Derby database in the driver JVM."""
    system = spark._jvm.java.lang.System
    system.setProperty("derby.stream.error.method", "java.io.Writer.nullWriter")
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


def _build_frame(spark, schema, get_defaults, rows):
    columns = schemas.column_names(schema)
    filled_rows = (
        {**get_defaults(row_number), **row} for row_number, row in enumerate(rows, 1)
    )
    return local_frame(
        spark, (tuple(row[name] for name in columns) for row in filled_rows), schema
    )


_STATE_DEFAULTS = {
    "original_price": None,
    "current_price": 1000.0,
    "inventory": None,
    "in_stock": True,
}
_ITEM_DEFAULTS = {
    "name": "Coat",
    "brand": "Acme",
    "currency": "JPY",
    "url": "https://shop.example/1",
}
_SKU_DEFAULTS = {
    "platform": "runway",
    "platform_id": 1,
    "item_id": "1",
    "color": "Red",
    "size": "M",
}


def make_status_frame(spark, *rows):
    """Build a DataFrame of snapshots. Rows default to SKU 1, one per run, an hour apart."""

    def get_defaults(n):
        return {
            "status_id": n,
            "specs_id": 1,
            "as_of": timestamp_at(n),
            "run_id": n,
            **_STATE_DEFAULTS,
        }

    return _build_frame(spark, schemas.STATUS, get_defaults, rows)


def make_observation_frame(spark, *rows):
    """Build a DataFrame of observations. Rows default to a single SKU in run 100."""

    def get_defaults(n):
        return {
            "obs_id": n,
            "run_id": 100,
            "as_of": timestamp_at(n),
            **_SKU_DEFAULTS,
            **_ITEM_DEFAULTS,
            **_STATE_DEFAULTS,
        }

    return _build_frame(spark, schemas.OBSERVATIONS, get_defaults, rows)


def make_capture_frame(spark, *rows):
    """Build a DataFrame of captures. Rows default to Runway item 1 in run 100."""

    def get_defaults(n):
        return {
            "capture_id": n,
            "run_id": 100,
            "platform": "runway",
            "target": "1",
            "as_of": timestamp_at(n),
        }

    return _build_frame(spark, schemas.CAPTURES, get_defaults, rows)


def make_small_store(spark, status=(), specs=({},), items=({},)):
    """Build a store with two platforms and, by default, one item with one SKU."""
    return StoreTables(
        local_frame(spark, [(1, "runway"), (2, "zozotown")], schemas.PLATFORMS),
        _build_frame(
            spark, schemas.ITEMS, lambda _: {**_SKU_DEFAULTS, **_ITEM_DEFAULTS}, items
        ),
        _build_frame(
            spark, schemas.SPECS, lambda n: {"specs_id": n, **_SKU_DEFAULTS}, specs
        ),
        make_status_frame(spark, *status),
    )


def make_file_backed_store(spark, skus, runs):
    """Build a store with file-backed history: one snapshot per SKU per run, at increasing prices."""
    status_df = spark.range(skus * runs).selectExpr(
        "id + 1 AS status_id",
        f"id % {skus} + 1 AS specs_id",
        "double(NULL) AS original_price",
        f"1000D + id div {skus} AS current_price",
        "int(NULL) AS inventory",
        "true AS in_stock",
        f"timestampadd(HOUR, id div {skus}, TIMESTAMP_NTZ '{START}') AS as_of",
        f"id div {skus} + 1 AS run_id",
    )
    specs = [{"size": str(n)} for n in range(skus)]
    return make_small_store(spark, specs=specs)._replace(status=materialize(status_df))


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(owner, method, when=lambda *args: True):
    """Inject a failure before the `owner.method` call matching `when`; assert the block raises."""
    original = getattr(owner, method)

    def fail_or_call(*args, **kwargs):
        if when(*args):
            raise SimulatedJobFailure("stopped for the test")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, fail_or_call)
        with pytest.raises(Exception, match="stopped for the test"):
            yield
