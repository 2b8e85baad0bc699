"""Compact and archive the append-only history to limit its cost."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch import schemas
from shelfwatch.operators.frames import exprs
from shelfwatch.operators.ranking import top_n_per_key
from shelfwatch.operators.timeline import following, previous, total_before
from shelfwatch.schemas import STATE_FIELDS
from shelfwatch.sources.files import scratch
from shelfwatch.sources.sinks import BatchLog
from shelfwatch.store.views import timeline_by_arrival


def compact_history(status: DataFrame) -> DataFrame:
    """Collapse each SKU's consecutive snapshots with equal prices and stock into one period row."""
    timeline = timeline_by_arrival(status)
    state_expr = f"struct({', '.join(STATE_FIELDS)})"
    with_neighbors = timeline.scan(
        timeline.shuffled(status.drop("run_id")),
        before=previous(f"struct(status_id, {state_expr} AS state)"),
        next_id=following("status_id"),
        row_no=total_before("1"),
    ).withColumn("opens", F.expr(f"before.state IS DISTINCT FROM {state_expr}"))
    # A period ends just before the next one starts, or at the SKU's last snapshot.
    period_boundaries = timeline.scan(
        with_neighbors.filter("opens OR next_id IS NULL"),
        closing=following("""struct(if(opens, before.status_id, status_id) AS last_id,
                      if(opens, row_no - 1, row_no) AS last_row_no,
                      if(opens, as_of, NULL) AS valid_to)"""),
    )
    return period_boundaries.filter("opens").selectExpr(
        "specs_id",
        "status_id AS first_status_id",
        "coalesce(closing.last_id, status_id) AS last_status_id",
        "coalesce(closing.last_row_no - row_no, 0) + 1 AS snapshots",
        *STATE_FIELDS,
        "as_of AS valid_from",
        "closing.valid_to",
    )


class TieredHistory:
    """The history split into an archive partitioned by day and a smaller live table."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        archive_schema = f"{schemas.STATUS}, snapshot_day date"
        self._archive = BatchLog(
            spark, f"{folder}/archive", archive_schema, ["snapshot_day"]
        )
        self._live = BatchLog(spark, f"{folder}/live", schemas.STATUS)

    def archive(self) -> DataFrame:
        """Read the archived snapshots."""
        return self._archive.read()

    def live(self) -> DataFrame:
        """Read the live table written by the last completed `split`."""
        return self._live.read(self._live.batches()[-1:])

    def split(self, status: DataFrame, retention_days: int = 30) -> None:
        """Archive snapshots older than the retention period and write the rest as the live table.

        Each SKU's latest two snapshots stay live regardless of age, since change detection needs
        them. The archive is written first and skips already archived rows, so an interruption
        between the writes loses no data and a retry creates no duplicates.
        """
        max_date = status.agg(F.to_date(F.max("as_of"))).first()[0]
        if max_date is None:
            return
        is_expired = (
            f"as_of < TIMESTAMP_NTZ '{max_date - dt.timedelta(days=retention_days)}'"
        )
        with scratch(self._spark) as materializer:
            latest_two = top_n_per_key(status, ["specs_id"], [F.desc("status_id")], 2)
            retained = materializer(latest_two.filter(is_expired))
            excluded_ids = retained.select("status_id").union(
                self.archive().select("status_id")
            )
            to_archive = status.filter(is_expired).join(
                excluded_ids, "status_id", "anti"
            )
            with_day = to_archive.withColumn("snapshot_day", F.to_date("as_of"))
            self._archive.append(
                with_day.repartitionByRange("snapshot_day", "status_id")
            )
            self._live.append(status.filter(f"NOT {is_expired}").unionByName(retained))

    def summary(self) -> DataFrame:
        """Return counts and id ranges per tier and day."""
        columns = ("status_id", "specs_id", "to_date(as_of) AS snapshot_day")
        return (
            self.archive()
            .selectExpr("'archive' AS tier", *columns)
            .union(self.live().selectExpr("'live' AS tier", *columns))
            .groupBy("tier", "snapshot_day")
            .agg(
                *exprs("count(*) AS snapshots", "count(DISTINCT specs_id) AS skus"),
                *exprs(
                    "min(status_id) AS min_status_id", "max(status_id) AS max_status_id"
                ),
            )
        )
