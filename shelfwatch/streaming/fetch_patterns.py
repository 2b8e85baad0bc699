"""Detect targets that are fetched too often or are no longer fetched.

Both jobs sessionise fetches into spans separated by an inactivity gap. Spans are stored in
a table and merged with each batch, so a late capture can extend one span or merge two.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.times import hours
from shelfwatch.operators.frames import union_all
from shelfwatch.operators.spans import merge_spans
from shelfwatch.schemas import TARGET_KEY
from shelfwatch.sources.files import Materializer, scratch
from shelfwatch.sources.sinks import BatchLog, KeyedTable
from shelfwatch.streaming.base import StreamDeduplicator, StreamJob

SPANS = (
    "platform string, target string, started_at timestamp_ntz, ended_at timestamp_ntz"
)
BURSTS = f"{SPANS}, captures bigint, failed bigint"
NOTICES = "platform string, target string, last_success timestamp_ntz, resumed_at timestamp_ntz"
_SPAN_KEY = [*TARGET_KEY, "started_at"]
_AS_SPAN = (*TARGET_KEY, "as_of AS started_at", "as_of AS ended_at")


def _upsert_spans(
    table: KeyedTable,
    spans: DataFrame,
    batch_id: int,
    gap_minutes: int,
    sum_columns: Sequence[str] = (),
) -> None:
    targets = spans.select(*TARGET_KEY).distinct()
    stored = table.read(before=batch_id).join(targets, TARGET_KEY, "semi")
    merged = merge_spans(
        stored.unionByName(spans), TARGET_KEY, gap_minutes, sum_columns
    )
    with scratch(spans.sparkSession) as materializer:
        table.revise(stored, materializer(merged), batch_id)


class PollingBursts(StreamJob):
    """Detects bursts of fetches of one target, each within `gap_minutes` of the previous fetch."""

    source = "page_captures"

    def __init__(self, spark: SparkSession, folder: str, gap_minutes: int = 30):
        super().__init__(spark, folder)
        self._gap_minutes = gap_minutes
        self._deliveries = StreamDeduplicator(
            spark, f"{folder}/deliveries", "capture_id"
        )
        self._bursts = KeyedTable(spark, f"{folder}/bursts", BURSTS, _SPAN_KEY)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter("as_of IS NOT NULL").selectExpr(
            "capture_id", *_AS_SPAN, "1L AS captures", "bigint(html IS NULL) AS failed"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with scratch(self._spark) as materializer:
            spans = self._deliveries.first_time(batch, batch_id, materializer).drop(
                "capture_id"
            )
            _upsert_spans(
                self._bursts, spans, batch_id, self._gap_minutes, ["captures", "failed"]
            )

    def result(self) -> DataFrame:
        # Single-fetch spans stay in the table because a late capture may still extend them.
        return self._bursts.read().filter("captures > 1")


class SilentTargets(StreamJob):
    """Maintains a notice for each gap of more than `silent_hours` after a successful fetch.

    The clock is the maximum `as_of` seen so far. A notice is open while `resumed_at` is null.
    """

    source = "page_captures"

    def __init__(self, spark: SparkSession, folder: str, silent_hours: int = 36):
        super().__init__(spark, folder)
        self._silent_hours = silent_hours
        self._clock = BatchLog(spark, f"{folder}/clock", "time timestamp_ntz")
        self._healthy = KeyedTable(spark, f"{folder}/healthy_spans", SPANS, _SPAN_KEY)
        self._notices = KeyedTable(
            spark, f"{folder}/notices", NOTICES, [*TARGET_KEY, "last_success"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter("as_of IS NOT NULL").selectExpr(
            *_AS_SPAN, "html != '' AS succeeded"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with scratch(self._spark) as materializer:
            fetches = materializer(batch)
            event_times = self._clock.read([batch_id - 1]).union(
                fetches.select("ended_at")
            )
            self._clock.append(event_times.agg(F.expr("max(time) AS time")), batch_id)
            successes = fetches.filter("succeeded").drop("succeeded")
            _upsert_spans(self._healthy, successes, batch_id, 60 * self._silent_hours)
            self._revise_notices(successes, batch_id, materializer)

    def _revise_notices(
        self, successes: DataFrame, batch_id: int, materializer: Materializer
    ) -> None:
        """Update notices for newly successful or newly overdue targets; no others can change."""
        was_overdue = self._overdue(batch_id - 1)
        is_overdue = self._overdue(batch_id)
        newly_overdue = self._healthy.versions().filter(is_overdue & ~was_overdue)
        targets = materializer(
            union_all([successes, newly_overdue]).select(*TARGET_KEY).distinct()
        )
        next_start = (
            "lead(started_at) OVER (PARTITION BY platform, target ORDER BY started_at)"
        )
        notices = (
            self._healthy.read()
            .join(targets, TARGET_KEY, "semi")
            .withColumn("resumed_at", F.expr(next_start))
            .filter(F.isnotnull("resumed_at") | is_overdue)
            .selectExpr(*TARGET_KEY, "ended_at AS last_success", "resumed_at")
        )
        stored = self._notices.read(before=batch_id).join(targets, TARGET_KEY, "semi")
        self._notices.revise(stored, notices, batch_id)

    def _overdue(self, batch_id: int) -> Column:
        """Return a predicate for spans that ended over `silent_hours` before the batch's clock."""
        clock = self._clock.read([batch_id]).dropna().first()
        if clock is None:
            return F.lit(False)
        now = F.expr(f"TIMESTAMP_NTZ '{clock.time}'")
        return F.col("ended_at") < now - hours(self._silent_hours)

    def result(self) -> DataFrame:
        return self._notices.read()
