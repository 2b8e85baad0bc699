"""The monitoring pipeline: parse and validate captures, load the store, write alerts and outbox.

Several runs can be batched into one pass, which produces the same rows as processing them
sequentially but reads the store only once. Every step is idempotent, and a run is marked finished
only after all steps complete, so an interrupted job can simply be restarted.
"""

from collections.abc import Callable, Collection, Mapping
from functools import reduce
from itertools import batched
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfwatch import schemas
from shelfwatch.alerts.detection import ALERT, alerts_of_new_runs
from shelfwatch.alerts.digest import OUTBOX, Mail, run_messages
from shelfwatch.operators.frames import exprs, local_frame, union_all
from shelfwatch.operators.skew import (
    to_single_partition,
    is_broadcastable,
    join_dimension,
)
from shelfwatch.pages.quarantine import REJECTS
from shelfwatch.pages.reading import ReadPages, read_pages
from shelfwatch.pages.shops import ALL_PLATFORMS, BUILT_IN, Shops
from shelfwatch.schemas import TARGET_KEY
from shelfwatch.sources.files import Materializer, scratch
from shelfwatch.sources.sinks import (
    BatchLog,
    KeyedTable,
    RunTable,
    StreamLog,
    distinct_runs,
    filter_new_rows,
)
from shelfwatch.store.base import Store
from shelfwatch.store.loading import plan_load
from shelfwatch.store.views import latest_snapshots
from shelfwatch.watching.lists import watched_targets

RUNS_PER_PASS = 8

_LOAD_COUNTS = (
    "pages_loaded pages_rejected targets_missing new_items new_skus snapshots".split()
)
_ALERT_COUNTS = ["alerts", "messages"]
_COUNTED_TABLES = {"items": "new_items", "specs": "new_skus", "status": "snapshots"}


class Monitor:
    """Processes monitoring runs against a store and maintains its own tables under `folder`.

    `rejects`, `alerts` and `outbox` hold each run's results. Up to `runs_per_pass` pending runs
    are processed together; a lower value means less reprocessing after an interruption.
    """

    def __init__(
        self,
        store: Store,
        folder: str,
        shops: Shops = BUILT_IN,
        mail: Mail = Mail(),
        runs_per_pass: int = RUNS_PER_PASS,
    ):
        spark = self._spark = store.spark
        self._store = store
        self._folder = folder
        self._shops = shops
        self._mail = mail
        self._runs_per_pass = runs_per_pass
        self.rejects = RunTable(spark, f"{folder}/rejects", REJECTS)
        self.alerts = RunTable(
            spark, f"{folder}/alerts", f"run_id bigint, specs_id bigint, {ALERT}"
        )
        self.outbox = RunTable(spark, f"{folder}/outbox", OUTBOX)
        self.stragglers = StreamLog(
            spark, f"{folder}/stragglers", schemas.CAPTURES, "capture_id"
        )
        self._started = _RunMetrics(spark, f"{folder}/started_runs", _LOAD_COUNTS)
        self._finished = _RunMetrics(spark, f"{folder}/finished_runs", _ALERT_COUNTS)
        self._latest = KeyedTable(
            spark, f"{folder}/latest_snapshots", schemas.STATUS, ["specs_id"]
        )

    def run(
        self,
        run_id: int,
        choice: str,
        watch_lists: DataFrame,
        captures: DataFrame,
        runs: DataFrame,
    ) -> DataFrame:
        """Process one run for a platform or `all`, unless it is finished, and return its alerts."""
        platforms = self._shops.choose(choice).names
        if self._unfinished([run_id]):
            self._perform(
                {run_id: platforms}, captures, runs, watched_targets(watch_lists)
            )
        return self.alerts.read().filter(F.col("run_id") == run_id).drop("run_id")

    def catch_up(
        self, watch_lists: DataFrame, captures: DataFrame, runs: DataFrame
    ) -> DataFrame:
        """Process all unfinished runs in `captures` in order and return the `report`."""
        pending = self._unfinished(distinct_runs(captures))
        pending_runs = runs.filter(F.col("run_id").isin(pending)).select(
            "run_id", "platform_choice"
        )
        choices = dict(pending_runs.collect())
        for run_ids in batched(pending, self._runs_per_pass):
            platforms_by_run = {
                run_id: self._shops.choose(choices.get(run_id, ALL_PLATFORMS)).names
                for run_id in run_ids
            }
            self._perform(
                platforms_by_run, captures, runs, watched_targets(watch_lists)
            )
        return self.report()

    def follow(
        self,
        captures: DataFrame,
        read_captures: Callable[[], DataFrame],
        read_runs: Callable[[], DataFrame],
    ) -> DataStreamWriter:
        """Return a writer that processes the runs in a capture stream, ignoring watch lists.

        Runs must arrive complete and in order, but may span micro-batches: a micro-batch only
        sets the high-water mark, and its runs are read in full from `read_captures`, the stream's
        source table. The captures and runs tables keep growing, so both are re-read for each batch.

        Duplicate deliveries are ignored. A new capture that arrives after its run has finished is
        written to `stragglers` so that it can be resubmitted with a later run.
        """
        accepted = RunTable(
            self._spark, f"{self._folder}/taken", "run_id bigint, capture_id bigint"
        )

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            run_id = F.col("run_id")
            batch_runs = distinct_runs(batch)
            last_finished = self._finished.runs()[-1:]
            past_runs = [
                run for run in batch_runs if last_finished and run <= last_finished[0]
            ]
            seen_captures = accepted.read().filter(run_id.isin(past_runs))
            late = filter_new_rows(
                batch.filter(run_id.isin(past_runs)), seen_captures, "capture_id"
            )
            self.stragglers.append(late.dropDuplicates(["capture_id"]), batch_id)
            if past_runs == batch_runs:
                return
            pending = read_captures().filter(run_id <= batch_runs[-1])
            pending = (
                pending.filter(run_id > last_finished[0]) if last_finished else pending
            )
            for run_ids in batched(distinct_runs(pending), self._runs_per_pass):
                pages = self._take(pending, run_ids, accepted)
                self._perform(
                    dict.fromkeys(run_ids, self._shops.names), pages, read_runs(), None
                )

        writer = captures.writeStream.option(
            "checkpointLocation", f"{self._folder}/checkpoint"
        )
        return writer.foreachBatch(process_batch)

    def report(self) -> DataFrame:
        """Return the load, reject, insert and alert counts for each finished run."""
        return self._started.read().join(self._finished.read(), "run_id")

    def _take(
        self, captures: DataFrame, run_ids: Collection[int], accepted: RunTable
    ) -> DataFrame:
        """Record the runs' capture IDs in `accepted` and return those captures.

        A run that has already started loading accepts no new captures.
        """
        resumed_runs = set(self._started.runs()).intersection(run_ids)
        new_runs = set(run_ids).difference(resumed_runs)
        new_captures = captures.filter(F.col("run_id").isin(new_runs))
        accepted.replace(
            new_captures.select("run_id", "capture_id").distinct(), new_runs
        )
        replayed, recorded = (
            df.filter(F.col("run_id").isin(resumed_runs))
            for df in (captures, accepted.read())
        )
        return new_captures.unionByName(replayed.join(recorded, "capture_id", "semi"))

    def _unfinished(self, run_ids: list[int]) -> list[int]:
        return sorted(set(run_ids).difference(self._finished.runs()))

    def _require_next_in_line(self, run_ids: list[int]) -> None:
        finished = self._finished.runs()
        if finished and run_ids[0] < finished[-1]:
            raise ValueError(
                f"run {run_ids[0]} is older than the finished run {finished[-1]}"
            )
        interrupted = set(self._started.runs()).difference(finished, run_ids)
        if interrupted and min(interrupted) < run_ids[-1]:
            raise ValueError(
                f"run {min(interrupted)} was stopped and must be finished first"
            )

    def _perform(
        self,
        platforms_by_run: Mapping[int, list[str]],
        captures: DataFrame,
        runs: DataFrame,
        targets: DataFrame | None,
    ) -> None:
        """Process the runs in one pass, each filtered to its platforms and optional `targets`."""
        run_ids = sorted(platforms_by_run)
        self._require_next_in_line(run_ids)
        self._store.create()
        with scratch(self._spark) as materialize:
            parsed, missing = self._read(
                platforms_by_run, captures, runs, targets, materialize
            )
            self.rejects.replace(union_all([parsed.rejects, missing]), run_ids)
            self._load(run_ids, parsed, missing, materialize)
        self._announce(run_ids)

    def _read(
        self,
        platforms_by_run: Mapping[int, list[str]],
        captures: DataFrame,
        runs: DataFrame,
        targets: DataFrame | None,
        materialize: Materializer,
    ) -> tuple[ReadPages, DataFrame]:
        """Return the parsed pages and a reject row for each target that a run did not capture."""
        run_id = F.col("run_id")
        platform = F.col("platform")
        selected = captures.filter(
            reduce(
                or_,
                (
                    (run_id == run) & platform.isin(names)
                    for run, names in platforms_by_run.items()
                ),
            )
        )
        if targets is None:
            parsed = read_pages(selected, runs, self._shops).materialized(materialize)
            return parsed, parsed.rejects.limit(0)
        targets = materialize(targets.select(*TARGET_KEY))
        if is_broadcastable(targets):
            rows = read_pages(
                selected.join(targets, TARGET_KEY, "semi"), runs, self._shops
            ).rows
        else:
            # Join after parsing so that a large watch list never forces a shuffle of the HTML.
            rows = read_pages(selected, runs, self._shops).rows
            rows = join_dimension(
                rows,
                targets,
                TARGET_KEY,
                spread_by=["capture_id"],
                sample_from=selected,
            )
        parsed = ReadPages(rows).materialized(materialize)
        expected_runs = [
            F.when(platform.isin(names), run).cast("bigint")
            for run, names in platforms_by_run.items()
        ]
        join_keys = ["run_id", *TARGET_KEY]
        missing = (
            targets.withColumn(
                "run_id", F.explode(F.array_compact(F.array(*expected_runs)))
            )
            .join(parsed.pages.select(*join_keys).distinct(), join_keys, "anti")
            .selectExpr(
                *join_keys, "'acquire' AS stage", "'the run captured no page' AS error"
            )
        )
        return parsed, missing

    def _load(
        self,
        run_ids: list[int],
        parsed: ReadPages,
        missing: DataFrame,
        materialize: Materializer,
    ) -> None:
        observations = parsed.observations
        arrival_order = ["capture_id", "color_pos", "size_pos"]
        inserts = plan_load(
            self._store,
            observations,
            distinct_runs(observations),
            arrival_order,
            materialize,
        )
        rows_by_metric = {
            "pages_loaded": parsed.pages.filter("stage IS NULL"),
            "pages_rejected": parsed.rejects,
            "targets_missing": missing,
            **{
                name: inserts[table]
                for table, name in _COUNTED_TABLES.items()
                if table in inserts
            },
        }
        # Record metrics before writing to the store, since a retry would undercount new rows.
        if unrecorded_runs := sorted(set(run_ids).difference(self._started.runs())):
            self._started.append(
                self._count(unrecorded_runs, rows_by_metric, _LOAD_COUNTS)
            )
        for table, rows in inserts.items():
            self._store.append(table, rows)

    def _announce(self, run_ids: list[int]) -> None:
        run_filter = F.col("run_id").isin(run_ids)
        tables = self._store.tables()
        baseline = self._latest_before(run_ids[0], tables.status)
        recent = tables._replace(status=tables.status.filter(run_filter))
        self.alerts.replace(alerts_of_new_runs(recent, baseline), run_ids)
        alerts = self.alerts.read().filter(run_filter)
        self.outbox.replace(run_messages(alerts, self._mail), run_ids)
        rows_by_metric = {
            "alerts": alerts,
            "messages": self.outbox.read().filter(run_filter),
        }
        self._finished.append(self._count(run_ids, rows_by_metric, _ALERT_COUNTS))

    def _latest_before(self, run_id: int, status: DataFrame) -> DataFrame:
        """Return each SKU's latest snapshot before a run. Only the first pass scans all history."""
        last_merged_run = self._latest.version()
        new_snapshots = status.filter(F.col("run_id") < run_id)
        if last_merged_run is not None:
            new_snapshots = new_snapshots.filter(F.col("run_id") > last_merged_run)
        self._latest.upsert(latest_snapshots(new_snapshots), version=run_id - 1)
        return self._latest.read(before=run_id)

    def _count(
        self,
        run_ids: list[int],
        rows_by_metric: Mapping[str, DataFrame],
        metric_names: list[str],
    ) -> DataFrame:
        """Return one row per run with that run's row count in each metric's DataFrame."""
        runs = local_frame(
            self._spark, [(run_id,) for run_id in run_ids], "run_id bigint"
        )
        tagged = (
            df.selectExpr("run_id", f"'{name}' AS tag")
            for name, df in rows_by_metric.items()
        )
        return (
            to_single_partition(union_all([runs, *tagged]))
            .filter(F.col("run_id").isin(run_ids))
            .groupBy("run_id")
            .agg(
                *exprs(
                    *(f"count_if(tag = '{name}') AS {name}" for name in metric_names)
                )
            )
        )


class _RunMetrics(BatchLog):
    """A log of per-run counts. Run IDs are cached, so each batch is scanned for them only once."""

    def __init__(self, spark: SparkSession, path: str, counts: list[str]):
        super().__init__(
            spark, path, ", ".join(f"{name} bigint" for name in ["run_id", *counts])
        )
        self._batches_read: set[int] = set()
        self._runs: set[int] = set()

    def runs(self) -> list[int]:
        """Return the recorded run IDs in ascending order."""
        if new_batches := set(self.batches()).difference(self._batches_read):
            self._runs.update(distinct_runs(self.read(new_batches)))
            self._batches_read.update(new_batches)
        return sorted(self._runs)
