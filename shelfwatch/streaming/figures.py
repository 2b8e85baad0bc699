"""Aggregate tables maintained incrementally from streams."""

from abc import abstractmethod
from collections.abc import Callable, Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.numbers import nan_to_null
from shelfwatch.functions.snapshots import discount
from shelfwatch.operators.frames import exprs
from shelfwatch.operators.skew import broadcast_if_small
from shelfwatch.schemas import SKU_KEY, STATE_FIELDS, column_names
from shelfwatch.sources.files import scratch
from shelfwatch.sources.sinks import KeyedTable
from shelfwatch.sources.tables import read_table
from shelfwatch.streaming.base import StreamDeduplicator, StreamJob

LATEST_FETCHED_STATE = """platform string, item_id string, color string, size string, obs_id bigint,
    original_price double, current_price double, inventory int, in_stock boolean,
    as_of timestamp_ntz, first_seen timestamp_ntz, low_price double, high_price double"""
CAPTURE_HEALTH = """platform string, hour_start timestamp_ntz, captures bigint, failed bigint,
    blank bigint, unstamped bigint, html_bytes bigint"""
BRAND_METRICS = """brand string, window_start timestamp_ntz, observations bigint, sold_out bigint,
    on_sale bigint, discounts double"""


class FreshestState(StreamJob):
    """Tracks the latest observation per SKU by fetch time, so late data cannot overwrite it."""

    source = "sku_observations"
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._table = KeyedTable(
            spark, f"{folder}/table", LATEST_FETCHED_STATE, SKU_KEY
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Duplicates don't affect min or max, so state is one row per SKU with no ID tracking.
        return (
            stream.withColumn("original_price", nan_to_null("original_price"))
            .groupBy(*SKU_KEY)
            .agg(
                F.expr(
                    f"max(struct(as_of, obs_id, {', '.join(STATE_FIELDS)})) AS freshest"
                ),
                F.expr("min(as_of) AS first_seen"),
                *exprs(
                    "min(current_price) AS low_price",
                    "max(current_price) AS high_price",
                ),
            )
            .select("*", "freshest.*")
            .select(*column_names(LATEST_FETCHED_STATE))
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self._table.version() == batch_id:
            # The rows are already written, but Spark only commits its state if the batch runs.
            batch.write.format("noop").mode("append").save()
        else:
            self._table.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        return self._table.read()


class RunningTotals(StreamJob):
    """Maintains running sums per key, counting each row once even if it is redelivered."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str],
        id_column: str,
    ):
        super().__init__(spark, folder)
        self._key = list(key)
        self._deliveries = StreamDeduplicator(spark, f"{folder}/deliveries", id_column)
        self._table = KeyedTable(spark, f"{folder}/table", schema, key)

    @abstractmethod
    def totals(self, df: DataFrame) -> DataFrame:
        """Aggregate new rows into per-key increments to add to the table."""

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with scratch(self._spark) as materializer:
            deltas = self.totals(
                self._deliveries.first_time(batch, batch_id, materializer)
            )
            stored = self._table.read(before=batch_id).join(deltas, self._key, "semi")
            sums = (
                F.sum(name).alias(name)
                for name in deltas.columns
                if name not in self._key
            )
            self._table.upsert(
                deltas.unionByName(stored).groupBy(*self._key).agg(*sums), batch_id
            )

    def result(self) -> DataFrame:
        return self._table.read()


class CaptureHealth(RunningTotals):
    """Aggregates capture counts, failures and HTML bytes per platform and hour.

    Captures without a timestamp use their run's start time, so `read_runs` is called per batch.
    """

    source = "page_captures"

    def __init__(
        self, spark: SparkSession, folder: str, read_runs: Callable[[], DataFrame]
    ):
        super().__init__(
            spark, folder, CAPTURE_HEALTH, ["platform", "hour_start"], "capture_id"
        )
        self._read_runs = read_runs

    @classmethod
    def over(cls, spark: SparkSession, data_dir: str, folder: str) -> Self:
        return cls(spark, folder, lambda: read_table(spark, data_dir, "monitor_runs"))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.selectExpr(
            "* EXCEPT (html, target)", "octet_length(html) AS bytes"
        )

    def totals(self, df: DataFrame) -> DataFrame:
        return (
            df.join(broadcast_if_small(self._read_runs()), "run_id", "left")
            .withColumn("time", F.coalesce("as_of", "started_at"))
            .groupBy(
                "platform", F.window("time", "1 hour")["start"].alias("hour_start")
            )
            .agg(
                *exprs("count(*) AS captures", "count_if(bytes IS NULL) AS failed"),
                *exprs(
                    "count_if(bytes = 0) AS blank",
                    "count_if(as_of IS NULL) AS unstamped",
                ),
                F.expr("coalesce(sum(bytes), 0) AS html_bytes"),
            )
        )


class BrandPulse(RunningTotals):
    """Aggregates discounts and sell-outs per brand over 24-hour windows sliding by six hours."""

    source = "sku_observations"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            spark, folder, BRAND_METRICS, ["brand", "window_start"], "obs_id"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        cleaned = stream.withColumn("original_price", nan_to_null("original_price"))
        return cleaned.select(
            "obs_id", "brand", "as_of", "in_stock", discount().alias("discount")
        )

    def totals(self, df: DataFrame) -> DataFrame:
        window = F.window("as_of", "24 hours", "6 hours")
        return df.groupBy("brand", window["start"].alias("window_start")).agg(
            *exprs("count(*) AS observations", "count_if(NOT in_stock) AS sold_out"),
            *exprs("count(discount) AS on_sale", "sum(discount) AS discounts"),
        )

    def result(self) -> DataFrame:
        mean = F.try_divide("discounts", "on_sale")
        return super().result().withColumn("mean_discount", mean).drop("discounts")
