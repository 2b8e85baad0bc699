"""Streaming alerts on SKU observations."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.snapshots import (
    PAIR_SCHEMA,
    compared_state,
    has_changed,
    pair_columns,
)
from shelfwatch.operators.frames import exprs
from shelfwatch.operators.skew import INPUT_SPLIT, join_dimension
from shelfwatch.operators.timeline import Timeline, previous
from shelfwatch.schemas import SKU_KEY
from shelfwatch.sources.files import scratch
from shelfwatch.sources.sinks import BatchLog, KeyedTable, StreamLog, filter_new_rows
from shelfwatch.sources.tables import StoreTables, read_store
from shelfwatch.store.views import latest_by_sku_key, with_platform
from shelfwatch.streaming.base import StreamJob

_SKU = "platform string, item_id string, color string, size string"
_POSITION = "struct<run_id: bigint, obs_id: bigint>"
SKU_STATES = f"""{_SKU}, seen_through {_POSITION},
    state struct<price: double, inventory: int, in_stock: boolean, asof: timestamp_ntz>"""
CHANGE_ALERTS = f"obs_id bigint, {_SKU}, {PAIR_SCHEMA}"
BARGAINS = f"""obs_id bigint, {_SKU}, name string, url string, as_of timestamp_ntz,
    current_price double, stored_low double, saving double"""


class ChangeAlerts(StreamJob):
    """Emits an alert when an observation differs from its SKU's previous state.

    State is initialised from the store. Observations arrive in (`run_id`, `obs_id`) order, so any
    at or below the SKU's high-water mark is a duplicate. State lives in a table because a per-key
    stateful handler would send all observations of a hot SKU through a single task.
    """

    source = "sku_observations"

    def __init__(self, spark: SparkSession, folder: str, store: StoreTables):
        super().__init__(spark, folder)
        self._store = store
        self._states = KeyedTable(spark, f"{folder}/states", SKU_STATES, SKU_KEY)
        self._alerts = StreamLog(spark, f"{folder}/alerts", CHANGE_ALERTS, "obs_id")

    @classmethod
    def over(cls, spark: SparkSession, data_dir: str, folder: str) -> Self:
        return cls(spark, folder, read_store(spark, data_dir))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            *SKU_KEY, "run_id", "obs_id", compared_state().alias("new")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self._states.version() is None:
            self._states.upsert(self._stored_states(), version=-1)
        position = "struct(run_id, obs_id)"
        with scratch(self._spark) as materializer:
            observations = materializer(batch.distinct())
            # Spark applies this join at the scan, so a small batch shuffles little of the state.
            skus = observations.select(*SKU_KEY).distinct()
            states = self._states.read(before=batch_id).join(skus, SKU_KEY, "semi")
            new_rows = join_dimension(
                observations, states, SKU_KEY, "left", spread_by=["obs_id"]
            ).filter(f"seen_through IS NULL OR {position} > seen_through")
            pairs = (
                Timeline(observations, SKU_KEY, ["run_id", "obs_id"])
                .scan(new_rows, before=previous("new"))
                .withColumn("previous", F.coalesce("before", "state"))
                .select("obs_id", *SKU_KEY, *pair_columns())
            )
            self._alerts.append(pairs.filter(has_changed()), batch_id)
            state_aggs = exprs(
                f"max({position}) AS seen_through", f"max_by(new, {position}) AS state"
            )
            self._states.upsert(new_rows.groupBy(*SKU_KEY).agg(*state_aggs), batch_id)

    def result(self) -> DataFrame:
        return self._alerts.read()

    def _stored_states(self) -> DataFrame:
        return latest_by_sku_key(self._store).select(
            *SKU_KEY,
            F.expr(f"cast(NULL AS {_POSITION}) AS seen_through"),
            compared_state().alias("state"),
        )


class BargainAlerts(StreamJob):
    """Flags in-stock observations priced below the SKU's lowest stored price.

    Historical lows are computed once and persisted, so they stay fixed across restarts.
    """

    source = "sku_observations"

    def __init__(self, spark: SparkSession, folder: str, store: StoreTables):
        super().__init__(spark, folder)
        self._store = store
        self._lows = BatchLog(
            spark, f"{folder}/stored_lows", f"{_SKU}, stored_low double"
        )
        self._bargains = StreamLog(spark, f"{folder}/bargains", BARGAINS, "obs_id")

    @classmethod
    def over(cls, spark: SparkSession, data_dir: str, folder: str) -> Self:
        return cls(spark, folder, read_store(spark, data_dir))

    def prepare(self, stream: DataFrame) -> DataFrame:
        offers = stream.filter("in_stock AND current_price > 0")
        return offers.select(
            "obs_id", *SKU_KEY, "name", "url", "as_of", "current_price"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if not self._lows.batches():
            self._lows.append(self._stored_lows())
        with scratch(self._spark) as materializer:
            bargains = materializer(
                join_dimension(
                    batch, self._lows.read(), SKU_KEY, spread_by=["obs_id", INPUT_SPLIT]
                )
                .filter("current_price < stored_low")
                .distinct()
                .withColumn("saving", F.expr("1 - current_price / stored_low"))
            )
            existing = self._bargains.read_before(batch_id)
            self._bargains.append(
                filter_new_rows(bargains, existing, "obs_id"), batch_id
            )

    def result(self) -> DataFrame:
        return self._bargains.read()

    def _stored_lows(self) -> DataFrame:
        return (
            self._store.status.filter("current_price > 0")
            .groupBy("specs_id")
            .agg(F.expr("min(current_price) AS low"))
            .join(with_platform(self._store.specs, self._store), "specs_id")
            .groupBy(*SKU_KEY)
            .agg(F.expr("min(low) AS stored_low"))
        )
