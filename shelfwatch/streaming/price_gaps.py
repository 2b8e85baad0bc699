"""Detect price differences for the same variant across two platforms' streams."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.text import fold
from shelfwatch.operators.frames import exprs, prefix_columns
from shelfwatch.operators.skew import block_join, join_dimension
from shelfwatch.sources.files import Materializer, scratch
from shelfwatch.sources.sinks import StreamLog, filter_new_rows
from shelfwatch.streaming.base import StreamJob

OFFERS = """obs_id bigint, platform string, item_id string, variant array<string>, price double,
    as_of timestamp_ntz"""
PRICE_GAPS = """runway_obs_id bigint, zozotown_obs_id bigint, runway_item_id string,
    zozotown_item_id string, runway_price double, zozotown_price double, cheaper string"""


class PriceGaps(StreamJob):
    """Pairs runway and zozotown offers of a variant that are close in time but differ in price.

    Earlier offers are stored in a table sorted by time. Each batch reads only its own and adjacent
    time buckets, however late its rows are. A stream-stream join without a watermark would
    compare each offer with its variant's entire history in a single task.
    """

    source = "sku_observations"

    def __init__(self, spark: SparkSession, folder: str, within_hours: int = 6):
        super().__init__(spark, folder)
        self._hours = within_hours
        self._offers = StreamLog(spark, f"{folder}/offers", OFFERS, "as_of")
        self._gaps = StreamLog(spark, f"{folder}/gaps", PRICE_GAPS, "runway_obs_id")

    def prepare(self, stream: DataFrame) -> DataFrame:
        variant = F.array("currency", *map(fold, ("brand", "name", "color", "size")))
        return (
            stream.filter(
                "platform IN ('runway', 'zozotown') AND in_stock AND current_price > 0"
            )
            .withColumns({"variant": variant, "price": F.col("current_price")})
            .select("obs_id", "platform", "item_id", "variant", "price", "as_of")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with scratch(self._spark) as materializer:
            incoming = materializer(batch.distinct())
            stored = self._offers.read_before(batch_id).filter(
                self._within_reach_of(incoming)
            )
            # A redelivered row has the same timestamp, so its original passes the time filter.
            self._offers.append(filter_new_rows(incoming, stored, "obs_id"), batch_id)
            new = self._offers.read_batch(batch_id)
            offers = new.selectExpr("*", "true AS is_new").union(
                stored.selectExpr("*", "false")
            )
            self._gaps.append(self._new_pairs(offers, materializer), batch_id)

    def result(self) -> DataFrame:
        return self._gaps.read()

    def _period(self) -> Column:
        return F.window("as_of", f"{self._hours:d} hours")["start"].alias("period")

    def _within_reach_of(self, offers: DataFrame) -> str:
        """Build a SQL predicate covering the offers' time buckets and the adjacent ones.

        Its length is bounded by the number of time buckets, not the number of rows.
        """
        width = dt.timedelta(hours=self._hours)
        ranges = []
        for (start,) in sorted(offers.select(self._period()).distinct().collect()):
            if not ranges or ranges[-1][1] < start - width:
                ranges.append([start - width, None])
            ranges[-1][1] = start + 2 * width
        predicates = (
            f"as_of BETWEEN TIMESTAMP_NTZ '{a}' AND TIMESTAMP_NTZ '{b}'"
            for a, b in ranges
        )
        return " OR ".join(predicates) or "false"

    def _new_pairs(self, offers: DataFrame, materializer: Materializer) -> DataFrame:
        """Return the pairs that include at least one new offer.

        Runway offers are grouped by variant, time bucket and price. Zozotown offers are first
        joined to candidate groups, so equal-price pairs are pruned before the row-level join.
        """
        width = f"INTERVAL {self._hours:d} HOURS"
        offers = offers.withColumn("period", self._period())
        runway = offers.filter("platform = 'runway'")
        group_key = ["variant", "period", "price", "is_new"]
        groups = runway.groupBy(*group_key).agg(
            *exprs("min(as_of) AS opens", "max(as_of) AS closes")
        )
        periods = f"explode(array(other_period - {width}, other_period, other_period + {width}))"
        zozotown = prefix_columns(
            offers.filter("platform = 'zozotown'"), "other_", ["variant"]
        )
        candidates = join_dimension(
            zozotown.withColumn("period", F.expr(periods)),
            groups,
            ["variant", "period"],
            spread_by=["other_obs_id"],
        ).filter(
            f"""price != other_price AND (is_new OR other_is_new)
                AND other_as_of BETWEEN opens - {width} AND closes + {width}"""
        )
        return (
            block_join(runway, candidates, group_key, keep=materializer)
            .filter(f"other_as_of BETWEEN as_of - {width} AND as_of + {width}")
            .selectExpr(
                "obs_id AS runway_obs_id",
                "other_obs_id AS zozotown_obs_id",
                "item_id AS runway_item_id",
                "other_item_id AS zozotown_item_id",
                "price AS runway_price",
                "other_price AS zozotown_price",
                "if(price < other_price, platform, other_platform) AS cheaper",
            )
        )
