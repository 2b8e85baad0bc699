"""Fan out alerts to the watchers whose watch lists include the product."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.alerts.detection import ALERT_COLUMNS
from shelfwatch.alerts.digest import MESSAGE, Mail, compose_messages, number_alerts
from shelfwatch.operators.skew import join_dimension
from shelfwatch.sources.files import materialize
from shelfwatch.watching.lists import (
    stored_product_key,
    explode_list_entries,
    watched_product_key,
)

WATCHER_OUTBOX_SCHEMA = f"run_id bigint, watcher_id bigint, {MESSAGE}"
_RECIPIENT_KEY = ["run_id", "watcher_id"]


def fan_out_alerts(alerts: DataFrame, watch_lists: DataFrame) -> DataFrame:
    """Return one row per watcher and alert, joined on platform and normalised product key."""
    entries = explode_list_entries(watch_lists).withColumn(
        "product", watched_product_key()
    )
    subscriptions = entries.filter("product IS NOT NULL").select(
        "watcher_id", "platform", "product"
    )
    matched = join_dimension(
        subscriptions.distinct(),
        alerts.withColumn("product", stored_product_key()),
        ["platform", "product"],
        spread_by=["watcher_id"],
        sample_from=subscriptions,
    )
    watcher_alerts = materialize(
        matched.select(*_RECIPIENT_KEY, "specs_id", *ALERT_COLUMNS)
    )
    return number_alerts(watcher_alerts, _RECIPIENT_KEY)


def build_watcher_messages(watcher_alerts: DataFrame, mail: Mail) -> DataFrame:
    """Build per-watcher digests, addressed to `watcher:<id>` as watch lists have no addresses."""
    messages = compose_messages(watcher_alerts, _RECIPIENT_KEY, mail)
    return messages.withColumn("recipient", F.expr("'watcher:' || watcher_id"))
