"""SparkSession builder with defaults tuned for these jobs, which also run on any other session."""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state has one row per SKU, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The pipeline reuses hundreds of small generated classes; the default cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With a single session, an isolated class loader only slows down codegen compilation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every expression slows down building the larger plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the SparkSession, with `settings` overriding the defaults."""
    conf = SparkConf().setAll(list({**DEFAULT_SETTINGS, **(settings or {})}.items()))
    return SparkSession.builder.appName("shelfwatch").config(conf=conf).getOrCreate()
