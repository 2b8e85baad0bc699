"""Streaming entry points. Each processes all files in a data folder and returns its table."""

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.sources.files import work_folder
from shelfwatch.sources.tables import stream_table
from shelfwatch.streaming.alerts import BargainAlerts, ChangeAlerts
from shelfwatch.streaming.base import StreamJob
from shelfwatch.streaming.fetch_patterns import PollingBursts, SilentTargets
from shelfwatch.streaming.figures import BrandPulse, CaptureHealth, FreshestState
from shelfwatch.streaming.price_gaps import PriceGaps


def _run_stream_job(
    job_class: type[StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    job = job_class.over(spark, data_dir, work_folder(spark, job_class.__name__))
    return job.drain(stream_table(spark, data_dir, job_class.source))


def stream_change_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each SKU state change, without waiting for the run to end."""
    return _run_stream_job(ChangeAlerts, spark, data_dir)


def stream_bargain_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag incoming offers priced below their SKU's historical low."""
    return _run_stream_job(BargainAlerts, spark, data_dir)


def stream_cross_platform_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find variants seen at different prices on the two platforms within six hours."""
    return _run_stream_job(PriceGaps, spark, data_dir)


def stream_freshest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's most recently fetched price and stock."""
    return _run_stream_job(FreshestState, spark, data_dir)


def stream_brand_pulse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate discounts and sell-outs per brand over a sliding 24-hour window."""
    return _run_stream_job(BrandPulse, spark, data_dir)


def stream_capture_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate capture counts, failures and HTML bytes per platform and hour."""
    return _run_stream_job(CaptureHealth, spark, data_dir)


def stream_polling_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find targets fetched repeatedly within minutes, which wastes requests and hides changes."""
    return _run_stream_job(PollingBursts, spark, data_dir)


def stream_silent_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open and closed notices for targets with no successful fetch for over 36 hours."""
    return _run_stream_job(SilentTargets, spark, data_dir)
