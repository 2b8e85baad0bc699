"""Plan which URLs to fetch and how often to poll them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.snapshots import compared_state, has_changed, pair_columns
from shelfwatch.functions.text import strip
from shelfwatch.functions.times import DAY_SECONDS, seconds_between
from shelfwatch.functions.urls import normalize_url
from shelfwatch.operators.frames import exprs, global_max
from shelfwatch.operators.numbering import number_rows
from shelfwatch.operators.skew import broadcast_if_small, join_dimension
from shelfwatch.operators.timeline import Timeline, previous
from shelfwatch.pages.shops import ALL_PLATFORMS, BUILT_IN, Shops
from shelfwatch.schemas import ITEM_KEY, TARGET_KEY
from shelfwatch.sources.files import materialize, scratch
from shelfwatch.store.views import timeline_by_fetch_time
from shelfwatch.watching.lists import explode_list_entries

_URL_KEY = ["platform", "url"]
# Gaps that end in a change are bucketed by log length, with this many buckets per doubling.
_GAP_CLASSES = 4
# Bisection searches for the natural log of the daily rate within plus or minus this bound.
_LOG_RATE_RANGE = 32.0
_BISECTION_ITERATIONS = 30


def resolve_fetch_urls(
    watch_lists: DataFrame,
    platform_choice: str = ALL_PLATFORMS,
    shops: Shops = BUILT_IN,
) -> DataFrame:
    """Resolve listed targets on the selected platforms to a `url`, dropping invalid ones.

    Fetch each `url` once and record its page under every `target` that maps to it, so the monitor
    recognises it as watched. `watchers` is counted per URL and `listings` per target.
    """
    entries = explode_list_entries(watch_lists).withColumn(
        "url", _normalize_target_url(shops.choose(platform_choice))
    )
    entries = entries.filter("url IS NOT NULL")
    targets = entries.groupBy(*TARGET_KEY, "url").agg(F.expr("count(*) AS listings"))
    urls = entries.groupBy(*_URL_KEY).agg(
        F.expr("count(DISTINCT watcher_id) AS watchers")
    )
    with_counts = join_dimension(targets, urls, _URL_KEY, spread_by=["target"])
    return with_counts.select(*TARGET_KEY, "url", "watchers", "listings")


def build_run_fetch_list(
    watch_lists: DataFrame, runs: DataFrame, status: DataFrame, shops: Shops = BUILT_IN
) -> DataFrame:
    """Return the targets to fetch for each run after the latest stored run.

    `fetch_no` numbers a run's URLs from 1, by platform and then by first listing; variants of
    one URL share a number. A `blank` or `invalid` target has that `problem` and no number.
    """
    targets = materialize(
        explode_list_entries(watch_lists.filter(F.col("platform").isin(shops.names)))
        .filter("target IS NOT NULL")
        .groupBy(*TARGET_KEY)
        .agg(F.expr("min(struct(list_id, target_pos)) AS listed"))
        .withColumn("url", _normalize_target_url(shops))
    )
    urls = targets.dropna().groupBy(*_URL_KEY).agg(F.expr("min(listed) AS listed"))
    shop_index = F.array_position(F.lit(shops.names), F.col("platform"))
    # Number the URLs once for all runs. A single-platform run subtracts its platform's offset.
    numbered, _ = number_rows(
        urls.withColumn("shop", shop_index), ["shop", "listed"], "no"
    )
    offsets = numbered.groupBy("platform").agg(F.expr("min(no) - 1 AS skipped"))
    choice = F.col("platform_choice")
    is_all_platforms = choice == ALL_PLATFORMS
    platforms = F.explode(
        F.when(is_all_platforms, F.lit(shops.names)).otherwise(F.array(choice))
    )
    is_pending = F.coalesce(F.col("run_id") > global_max(status, "run_id"), F.lit(True))
    pending_runs = materialize(
        runs.filter(is_pending)
        .withColumn("platform", platforms)
        .join(offsets, "platform", "left")
    )
    problem = F.when(strip("target") == "", "blank").when(F.isnull("url"), "invalid")
    return (
        join_dimension(
            targets,
            numbered.select(*_URL_KEY, "no"),
            _URL_KEY,
            "left",
            spread_by=["target"],
        )
        .join(broadcast_if_small(pending_runs), "platform")
        .select(
            "run_id",
            *TARGET_KEY,
            "url",
            (
                F.col("no") - F.when(is_all_platforms, 0).otherwise(F.col("skipped"))
            ).alias("fetch_no"),
            problem.alias("problem"),
        )
    )


def _normalize_target_url(shops: Shops) -> Column:
    """Return the normalised URL of `target`, or null if it is blank, invalid or outside `shops`."""
    url = shops.by_platform(lambda shop: shop.url(F.col("target")))
    return F.when(strip("target") != "", normalize_url(url))


def estimate_polling_intervals(
    specs: DataFrame, status: DataFrame, min_hours: int = 1, max_hours: int = 168
) -> DataFrame:
    """Estimate each item's change rate and the polling interval with 0.5 expected changes.

    A fetch only shows whether the page changed since the previous one, not how many times. The
    rate is the Poisson maximum likelihood estimate over the observed gaps, changed or not (Cho and
    Garcia-Molina, ACM TOIT 2003). Each item gets a prior of one change at its platform's rate,
    so a new item starts at that rate and its own history takes over as it grows.
    """
    with scratch(status.sparkSession) as materializer:
        fetches = materializer(_item_fetches(specs, status))
        lagged = Timeline(fetches, ITEM_KEY, ["as_of"]).scan(
            fetches, before=previous("as_of")
        )
        gap_class = F.expr(
            f"if(changed, floor({_GAP_CLASSES} * log2(days)), NULL) AS gap_class"
        )
        items = materialize(
            lagged.withColumn("days", seconds_between("before", "as_of") / DAY_SECONDS)
            .groupBy(*ITEM_KEY, gap_class)
            .agg(*exprs("count(*) AS n", "coalesce(sum(days), 0) AS days"))
            .groupBy(*ITEM_KEY)
            .agg(
                *exprs(
                    "sum(n) AS fetches",
                    "sum(nvl2(gap_class, n, 0)) AS changes",
                    "sum(days) AS days",
                    "sum(nvl2(gap_class, 0, days)) AS quiet_days",
                    "collect_list(nvl2(gap_class, struct(n, days), NULL)) AS changed_gaps",
                )
            )
        )
    platform_priors = items.groupBy("platform_id").agg(
        F.expr("(sum(days) + 1) / (sum(changes) + 1) AS usual_days")
    )
    # The likelihood increases with the rate while this term exceeds the time without a change.
    change_term = """aggregate(changed_gaps, exp(-log_rate),
        (total, gaps) -> total + gaps.days / expm1(exp(log_rate) * gaps.days / gaps.n))"""
    rate = f"""exp(aggregate(sequence(1, {_BISECTION_ITERATIONS}), 0D, (log_rate, step) ->
        log_rate + sign({change_term} - quiet_days - usual_days) * {_LOG_RATE_RANGE}D / pow(2, step)))"""
    interval = f"greatest(least(12 / changes_per_day, {max_hours:d}), {min_hours:d})"
    return (
        join_dimension(
            items, materialize(platform_priors), ["platform_id"], spread_by=["item_id"]
        )
        .selectExpr(*ITEM_KEY, "fetches", "changes", f"{rate} AS changes_per_day")
        .withColumn("interval_hours", F.expr(interval))
    )


def _item_fetches(specs: DataFrame, status: DataFrame) -> DataFrame:
    """Return one row per item and fetch time, with `changed` set if any of its SKUs changed."""
    states = status.select(
        "specs_id", "status_id", "as_of", compared_state().alias("new")
    )
    paired = timeline_by_fetch_time(status).scan(states, previous=previous("new"))
    flagged = paired.select("*", *pair_columns()).withColumn("changed", has_changed())
    with_specs = join_dimension(
        flagged, specs, ["specs_id"], spread_by=["status_id"], sample_from=status
    )
    return with_specs.groupBy(*ITEM_KEY, "as_of").agg(
        F.expr("bool_or(changed) AS changed")
    )
