"""Per-brand demand and stock models, fitted with aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.analytics.stock import compute_inventory_deltas
from shelfwatch.functions.times import DAY_SECONDS, HOUR_SECONDS
from shelfwatch.operators.frames import exprs, global_max
from shelfwatch.sources.tables import StoreTables
from shelfwatch.store.views import last_fetched, sku_items

STOCK_STATES = ("plenty", "low", "out")


def fit_discount_demand_response(
    store: StoreTables, min_intervals: int = 30, min_discount_range: float = 0.025
) -> DataFrame:
    """Fit a per-brand least-squares regression of units sold per day (y) on discount (x).

    Uses snapshot intervals of 12 to 36 hours. Slope and intercept are null if discounts barely vary.
    """
    sum_terms = {"n": "1", "sx": "x", "sy": "y", "sxx": "x * x", "sxy": "x * y"}
    slope = f"if(high - low >= {min_discount_range}D, (n * sxy - sx * sy) / (n * sxx - sx * sx), NULL)"
    return (
        compute_inventory_deltas(store.status)
        .filter(f"seconds BETWEEN {12 * HOUR_SECONDS} AND {36 * HOUR_SECONDS}")
        .selectExpr(
            "specs_id", "discount_before AS x", f"sold * {DAY_SECONDS} / seconds AS y"
        )
        .groupBy("specs_id")
        .agg(
            *exprs(
                "min(x) low",
                "max(x) high",
                *(f"sum({sql}) {name}" for name, sql in sum_terms.items()),
            )
        )
        .join(sku_items(store), "specs_id")
        .groupBy("brand")
        .agg(
            *exprs(
                "min(low) low",
                "max(high) high",
                *(f"sum({name}) {name}" for name in sum_terms),
            )
        )
        .filter(f"n >= {min_intervals:d}")
        .withColumn("slope", F.expr(slope))
        .selectExpr(
            "brand",
            "n AS step_count",
            "sx / n AS mean_discount",
            "sy / n AS mean_rate",
            "slope",
            "(sy - slope * sx) / n AS intercept",
        )
    )


def forecast_stock_states(
    store: StoreTables, horizon_days: int = 14, low_stock_threshold: int = 5
) -> DataFrame:
    """Forecast each brand's expected daily SKU count per stock state with a Markov chain.

    Transition probabilities are estimated from the brand's transitions between consecutive days.
    """
    state = f"CASE WHEN NOT in_stock THEN 2 WHEN inventory <= {low_stock_threshold:d} THEN 1 ELSE 0 END"
    window = "OVER (PARTITION BY specs_id ORDER BY day)"
    states = range(len(STOCK_STATES))

    def build_state_array(template: str) -> str:
        return f"array({', '.join(template.format(state_id) for state_id in states)})"

    transition_counts = ", ".join(
        build_state_array(f"count_if(state = {src} AND next_state = {{}})")
        for src in states
    )
    chains = (
        store.status.groupBy("specs_id", F.expr("to_date(as_of) AS day"))
        .agg(last_fetched(state).alias("state"))
        .selectExpr(
            "*",
            f"if(lead(day) {window} = day + 1, lead(state) {window}, NULL) next_state",
        )
        .withColumn(
            "is_today", F.col("day") == F.to_date(global_max(store.status, "as_of"))
        )
        .join(sku_items(store), "specs_id")
        .groupBy("brand")
        .agg(
            F.expr(f"array({transition_counts}) AS moves"),
            F.expr(
                f"{build_state_array('double(count_if(is_today AND state = {}))')} AS today"
            ),
        )
        .filter("array_max(today) > 0")
    )
    # Treat a state with no observed outgoing transitions as absorbing.
    transition_matrix = """transform(moves, (counts, old) -> transform(counts, (count, new) ->
        coalesce(try_divide(count, counts[0] + counts[1] + counts[2]), double(old = new))))"""
    inflow = " + ".join(
        f"element_at(path, -1)[{src}] * chances[{src}][{{0}}]" for src in states
    )
    forecast = f"""aggregate(array_repeat(0, {horizon_days:d}), array(today),
        (path, step) -> array_append(path, {build_state_array(inflow)}))"""
    return (
        chains.withColumn("chances", F.expr(transition_matrix))
        .selectExpr("brand", f"posexplode({forecast}) AS (days_ahead, mix)")
        .select(
            "brand",
            "days_ahead",
            F.explode(F.map_from_arrays(F.lit(list(STOCK_STATES)), "mix")).alias(
                "stock_state", "expected_skus"
            ),
        )
    )
