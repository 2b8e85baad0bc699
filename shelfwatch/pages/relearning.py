"""Infer replacement selectors for fields moved by a page redesign.

A product's name, price, colours and stock texts are known from its earlier pages and from the
store. When a selector stops matching, any element in the same scope that contains a known value
is a candidate replacement. A candidate that matches for enough products is proposed as a rule.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.text import strip
from shelfwatch.operators.frames import exprs, union_all
from shelfwatch.operators.ranking import top_n_per_key
from shelfwatch.operators.skew import join_dimension
from shelfwatch.pages.markup import Tag
from shelfwatch.pages.shops import BUILT_IN, Shops
from shelfwatch.pages.sightings import extract_field_matches
from shelfwatch.sources.files import materialize, scratch
from shelfwatch.sources.tables import StoreTables
from shelfwatch.store.views import with_platform
from shelfwatch.watching.lists import stored_product_key

_FIELD_KEY = ["platform", "field"]
_VALUE_KEY = [*_FIELD_KEY, "product", "text"]


def propose_selectors(
    captures: DataFrame,
    store: StoreTables,
    shops: Shops = BUILT_IN,
    min_products: int = 2,
    min_agreement: float = 0.5,
) -> DataFrame:
    """Return the best replacement selector for each text or list missing from a shop's pages.

    Nested fields have names like `colors.sizes.stock_text`. Among the pages that lack the field,
    `pages` counts those with the proposed element, `agreeing_pages` those where it contains a
    known value, and `products` the distinct products on the agreeing pages.
    """
    with scratch(captures.sparkSession) as materializer:
        matches = materialize(extract_field_matches(captures, shops, materializer))
    extracted_values = matches.filter("tag IS NULL").select(*_VALUE_KEY, "run_id")
    stored_values = with_platform(store.items, store).select(
        "platform",
        stored_product_key(shops).alias("product"),
        F.expr(
            "stack(3, 'name', name, 'brand', brand, 'item_id', item_id) AS (field, text)"
        ),
    )
    known_values = (
        union_all([extracted_values, stored_values])
        .withColumn("text", strip("text"))
        .filter("text != ''")
        .groupBy(*_VALUE_KEY)
        .agg(
            *exprs("bool_or(run_id IS NULL) AS is_stored", "min(run_id) AS known_since")
        )
    )
    selector_key = [*_FIELD_KEY, "old_selector", "tag", "css_class"]
    agreement_filter = "FILTER (WHERE known_texts > 0)"
    candidates = (
        join_dimension(
            matches.filter("tag IS NOT NULL"),
            known_values,
            _VALUE_KEY,
            "left",
            spread_by=["capture_id"],
        )
        .groupBy(*selector_key, "product", "capture_id", "run_id")
        .agg(F.expr("count_if(is_stored OR known_since < run_id) AS known_texts"))
        .groupBy(*selector_key)
        .agg(
            *exprs(
                "count(*) AS pages", f"count(*) {agreement_filter} AS agreeing_pages"
            ),
            F.expr(f"count(DISTINCT product) {agreement_filter} AS products"),
            F.expr(f"min(run_id) {agreement_filter} AS first_run_id"),
            F.expr("sum(known_texts) AS known_texts"),
        )
        .withColumn("agreement", F.expr("agreeing_pages / pages"))
        .filter(f"products >= {min_products:d} AND agreement >= {min_agreement}")
    )
    order_by = [
        *map(F.desc, ["products", "agreement", "known_texts"]),
        "tag",
        "css_class",
    ]
    return top_n_per_key(candidates, _FIELD_KEY, order_by, 1)


def with_fallback_selectors(shops: Shops, proposals: DataFrame) -> Shops:
    """Return the shops with each proposal (at most one per field) added as a fallback selector."""
    for proposal in proposals.collect():
        tag = Tag(proposal.tag, proposal.css_class)
        shops = shops.register(
            shops[proposal.platform].with_fallback(proposal.field, tag)
        )
    return shops
