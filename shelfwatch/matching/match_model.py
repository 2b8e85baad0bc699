"""Entity resolution model for listings of the same product with different names.

There are no hand-labelled pairs, so product families, which link listings by shared URLs, ids and
previous names, supply the labels. The model is trained on name, variant and price features to
find the matches that have no exact link.

An exact similarity join generates all same-brand candidate pairs with similar names, using every
brand and name that a listing has had. Less similar candidates come from blocking: on URL and,
within a brand, on item id and the rarest name trigrams. All pairs in a block are compared, with
large blocks split across tasks. Trigram blocks produce most of the pairs, so their features are
computed directly on the join output to avoid a shuffle.
"""

from fractions import Fraction

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.text import fold, trigrams
from shelfwatch.matching.families import build_product_families
from shelfwatch.matching.similar_names import find_similar_name_variants
from shelfwatch.models.linear import positive_probability
from shelfwatch.operators.frames import exprs, local_frame, prefix_columns, union_all
from shelfwatch.operators.ranking import top_n_per_key
from shelfwatch.operators.skew import block_join, join_dimension
from shelfwatch.schemas import ITEM_KEY
from shelfwatch.sources.files import Materializer, materialize, scratch
from shelfwatch.sources.tables import StoreTables
from shelfwatch.store.views import deduplicate_items, latest_snapshots

_OTHER_KEY = [f"other_{name}" for name in ITEM_KEY]


def _jaccard_sql(column: str) -> str:
    intersection, union = (
        f"size(array_{op}({column}, other_{column}))" for op in ("intersect", "union")
    )
    return f"if({union} > 0, {intersection} / {union}, 0)"


FEATURES = {
    "name_similarity": _jaccard_sql("grams"),
    "name_containment": """size(array_intersect(grams, other_grams))
        / least(size(grams), size(other_grams))""",
    "color_overlap": _jaccard_sql("colors"),
    "size_overlap": _jaccard_sql("sizes"),
    "price_closeness": "coalesce(exp(-abs(log_price - other_log_price)), 0.5)",
}


def match_listings(
    store: StoreTables,
    num_rare_grams: int = 4,
    *,
    min_similarity: Fraction = Fraction(2, 5),
) -> DataFrame:
    """Score same-brand pairs whose names reach `min_similarity`, and all pairs sharing a block.

    `linked` marks pairs already connected by exact links, and `held_out` marks the 20% of
    families excluded from training. `match_probability` is fitted with balanced class weights.
    Pairs with identical names are linked by definition, so they are excluded from training.
    """
    with scratch(store.items.sparkSession) as checkpoint:
        listings = checkpoint(_prepare_listings(store))
        listings = checkpoint(
            listings.join(
                _select_rarest_grams(listings, num_rare_grams, checkpoint),
                ITEM_KEY,
                "left",
            )
        )
        blocks = checkpoint(_blocks(listings, store.items))
        name_variants = store.items.select(*ITEM_KEY, "brand", "name").distinct()
        similar_pairs = find_similar_name_variants(name_variants, min_similarity).drop(
            "similarity"
        )
        non_gram_pairs = (
            union_all([similar_pairs, _pair_by_block(blocks, checkpoint)])
            .distinct()
            .join(listings, ITEM_KEY)
            .join(prefix_columns(listings, "other_"), _OTHER_KEY)
            .filter(
                "(brand = other_brand AND arrays_overlap(rarest, other_rarest)) IS NOT TRUE"
            )
        )
        candidate_dfs = [_pair_by_gram(listings, checkpoint), non_gram_pairs]
        pairs = materialize(union_all(map(_compute_pair_features, candidate_dfs)))
    train_df = pairs.filter("NOT held_out AND name_similarity < 1")
    class_counts = dict(train_df.groupBy("linked").count().collect())
    weight = F.when(F.col("linked"), 1 / class_counts.get(True, 1)).otherwise(
        1 / class_counts.get(False, 1)
    )
    # Add one synthetic example per class so the model can be fitted on a catalogue without links.
    synthetic_examples = local_frame(
        pairs.sparkSession,
        [([value] * len(FEATURES), value, 0.01) for value in (0.0, 1.0)],
        "point array<double>, label double, weight double",
    )
    feature_array = F.array(*FEATURES).alias("point")
    examples = train_df.select(
        feature_array, F.expr("double(linked) AS label"), weight.alias("weight")
    )
    model = LogisticRegression(
        weightCol="weight", regParam=0.01, maxIter=30, tol=1e-4
    ).fit(
        union_all([examples, synthetic_examples]).withColumn(
            "features", array_to_vector(F.col("point"))
        )
    )
    scored = model.transform(
        pairs.withColumn("features", array_to_vector(feature_array))
    )
    return scored.select(
        *pairs.columns, positive_probability().alias("match_probability")
    )


def _prepare_listings(store: StoreTables) -> DataFrame:
    """Return each item with its family, assortment and name `grams`. A very short name is one gram."""
    normalized = deduplicate_items(store.items).withColumns(
        {c: fold(c) for c in ("brand", "name")}
    )
    families = build_product_families(store.items).selectExpr(
        *ITEM_KEY, "struct(family_platform_id, family_item_id) AS family"
    )
    grams = F.when(F.length("name") < 3, F.array("name")).otherwise(trigrams("name"))
    enriched = normalized.withColumn("grams", grams).join(families, ITEM_KEY)
    return enriched.join(_aggregate_assortments(store), ITEM_KEY, "left")


def _select_rarest_grams(
    listings: DataFrame, num_grams: int, checkpoint: Materializer
) -> DataFrame:
    """Select each listing's `rarest` grams among those shared with another name of its brand."""
    postings = listings.select(
        *ITEM_KEY, "brand", "name", F.explode("grams").alias("gram")
    )
    name_counts = postings.groupBy("brand", "gram").agg(
        F.expr("count(DISTINCT name) AS names")
    )
    shared_grams = join_dimension(
        postings,
        checkpoint(name_counts.filter("names > 1")),
        ["brand", "gram"],
        spread_by=ITEM_KEY,
    )
    rarest_grams = top_n_per_key(shared_grams, ITEM_KEY, ["names", "gram"], num_grams)
    return rarest_grams.groupBy(*ITEM_KEY).agg(F.expr("collect_list(gram) AS rarest"))


def _pair_by_gram(listings: DataFrame, checkpoint: Materializer) -> DataFrame:
    """Self-join listings by brand, emitting each pair once, on its smallest shared `rarest` gram."""
    join_keys = ["brand", "gram"]
    members = listings.drop("name", "currency", "url").withColumn(
        "gram", F.explode("rarest")
    )
    return (
        block_join(
            members,
            prefix_columns(members, "other_", join_keys),
            join_keys,
            keep=checkpoint,
        )
        .filter(F.struct(*ITEM_KEY) < F.struct(*_OTHER_KEY))
        .filter("gram = array_min(array_intersect(rarest, other_rarest))")
    )


def _blocks(listings: DataFrame, items: DataFrame) -> DataFrame:
    """Return one row per listing and blocking key (`block`): URL, item id or very short name."""
    urls = items.filter("url != ''").select(*ITEM_KEY, "url").distinct()
    dfs_by_block_key = {
        "'url', url": join_dimension(
            urls, listings.drop("url"), ITEM_KEY, spread_by=["url"]
        ),
        "'id', brand, item_id": listings.filter("item_id != ''"),
        # The similarity join already covers identical names, except those too short for a trigram.
        "'name', brand, name": listings.filter("length(name) IN (1, 2)"),
    }
    return union_all(
        df.selectExpr(f"array({key}) AS block", *ITEM_KEY)
        for key, df in dfs_by_block_key.items()
    )


def _pair_by_block(blocks: DataFrame, checkpoint: Materializer) -> DataFrame:
    """Return each item pair once per shared block, with the smaller item key first."""
    members = blocks.select("block", F.struct(*ITEM_KEY).alias("item"))
    return (
        block_join(
            members,
            prefix_columns(members, "other_", ["block"]),
            ["block"],
            keep=checkpoint,
        )
        .filter("item < other_item")
        .select("item.*", "other_item.*")
        .toDF(*ITEM_KEY, *_OTHER_KEY)
    )


def _compute_pair_features(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        *ITEM_KEY,
        *_OTHER_KEY,
        *(f"{sql} AS {name}" for name, sql in FEATURES.items()),
        "family = other_family AS linked",
        "pmod(xxhash64(least(family, other_family)), 5) = 0 AS held_out",
    )


def _aggregate_assortments(store: StoreTables) -> DataFrame:
    """Aggregate each item's mean log list price and its distinct colours and sizes."""
    prices = latest_snapshots(store.status).selectExpr(
        "specs_id", "ln(coalesce(original_price, current_price)) AS log_price"
    )
    return (
        store.specs.withColumns({name: fold(name) for name in ("color", "size")})
        .join(prices, "specs_id", "left")
        .groupBy(*ITEM_KEY)
        .agg(
            F.expr("avg(log_price) AS log_price"),
            *exprs("collect_set(color) AS colors", "collect_set(size) AS sizes"),
        )
    )
