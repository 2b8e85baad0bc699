"""Product recommendations from item-based collaborative filtering on watch lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.frames import exprs
from shelfwatch.operators.numbering import number_rows
from shelfwatch.operators.ranking import top_n_per_key
from shelfwatch.operators.skew import join_dimension
from shelfwatch.schemas import TARGET_KEY
from shelfwatch.sources.files import materialize
from shelfwatch.watching.affinity import nearest_targets
from shelfwatch.watching.lists import explode_list_entries

_INTERACTION_KEY = ["watcher_id", *TARGET_KEY]
# Added to a target's watcher count to down-weight scores from targets with few watchers.
_SHRINKAGE = 5
# Weight of the popularity baseline, per watched target.
_POPULARITY_WEIGHT = 0.4
_RANKS_PER_ROW = 10_000


def recommend(
    interactions: DataFrame, top_n: int = 10, num_neighbours: int = 20
) -> DataFrame:
    """Recommend `top_n` unwatched targets per watcher, given distinct (watcher, target) rows.

    Uses item-based nearest neighbours. Each watched target scores its `num_neighbours` neighbours
    by the fraction of its watchers who also watch them. A popularity baseline fills any gaps.
    """
    neighbours = nearest_targets(interactions, num_neighbours, min_shared=2)
    neighbour_scores = join_dimension(
        interactions, neighbours, TARGET_KEY, spread_by=["watcher_id"]
    ).selectExpr(
        "watcher_id",
        "other_platform AS platform",
        "other_target AS target",
        f"both_watchers / (watchers + {_SHRINKAGE}) AS vote",
    )
    # Sum as decimals so ties do not depend on summation order.
    score = F.expr("sum(cast(vote AS decimal(24, 12))) AS score")
    candidates = (
        neighbour_scores.unionByName(_get_popular_candidates(interactions, top_n))
        .groupBy(*_INTERACTION_KEY)
        .agg(score)
        .join(interactions, _INTERACTION_KEY, "anti")
    )
    top_candidates = top_n_per_key(
        candidates, ["watcher_id"], [F.desc("score"), *TARGET_KEY], top_n, "choice"
    )
    return top_candidates.select("watcher_id", "choice", *TARGET_KEY)


def _get_popular_candidates(interactions: DataFrame, top_n: int) -> DataFrame:
    """Return enough of the most popular targets per watcher to include `top_n` unwatched ones."""
    popularity = interactions.groupBy(*TARGET_KEY).agg(
        *exprs("count(*) watchers", "-count(*) rarity")
    )
    ranked, _ = number_rows(popularity, ["rarity", *TARGET_KEY], "rank")
    watch_counts = interactions.groupBy("watcher_id").agg(F.expr("count(*) AS watched"))
    # Generate ranks in chunks so a long watch list does not produce one huge array.
    last_rank = f"least(first_rank + {_RANKS_PER_ROW - 1}, watched + {top_n:d})"
    candidate_ranks = watch_counts.selectExpr(
        "*",
        f"explode(sequence(1L, watched + {top_n:d}, {_RANKS_PER_ROW})) AS first_rank",
    ).selectExpr("*", f"explode(sequence(first_rank, {last_rank})) AS rank")
    score = (
        F.expr(f"{_POPULARITY_WEIGHT}D * watched * watchers")
        / watch_counts.agg(F.count("*")).scalar()
    )
    candidates = join_dimension(
        candidate_ranks, ranked, ["rank"], spread_by=["watcher_id"]
    )
    return candidates.select(*_INTERACTION_KEY, score.alias("vote"))


def evaluate_recommendations(watch_lists: DataFrame, min_targets: int = 5) -> DataFrame:
    """Hold out the latest target of each watcher with at least `min_targets`, and flag the hits."""
    interactions = (
        explode_list_entries(watch_lists)
        .filter("target != ''")
        .groupBy(*_INTERACTION_KEY)
        .agg(F.expr("min(struct(list_id, target_pos)) AS added"))
    )
    held_out = (
        interactions.groupBy("watcher_id")
        .agg(
            *exprs(
                "count(*) AS watched",
                "max_by(struct(platform, target), added) AS newest",
            )
        )
        .filter(f"watched >= {min_targets:d}")
        .selectExpr("watcher_id", "newest.*", "true AS is_hidden")
    )
    flagged = materialize(
        interactions.join(held_out, _INTERACTION_KEY, "left").drop("added")
    )
    recommendations = recommend(
        flagged.filter("is_hidden IS NULL").select(*_INTERACTION_KEY)
    )
    return recommendations.join(
        flagged.filter("is_hidden"), _INTERACTION_KEY, "left"
    ).selectExpr(*recommendations.columns, "is_hidden IS TRUE AS is_hidden")
