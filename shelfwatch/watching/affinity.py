"""Exact co-occurrence counts for products watched by the same users.

Target pairs are enumerated only within short lists. For long lists, however many there are,
targets on exactly the same lists share a signature (`kind`), and signatures are compared instead.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.frames import prefix_columns
from shelfwatch.operators.numbering import number_rows
from shelfwatch.operators.ranking import top_n_per_key
from shelfwatch.operators.skew import block_join, join_dimension
from shelfwatch.schemas import TARGET_KEY
from shelfwatch.sources.files import Materializer, materialize, scratch
from shelfwatch.watching.lists import explode_list_entries

_SIGNATURE_PAIR_KEY = ["kind", "other_kind"]
# A 128-bit signature of a set of watchers.
_WATCHER_SIGNATURE = "struct(bit_xor(xxhash64(1, watcher_id)) AS a, bit_xor(xxhash64(2, watcher_id)) AS b)"


def co_watched_targets(watch_lists: DataFrame, **options: int) -> DataFrame:
    """Return each target's `nearest_targets`, with lift (observed over expected co-occurrence)."""
    listings = (
        explode_list_entries(watch_lists)
        .filter("target != ''")
        .select("watcher_id", *TARGET_KEY)
    )
    total_watchers = listings.agg(F.countDistinct("watcher_id")).scalar()
    lift = total_watchers * F.expr(
        "both_watchers / (double(watchers) * other_watchers)"
    )
    nearest = nearest_targets(listings, **options)
    return nearest.withColumn("lift", lift).drop("watchers", "other_watchers")


def nearest_targets(
    listings: DataFrame, neighbours: int = 5, min_shared: int = 3, long_list: int = 200
) -> DataFrame:
    """Return each target's top `neighbours` by shared watchers, given (watcher, target) rows.

    `long_list` is the minimum length of a list treated as long. It does not affect the result.
    """
    deduplicated = listings.distinct()
    watcher_counts = deduplicated.groupBy(*TARGET_KEY).agg(
        F.expr("count(*) AS watchers")
    )
    with scratch(listings.sparkSession) as keep:
        # Assign surrogate keys in tie-break order, so only integers need to be shuffled.
        frequent_targets = watcher_counts.filter(f"watchers >= {min_shared:d}")
        targets, _ = number_rows(frequent_targets, TARGET_KEY, "no", keep=keep)
        indexed = join_dimension(
            deduplicated,
            targets,
            TARGET_KEY,
            spread_by=["watcher_id"],
            sample_from=listings,
        )
        entries = keep(indexed.select("watcher_id", "no"))
        lengths = entries.groupBy("watcher_id").agg(F.expr("count(*) AS length"))
        long_lists = keep(lengths.filter(f"length >= {long_list:d}"))
        with_lengths = keep(
            join_dimension(
                entries, long_lists, ["watcher_id"], "left", spread_by=["no"]
            )
        )
        candidates = _generate_candidate_pairs(
            with_lengths, neighbours, min_shared, keep
        )
        rank_order = [F.desc("both_watchers"), "other_no"]
        ranked = keep(
            top_n_per_key(candidates, ["no"], rank_order, neighbours, "neighbour_rank")
        )
        return materialize(
            _join_both_targets(ranked, targets, "inner").select(
                *TARGET_KEY,
                "neighbour_rank",
                "other_platform",
                "other_target",
                "both_watchers",
                "watchers",
                "other_watchers",
            )
        )


def _join_both_targets(pairs: DataFrame, target_dim: DataFrame, how: str) -> DataFrame:
    joined = join_dimension(pairs, target_dim, ["no"], how, spread_by=["other_no"])
    other_dim = prefix_columns(target_dim, "other_")
    return join_dimension(
        joined, other_dim, ["other_no"], how, spread_by=["no"], sample_from=pairs
    )


def _meetings(
    left: DataFrame, right: DataFrame, column: str, keep: Materializer
) -> DataFrame:
    """Join on `watcher_id`, returning one row per pair of `column` values and shared watcher."""
    prefixed_right = prefix_columns(
        right.select("watcher_id", column), "other_", ["watcher_id"]
    )
    joined = block_join(
        left.select("watcher_id", column), prefixed_right, ["watcher_id"], keep=keep
    )
    return joined.select(column, f"other_{column}")


def _generate_candidate_pairs(
    entries: DataFrame, neighbours: int, min_shared: int, keep: Materializer
) -> DataFrame:
    """Return every pair that could rank in the top N, with its exact `both_watchers` count.

    Candidates are pairs that share a short list, plus the first few targets of the signatures that
    overlap most with a target's own, as targets with one signature are otherwise interchangeable.
    """
    short_entries = entries.filter("length IS NULL")
    long_entries = entries.filter("length IS NOT NULL")
    signatures = keep(
        long_entries.groupBy("no").agg(F.expr(f"{_WATCHER_SIGNATURE} AS kind"))
    )
    pair_counts = (
        _meetings(short_entries, short_entries, "no", keep)
        .groupBy("no", "other_no")
        .count()
    )
    pairs = keep(_join_both_targets(keep(pair_counts), signatures, "left"))
    # Take one extra, since a target may be paired with itself.
    representatives = keep(
        top_n_per_key(signatures, ["kind"], ["no"], neighbours + 1, "seat")
    )
    memberships = join_dimension(
        long_entries,
        representatives.filter("seat = 1"),
        ["no"],
        spread_by=["watcher_id"],
    )
    overlaps = keep(
        _count_long_list_overlaps(
            keep(memberships),
            pairs.select(*_SIGNATURE_PAIR_KEY).dropna(),
            min_shared,
            keep,
        )
    )

    frequent_pairs = overlaps.filter(f"overlap >= {min_shared:d}")
    candidates = join_dimension(
        frequent_pairs,
        prefix_columns(representatives, "other_"),
        ["other_kind"],
        spread_by=["kind"],
    )
    top_candidates = keep(
        top_n_per_key(
            candidates, ["kind"], [F.desc("overlap"), "other_no"], neighbours + 1
        )
    )
    long_list_pairs = join_dimension(
        signatures, top_candidates, ["kind"], spread_by=["no"]
    ).select("no", "other_no", "overlap")
    return (
        join_dimension(
            pairs, overlaps, _SIGNATURE_PAIR_KEY, "left", spread_by=["no", "other_no"]
        )
        .selectExpr("no", "other_no", "count + coalesce(overlap, 0) AS both_watchers")
        .union(long_list_pairs)
        .filter(f"no != other_no AND both_watchers >= {min_shared:d}")
        .groupBy("no", "other_no")
        .agg(F.expr("max(both_watchers) AS both_watchers"))
    )


def _count_long_list_overlaps(
    memberships: DataFrame,
    required_pairs: DataFrame,
    min_shared: int,
    keep: Materializer,
) -> DataFrame:
    """Count shared long lists for `required_pairs` and all signature pairs reaching `min_shared`.

    Uses prefix filtering: a qualifying pair still shares a list after excluding one signature's
    `min_shared - 1` longest lists. Those are only looked up afterwards, so they generate no pairs.
    """
    longest = keep(
        top_n_per_key(
            memberships, ["kind"], [F.desc("length"), "watcher_id"], min_shared - 1
        )
    )
    shorter = keep(memberships.join(longest, ["kind", "watcher_id"], "anti"))
    total_overlap = F.expr("sum(overlap) AS overlap")
    pairs = _meetings(shorter, memberships, "kind", keep).selectExpr(
        "*", "1L AS overlap"
    )
    pairs = keep(
        pairs.union(required_pairs.selectExpr("*", "0L"))
        .groupBy(*_SIGNATURE_PAIR_KEY)
        .agg(total_overlap)
    )
    excluded_lists = join_dimension(
        pairs, longest.select("kind", "watcher_id"), ["kind"], spread_by=["other_kind"]
    )
    other_lists = memberships.selectExpr("kind AS other_kind", "watcher_id")
    extra_matches = join_dimension(
        excluded_lists,
        other_lists,
        other_lists.columns,
        "semi",
        spread_by=["kind"],
        sample_from=pairs,
    )
    return (
        pairs.union(extra_matches.selectExpr(*_SIGNATURE_PAIR_KEY, "1L"))
        .groupBy(*_SIGNATURE_PAIR_KEY)
        .agg(total_overlap)
    )
