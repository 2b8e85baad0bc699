"""Find near-duplicate groups with an inverted index join on MinHash signature coordinates.

1. Collapse rows with identical shingle sets into one node.
2. Index each node by its (coordinate, value) tokens. Two nodes that match on enough coordinates
   must share one of their rarest tokens, so the join uses only that prefix (prefix filtering).
3. Compare each node with its leader, the most central node in its posting lists. This resolves
   most of a group, whatever its size, with one comparison per member.
4. Split posting lists that still contain unconnected nodes into tiles and count collisions per
   tile. Verify pairs that meet the match threshold on full shingle sets, grouped by bucket
   (`parcel`), so that a set is shuffled once per bucket of candidates instead of once per candidate.
5. Compute connected components over the verified edges.

Only step 4 is superlinear, as it compares a posting list's unresolved nodes with the rest of that
list. When that exceeds one tile, an exact bound first prunes nodes that cannot have a match there.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.columns import (
    broadcast_or_salted_join,
    doc_key,
    pack_row,
    apply_text_udf,
    unpack_row,
)
from shelfwatch.llm.minhash import (
    NearDedupConfig,
    verify_candidate_pairs,
    count_collisions,
)
from shelfwatch.llm.sieve import bloom_filter_join
from shelfwatch.operators.components import connected_components
from shelfwatch.operators.frames import exprs
from shelfwatch.operators.ranking import top_n_per_key
from shelfwatch.operators.skew import partition_count, salt_count_expr, spread
from shelfwatch.sources.files import Materializer, materialize, scratch

_SKETCH_SCHEMA = "struct<n_shingles bigint, set_hash binary, tokens array<bigint>>"
_UNCOUNTED = 1 << 40


def find_near_duplicate_groups(
    docs: DataFrame, nearness: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row.

    `component_id` is the smallest `doc_id` in the row's connected component of near-duplicates,
    and that document is kept. The full text is split into words on ASCII whitespace, with A-Z
    lowercased. Text that is null or has no words matches nothing. Duplicate rows get identical
    results. A null id ranks last and is kept only if its group has no other id. Other input
    columns are ignored, and empty input gives empty output.
    """
    with scratch(docs.sparkSession) as keep:
        rows = _assign_components(docs, nearness, keep).selectExpr(
            "doc_key.doc_id", "n_shingles", "component"
        )
        grouped = rows.filter("component IS NOT NULL").groupBy("component")
        min_ids = keep(grouped.agg(F.min("doc_id").alias("first_id")))
        return materialize(
            broadcast_or_salted_join(rows, min_ids, ["component"], "left")
            .selectExpr(
                "doc_id", "n_shingles", "coalesce(first_id, doc_id) AS component_id"
            )
            .withColumn("kept", F.expr("doc_id <=> component_id"))
        )


def drop_near_duplicates(
    docs: DataFrame, nearness: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicate_groups` group, with its columns unchanged.

    The row with the smallest `doc_id` is kept. Ties are broken by column hashes, and only one of
    several identical rows is kept. Rows with no words belong to no group and are all kept.
    """
    with scratch(docs.sparkSession) as keep:
        rows = _assign_components(docs, nearness, keep).filter("component IS NOT NULL")
        members = keep(rows.groupBy("component", "doc_key").count())
        order = [F.col("doc_key.doc_id").asc_nulls_last(), "doc_key.text_hash"]
        representatives = keep(top_n_per_key(members, ["component"], order, 1))
        duplicates = members.join(
            representatives.filter("count = 1"), "doc_key", "anti"
        )
        duplicate_keys = materialize(duplicates.select("doc_key"))
        tied_keys = materialize(representatives.filter("count > 1").select("doc_key"))
    keyed_rows = pack_row(docs, doc_key())
    row_hash = F.xxhash64(F.col("row").cast("string"))
    tied_rows = bloom_filter_join(keyed_rows, tied_keys, "doc_key", "left_semi")
    unique_rows = bloom_filter_join(keyed_rows, duplicate_keys, "doc_key", "left_anti")
    return unpack_row(
        unique_rows.unionByName(top_n_per_key(tied_rows, ["doc_key"], [row_hash], 1))
    )


def _assign_components(
    docs: DataFrame, nearness: NearDedupConfig, keep: Materializer
) -> DataFrame:
    """Return each row's `doc_key`, `n_shingles` and `component` (null for isolated rows)."""
    texts = spread(docs.select(doc_key(), "text"))
    sketches = keep(
        texts.withColumn(
            "sketch", apply_text_udf(nearness.sketch, _SKETCH_SCHEMA, F.col("text"))
        ).select("doc_key", "sketch.*", F.monotonically_increasing_id().alias("node"))
    )
    duplicate_sets = keep(
        sketches.filter("n_shingles > 0")
        .groupBy("set_hash")
        .agg(*exprs("min(node) AS original", "count(*) AS n_rows"))
        .filter("n_rows > 1")
    )
    rows = broadcast_or_salted_join(
        sketches, duplicate_sets, ["set_hash"], "left", spread_by=["node"]
    )
    nodes = rows.filter("n_shingles > 0 AND node = coalesce(original, node)")
    candidates = _find_candidates(nodes, texts, nearness, keep)
    labelled = keep(_label_by_leader(candidates, nearness, keep))
    components = _resolve_components(
        labelled, _find_remaining_links(labelled, candidates, nearness, keep), keep
    )
    members = rows.selectExpr(
        "doc_key", "n_shingles", "original", "coalesce(original, node) AS node"
    )
    return broadcast_or_salted_join(members, components, ["node"], "left").selectExpr(
        "doc_key", "n_shingles", "coalesce(component, original) AS component"
    )


def _explode_prefix_tokens(nearness: NearDedupConfig) -> Column:
    """Emit a (`place`, `token`) row per token that could be a near-duplicate pair's first match."""
    prefix_length = f"size(tokens) - {nearness.least_collisions - 1}"
    return F.expr(f"posexplode(slice(tokens, 1, {prefix_length})) AS (place, token)")


def _rank_tokens(nodes: DataFrame, nearness: NearDedupConfig) -> DataFrame:
    """Return nodes that share enough `tokens` with others, with those tokens sorted rarest first.

    The postings are shuffled once. Hot tokens that would dominate a task are salted and not
    counted, since they only need to sort after all counted tokens.
    """
    postings = nodes.select("node", F.explode("tokens").alias("token"))
    count_sql = (
        "count(*) OVER (PARTITION BY token, if(salts > 1, pmod(hash(node), salts), 0))"
    )
    frequency_sql = f"if(salts > 1, salts * {_UNCOUNTED}L, {count_sql})"
    sorted_tokens_sql = "sort_array(collect_list(struct(n, token))).token AS tokens"
    return (
        postings.withColumn(
            "salts", F.expr(salt_count_expr(postings, ["token"]) or "1")
        )
        .withColumn("n", F.expr(frequency_sql))
        .filter("n > 1")
        .groupBy("node")
        .agg(*exprs(sorted_tokens_sql, "sum(ln(n)) AS centrality"))
        .filter(F.size("tokens") >= nearness.least_collisions)
    )


def _find_candidates(
    nodes: DataFrame, texts: DataFrame, nearness: NearDedupConfig, keep: Materializer
) -> DataFrame:
    """Return nodes that share a prefix token, with their `tokens`, `shingles` and `leader`."""
    ranked = keep(_rank_tokens(nodes, nearness))
    prefixes = ranked.select("node", "centrality", _explode_prefix_tokens(nearness))
    posting_lists = keep(
        prefixes.groupBy("token")
        .agg(*exprs("max(struct(centrality, node)) AS centre", "count(*) AS n"))
        .filter("n > 1")
    )
    leaders = (
        broadcast_or_salted_join(prefixes, posting_lists, ["token"], spread_by=["node"])
        .groupBy("node")
        .agg(F.expr("max(centre).node AS leader"))
    )
    candidate_nodes = keep(
        leaders.join(nodes.select("node", "doc_key", "n_shingles"), "node")
    )
    candidate_texts = bloom_filter_join(texts, candidate_nodes, "doc_key", keep=keep)
    candidates = candidate_texts.dropDuplicates(["node"]).join(ranked, "node")
    shingles = apply_text_udf(nearness.shingles, "array<bigint>", F.col("text")).alias(
        "shingles"
    )
    return keep(candidates.select("node", "leader", "n_shingles", "tokens", shingles))


def _label_by_leader(
    candidates: DataFrame, nearness: NearDedupConfig, keep: Materializer
) -> DataFrame:
    """Assign each node a `label` and a `parcel`.

    The label is the node's leader if the two are near-duplicates, otherwise the node itself.
    `parcel` identifies a bounded-size bucket of nodes with the same leader.
    """
    load_sql = f"greatest(n_shingles / {nearness.block_shingles:d}, 1 / {nearness.block_rows:d})"
    leaders = keep(
        candidates.groupBy(F.col("leader").alias("node"))
        .agg(F.expr(f"ceil(sum({load_sql})) AS parcels"))
        .join(candidates, "node")
        .selectExpr(
            "node AS leader",
            "parcels",
            "tokens AS its_tokens",
            "shingles AS its_shingles",
        )
    )
    collisions = F.size(F.array_intersect("tokens", "its_tokens"))
    overlap = F.size(F.array_intersect("shingles", "its_shingles")).cast("bigint")
    is_near_duplicate = (collisions >= nearness.least_collisions) & nearness.reached(
        overlap, F.col("n_shingles"), F.size("its_shingles")
    )
    return broadcast_or_salted_join(
        candidates, leaders, ["leader"], spread_by=["node"]
    ).select(
        "node",
        "n_shingles",
        "tokens",
        F.when(is_near_duplicate, F.col("leader"))
        .otherwise(F.col("node"))
        .alias("label"),
        F.expr("xxhash64(leader, pmod(xxhash64(node), parcels)) AS parcel"),
    )


def _find_multi_label_postings(postings: DataFrame) -> DataFrame:
    """Return statistics for posting lists with more than one label.

    `n_main` counts the nodes with the most common label, and `n_open` counts the rest.
    """
    members_hash_sql = "bit_xor(xxhash64(node)) AS members"
    return (
        postings.groupBy("token", "label")
        .agg(
            *exprs(
                "count(*) AS n",
                members_hash_sql,
                "sum(place) AS depth",
                "min(n_shingles) AS smallest",
            )
        )
        .groupBy("token")
        .agg(
            *exprs("max(struct(n, label)).label AS main_label", "max(n) AS n_main"),
            *exprs("sum(n) - max(n) AS n_open", "bit_xor(members) AS members"),
            *exprs("sum(depth) AS depth", "min(smallest) AS smallest"),
        )
        .filter("n_open > 0")
    )


def _prune_postings(
    postings: DataFrame,
    oversized_lists: DataFrame,
    candidates: DataFrame,
    nearness: NearDedupConfig,
    keep: Materializer,
) -> DataFrame:
    """Remove nodes from `oversized_lists` that provably cannot match any other member.

    A node's similarity has an upper bound: at best, it shares all of its non-unique shingles with
    the list's smallest member. This empties lists of pages that share only a template.
    """
    min_sizes = keep(oversized_lists.select("token", "smallest"))
    with_min_size = broadcast_or_salted_join(
        postings, min_sizes, ["token"], "left", spread_by=["node"]
    )
    members = keep(
        with_min_size.filter("smallest IS NOT NULL").select("node").distinct()
    )
    unique_counts = keep(
        broadcast_or_salted_join(candidates, members, ["node"], spread_by=["node"])
        .select("node", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(*exprs("count(*) AS holders", "min(node) AS node"))
        .filter("holders = 1")
        .groupBy("node")
        .agg(F.count("*").alias("n_private"))
    )
    max_overlap = F.expr("n_shingles - coalesce(n_private, 0)")
    can_match = nearness.reached(max_overlap, F.col("n_shingles"), F.col("smallest"))
    joined = broadcast_or_salted_join(
        with_min_size, unique_counts, ["node"], "left", spread_by=["token"]
    )
    return joined.filter(F.isnull("smallest") | can_match).select(*postings.columns)


def _unsettled_tiles(
    labelled: DataFrame,
    candidates: DataFrame,
    nearness: NearDedupConfig,
    keep: Materializer,
) -> DataFrame:
    """Replicate the postings of multi-label lists into tiles keyed by (`token`, `low`, `high`).

    Nodes with a list's most common label go in its last blocks, which are never paired with each
    other. Lists with identical members are deduplicated, keeping the rarest token.
    """
    postings = labelled.select("*", _explode_prefix_tokens(nearness))
    posting_lists = keep(_find_multi_label_postings(postings))
    oversized_lists = posting_lists.filter(
        f"n_open > {nearness.block_rows**2}L / (n_open + n_main)"
    )
    if not oversized_lists.isEmpty():
        postings = _prune_postings(
            postings, oversized_lists, candidates, nearness, keep
        )
        posting_lists = _find_multi_label_postings(postings)
    block_counts = (
        f"ceil(n_{kind} / {nearness.block_rows:d}) AS {kind}_blocks"
        for kind in ("main", "open")
    )
    distinct_lists = top_n_per_key(
        posting_lists, ["main_label", "members"], ["depth"], 1
    )
    posting_lists = keep(
        distinct_lists.selectExpr("token", "main_label", *block_counts)
    )
    block_sql = """if(label = main_label, open_blocks + pmod(xxhash64(node), main_blocks),
                  pmod(xxhash64(node), open_blocks))"""
    partner_blocks_sql = "open_blocks + if(block < open_blocks, main_blocks, 0)"
    return (
        broadcast_or_salted_join(postings, posting_lists, ["token"], spread_by=["node"])
        .withColumn("block", F.expr(block_sql))
        .withColumn("other", F.expr(f"explode(sequence(0, {partner_blocks_sql} - 1))"))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .select(*postings.columns, "block", "low", "high")
    )


def _find_remaining_links(
    labelled: DataFrame,
    candidates: DataFrame,
    nearness: NearDedupConfig,
    keep: Materializer,
) -> DataFrame:
    """Return edges (`a`, `b`) between the labels of near-duplicates not connected by a leader."""
    min_collisions = nearness.least_collisions
    num_partitions = partition_count(labelled.sparkSession)

    def count_tile_collisions(tile: pa.Table) -> pa.Table:
        return count_collisions(tile, nearness, min_collisions)

    def verify_tile(tile: pa.Table) -> pa.Table:
        return verify_candidate_pairs(tile, nearness)

    # Use fixed partition counts because a tile's compute cost is not proportional to its byte size.
    pairs = (
        _unsettled_tiles(labelled, candidates, nearness, keep)
        .repartition(num_partitions, "token", "low", "high")
        .groupBy("token", "low", "high")
        .applyInArrow(
            count_tile_collisions,
            "low bigint, high bigint, node bigint, partners array<bigint>",
        )
        .groupBy("low", "high", "node")
        .agg(F.flatten(F.collect_list("partners")).alias("partners"))
    )
    return (
        pairs.join(labelled.select("node", "label"), "node")
        .join(candidates.select("node", "shingles"), "node")
        .repartition(num_partitions, "low", "high")
        .groupBy("low", "high")
        .applyInArrow(verify_tile, "a bigint, b bigint")
    )


def _resolve_components(
    labelled: DataFrame, edges: DataFrame, keep: Materializer
) -> DataFrame:
    """Return the `component` of each labelled `node`. Connected components runs on labels only."""
    labels = labelled.select("node", "label")
    label_nodes = labels.selectExpr("label AS node").distinct()
    label_edges = labels.join(label_nodes, "node").selectExpr("node AS a", "label AS b")
    components = connected_components(edges.union(label_edges)).withColumnRenamed(
        "node", "label"
    )
    joined = broadcast_or_salted_join(
        labels, components, ["label"], "left", spread_by=["node"]
    )
    return keep(joined.selectExpr("node", "coalesce(component, label) AS component"))
