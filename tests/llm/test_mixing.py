"""Tests for mix targets against a water-filling reference, and for balanced, unbiased sampling."""

import numpy as np
import pytest

from shelfwatch.llm import cube, queries
from shelfwatch.llm.mixing import MixConfig, mix_sources, plan_mix
from shelfwatch.operators.frames import local_frame
from tests.support import rows_of


def expected_mix_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: n % 3 + 1 for n, source in enumerate(sources)}
    targets = {}
    while True:
        level = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped_sources = [
            source
            for source, weight in weights.items()
            if level * weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: level * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def test_flight_phase_preserves_totals_and_expected_inclusion_probabilities():
    rng = np.random.default_rng(0)
    initial_probs = rng.random(60)
    tokens = rng.integers(0, 4, 60) ** 4.0
    documents = np.ones(60)
    trials = np.array(
        [
            cube.run_flight_phase(initial_probs, tokens, documents, rng)
            for _ in range(1000)
        ]
    )
    assert np.allclose(trials @ tokens, initial_probs @ tokens)
    assert np.allclose(trials.sum(axis=1), initial_probs.sum())
    assert (trials % 1 > 0).sum(axis=1).max() <= cube.LANDING_UNITS
    assert np.abs(trials.mean(axis=0) - initial_probs).max() < 0.06


@pytest.mark.parametrize("corpus", ["sample_corpus", "awkward_corpus"])
def test_targets_are_capped_and_excess_is_redistributed(spark, request, corpus):
    rows = queries.source_mix(spark, request.getfixturevalue(corpus)).collect()
    rows_by_source = {
        row.source: [other for other in rows if other.source == row.source]
        for row in rows
    }
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    assert {row.source: row.source_size for row in rows} == sizes
    assert {row.source: row.target for row in rows} == pytest.approx(
        expected_mix_targets(sizes)
    )
    assert all(0 <= row.taken <= 3 * row.size for row in rows)
    if corpus == "sample_corpus":
        for source_rows in rows_by_source.values():
            assert sum(row.taken for row in source_rows) == pytest.approx(
                source_rows[0].target, rel=0.01
            )


def test_multi_block_source_meets_targets_regardless_of_partitioning(spark):
    docs_df = spark.range(3000).selectExpr(
        "id AS doc_id",
        "repeat('word ', 1 + pmod(hash(id), 200)) AS text",
        "CASE WHEN id % 10 < 7 THEN 'large' WHEN id % 10 = 7 THEN 'unwanted' END AS source",
    )
    weights_df = local_frame(
        spark, [("large", 1.0), (None, 1.0)], "source string, weight double"
    )
    config = MixConfig(block_rows=100)
    plan = plan_mix(docs_df, weights_df, config).toPandas().fillna("none")
    for _, group in plan.groupby("source"):
        target = group.target.max()
        epochs = group.target.max() / group.source_size.max()
        assert abs((group["size"] * group.copies).sum() - target) <= 10
        assert abs(group.copies.sum() - epochs * len(group)) <= 2
    assert plan[plan.source == "unwanted"].copies.sum() == 0
    expected = [
        (n, e + 1) for n, copies in zip(plan.doc_id, plan.copies) for e in range(copies)
    ]
    mixed_df = mix_sources(docs_df.repartition(7), weights_df, config)
    assert rows_of(mixed_df, "doc_id", "epoch") == sorted(expected)
