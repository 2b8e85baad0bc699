"""Mix sources to target weights using balanced sampling.

A source sampled for 1.4 epochs contributes every document once, plus an extra copy with
probability 0.4. The cube method samples the extra copies so that the source's token and document
totals are met almost exactly, avoiding the variance of Bernoulli sampling. Large sources run the
flight phase in blocks. Undecided units are regrouped into fewer blocks and the phase is repeated
until only one small landing phase per source remains.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm import cube
from shelfwatch.llm.columns import (
    broadcast_or_salted_join,
    doc_key,
    pack_row,
    text_or_empty,
    unpack_row,
)
from shelfwatch.operators.frames import exprs, union_all
from shelfwatch.operators.skew import spread
from shelfwatch.sources.files import Materializer, materialize, scratch

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SAMPLING_UNIT_KEY = ["stratum", "doc_key"]


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of `budget` times the corpus word count, up to `max_epochs` per source."""

    budget: float = 1.0
    max_epochs: float = 3.0
    seed: int = 0
    block_rows: int = 4096

    def __post_init__(self):
        if self.block_rows < 2 * cube.LANDING_UNITS:
            raise ValueError(f"block_rows must be at least {2 * cube.LANDING_UNITS}")


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return `doc_id`, `source`, `size`, `source_size`, `target` and `copies` for each row.

    Sizes are word counts of the full text, and null text counts as zero. The budget is allocated
    to sources by their `weight` in `weights`; any excess over a source's cap is redistributed by
    weight. A null source is treated like any other, and a source with no weight or no words gets
    no copies. Duplicate rows all count and are sampled as one unit, and null ids need no special
    handling. The sample depends only on the rows and the seed. Other input columns are ignored,
    and empty input gives empty output.
    """
    with scratch(docs.sparkSession) as materializer:
        plan = _build_plan(docs, weights, config, materializer)
        columns = (
            "doc_key.doc_id",
            "stratum.source",
            "size",
            "source_size",
            "target",
            "copies",
        )
        return materialize(plan.select(*columns))


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return the copies of each row planned by `plan_mix`, numbered from 1 in `epoch`.

    An existing `epoch` column is overwritten, and all other columns are unchanged.
    """
    with scratch(docs.sparkSession) as materializer:
        plan = _build_plan(docs, weights, config, materializer)
        selected = materialize(
            plan.filter("copies > 0").select(*_SAMPLING_UNIT_KEY, "copies").distinct()
        )
    rows = broadcast_or_salted_join(
        pack_row(docs, _stratum(), doc_key()), selected, _SAMPLING_UNIT_KEY
    )
    return unpack_row(
        rows.withColumn("epoch", F.expr("explode(sequence(1, copies))")), "epoch"
    )


def _stratum() -> Column:
    """Wrap `source` in a struct to make a null-safe join key."""
    return F.struct("source").alias("stratum")


def _build_plan(
    docs: DataFrame, weights: DataFrame, config: MixConfig, materializer: Materializer
) -> DataFrame:
    word_count = (
        F.regexp_count(text_or_empty(), F.lit(_WORD_PATTERN))
        .cast("bigint")
        .alias("size")
    )
    rows = materializer(
        spread(docs.select("doc_id", "text", "source")).select(
            _stratum(), doc_key(), word_count
        )
    )
    totals = rows.groupBy("stratum").agg(
        *exprs("sum(size) AS source_size", "count(*) AS n_rows")
    )
    source_weights = weights.groupBy(_stratum()).agg(
        F.expr("double(sum(weight)) AS weight")
    )
    sources = materializer(
        totals.join(source_weights.filter("weight > 0"), "stratum", "left").fillna(
            0, "weight"
        )
    )
    cap = config.max_epochs * F.col("source_size")
    target = F.least(
        cap, _solve_words_per_weight(sources, cap, config.budget) * F.col("weight")
    )
    epochs = F.least(
        target / F.greatest("source_size", F.lit(1)), F.lit(config.max_epochs)
    )
    with_epochs = broadcast_or_salted_join(rows, sources, ["stratum"]).withColumns(
        {"target": target, "epochs": epochs}
    )
    units = (
        with_epochs.filter("epochs % 1 > 0")
        .groupBy(*_SAMPLING_UNIT_KEY)
        .agg(
            *exprs(
                "double(sum(size)) AS tokens",
                "double(count(*)) AS documents",
                "max(epochs % 1) AS chance",
                f"ceil(max(n_rows) / {config.block_rows:d}) AS blocks",
            )
        )
    )
    sampled = _sample_units(units, config, materializer).select(
        *_SAMPLING_UNIT_KEY, F.lit(1).alias("extra")
    )
    copies = F.expr("int(floor(epochs)) + coalesce(extra, 0)")
    return broadcast_or_salted_join(
        with_epochs, sampled, _SAMPLING_UNIT_KEY, "left"
    ).withColumn("copies", copies)


def _solve_words_per_weight(sources: DataFrame, cap: Column, budget: float) -> float:
    """Solve for words per unit of weight by water-filling.

    The level is raised until the uncapped sources use up the remaining budget.
    """
    level = 0.0
    while True:
        is_capped = cap <= level * F.col("weight")
        remaining_words, uncapped_weight = sources.agg(
            budget * F.sum("source_size") - F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if not uncapped_weight or remaining_words / uncapped_weight <= level:
            return level
        level = remaining_words / uncapped_weight


def _sample_units(
    units: DataFrame, config: MixConfig, materializer: Materializer
) -> DataFrame:
    """Sample units with the cube method, using `chance` as the inclusion probability."""

    def sample_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("draw")
        balancing_vars = block["tokens"].to_numpy(), block["documents"].to_numpy()
        rng = np.random.default_rng(abs(block["draw"][0].as_py()))
        probabilities = cube.run_flight_phase(
            block["chance"].to_numpy(), *balancing_vars, rng
        )
        if block["blocks"][0].as_py() == 1:
            probabilities = cube.landing(probabilities, *balancing_vars)
        block = block.drop_columns(["chance", "draw", "block"]).append_column(
            "chance", [probabilities]
        )
        return block.filter(probabilities > 0)

    stages = []
    next_block_count = F.ceil(F.col("blocks") * cube.LANDING_UNITS / config.block_rows)
    while not stages or not units.isEmpty():
        hashed_units = units.withColumn(
            "draw",
            F.xxhash64(*_SAMPLING_UNIT_KEY, F.lit(config.seed), F.lit(len(stages))),
        )
        blocks = hashed_units.withColumn("block", F.pmod("draw", "blocks")).groupBy(
            "stratum", "block"
        )
        stages.append(materializer(blocks.applyInArrow(sample_block, units.schema)))
        units = stages[-1].filter("chance < 1").withColumn("blocks", next_block_count)
    return union_all(stages).filter("chance = 1")
