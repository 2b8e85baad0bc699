"""Build a training mix from raw documents: filter, deduplicate, decontaminate and mix.

Every stage takes the Spark session, the previous stage's output, and the data directory holding
the auxiliary tables. Stages preserve all input columns regardless of name and return an empty
output for an empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.llm import recipe
from shelfwatch.llm.decontamination import drop_contaminated
from shelfwatch.llm.exact_dedup import drop_exact_copies
from shelfwatch.llm.mixing import mix_sources
from shelfwatch.llm.near_dedup import drop_near_duplicates
from shelfwatch.llm.quality import drop_low_quality, fit_quality_model
from shelfwatch.llm.tables import read_corpus_table
from shelfwatch.sources.files import materialize, scratch


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty and low-quality texts using a classifier fit on the labels in `sf_dir`."""
    model = fit_quality_model(recipe.load_training_examples(spark, sf_dir, "quality"))
    return drop_low_quality(docs, model, recipe.QUALITY_THRESHOLD)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the largest id. Null and empty texts are treated as equal."""
    return drop_exact_copies(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id per cluster. Rows with no words are kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark item from `sf_dir`. Rows with no words are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows to match the source weights and add `epoch`. Null counts as its own source."""
    return mix_sources(docs, recipe.assign_cyclic_weights(docs))


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each result to the shared directory.

    Intermediate results are deleted before returning.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with scratch(spark) as checkpoint:
        for stage in intermediate_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
