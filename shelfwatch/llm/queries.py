"""Queries that run each corpus operator on a full table using the project's default settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm import recipe
from shelfwatch.llm.decontamination import flag_contamination
from shelfwatch.llm.deobfuscation import fit_character_model
from shelfwatch.llm.exact_dedup import find_exact_duplicate_groups
from shelfwatch.llm.language import fit_language_model, identify_languages
from shelfwatch.llm.licenses import scan_licenses
from shelfwatch.llm.line_dedup import drop_common_lines
from shelfwatch.llm.mixing import plan_mix
from shelfwatch.llm.near_dedup import find_near_duplicate_groups
from shelfwatch.llm.quality import fit_quality_model, score_quality
from shelfwatch.llm.tables import read_corpus_table
from shelfwatch.llm.toxicity import fit_toxicity_model, score_toxicity
from shelfwatch.llm.url_filter import RULE_SCHEMA, apply_url_rules
from shelfwatch.operators.frames import local_frame


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the non-holdout documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(~recipe.is_language_holdout()))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id",
        recipe.is_language_holdout().alias("held_out"),
        "lang_pred",
        "score",
        "rejected",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes under the default source weights."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return plan_mix(docs, recipe.assign_cyclic_weights(docs)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets the quality threshold."""
    model = fit_quality_model(recipe.load_training_examples(spark, data_dir, "quality"))
    return _select_predictions(
        score_quality(_texts(spark, data_dir), model), recipe.QUALITY_THRESHOLD
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the default URL rules to each page. URLs that match no rule are allowed."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(
        pages, local_frame(spark, recipe.URL_RULES, RULE_SCHEMA)
    ).drop("url")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the closest match."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return flag_contamination(_texts(spark, data_dir), benchmark).drop("text")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication retains it."""
    return find_near_duplicate_groups(_texts(spark, data_dir))


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of dropped boilerplate lines and a hash of the remaining text."""
    return drop_common_lines(_texts(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication retains it."""
    return find_exact_duplicate_groups(_texts(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it meets the toxicity threshold."""
    docs = _texts(spark, data_dir)
    examples = recipe.load_training_examples(spark, data_dir, "toxic")
    model = fit_toxicity_model(examples, fit_character_model(docs))
    return _select_predictions(score_toxicity(docs, model), recipe.TOXICITY_THRESHOLD)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the position of its first notice."""
    scanned = scan_licenses(_texts(spark, data_dir)).withColumn(
        "notice", F.get("notices", 0)
    )
    return scanned.selectExpr(
        "doc_id",
        "size(notices) AS n_notices",
        "nullif(array_join(array_sort(array_distinct(notices.license)), ' AND '), '') AS licenses",
        "notice.start AS first_start",
        "notice.end AS first_end",
        "array_min(notices.similarity) AS least_similarity",
    )


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", recipe.is_label_holdout().alias("held_out"), "score", predicted
    )
