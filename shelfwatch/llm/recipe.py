"""Default corpus preparation settings: holdout folds, thresholds, URL rules and source weights."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.tables import read_corpus_table
from shelfwatch.operators.numbering import number_rows
from shelfwatch.operators.skew import broadcast_if_small
from shelfwatch.sources.files import materialize

QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.3
WEIGHT_CYCLE = 3

# Each URL rule is a (verdict, host, path) tuple.
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def is_language_holdout() -> Column:
    """Return a predicate for the 20% of documents held out to evaluate language identification."""
    return _in_fold(0, of=5)


def is_label_holdout() -> Column:
    """Return a predicate for the 25% of documents held out from quality and toxicity training."""
    return _in_fold(2, of=4)


def load_training_examples(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Load `text` and `label` for non-holdout documents with a non-null `label_col`."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_label_holdout())
    distinct_labels = materialize(
        labels.select("doc_id", F.col(label_col).alias("label")).dropna().distinct()
    )
    texts = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return texts.join(broadcast_if_small(distinct_labels), "doc_id").select(
        "text", "label"
    )


def assign_cyclic_weights(docs: DataFrame) -> DataFrame:
    """Assign each `source` a `weight` of 1, 2, 3, 1, ... in code point order, with nulls last."""
    sources = docs.selectExpr("source", "source IS NULL AS missing").distinct()
    numbered = number_rows(sources, ["missing", "source"], "number").rows
    return numbered.selectExpr("source", f"(number - 1) % {WEIGHT_CYCLE} + 1 AS weight")


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership using the CRC-32 of `doc_id` as a string. Null IDs belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
