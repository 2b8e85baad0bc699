"""Convert raw texts to typed records, applying the same validation rules to all shops."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.numbers import parse_decimal, parse_integer
from shelfwatch.functions.text import strip
from shelfwatch.functions.urls import normalize_url
from shelfwatch.operators.frames import exprs
from shelfwatch.operators.skew import to_single_partition, join_dimension
from shelfwatch.pages.shops import BUILT_IN, Shops
from shelfwatch.schemas import RECORD_FIELDS
from shelfwatch.sources.files import materialize

_TEXT_FIELDS = [name for name in RECORD_FIELDS if name not in ("in_stock", "as_of")]
_OPTIONAL_FIELDS = ("original_price", "inventory")


def variants_to_records(variants: DataFrame, shops: Shops) -> DataFrame:
    """Convert raw variants to raw records, deriving item id, URL and stock by each shop's rules."""
    target = F.col("target")
    page_item_id = F.col("item_id")
    stock_text = F.col("stock_text")
    return variants.withColumn("stock_text", strip(stock_text)).withColumns(
        {
            "item_id": shops.by_platform(
                lambda shop: shop.item_id(target, page_item_id)
            ),
            "url": shops.by_platform(lambda shop: shop.url(target)),
            "in_stock": shops.by_platform(lambda shop: shop.in_stock(stock_text)),
            "inventory": shops.by_platform(lambda shop: shop.inventory(stock_text)),
        }
    )


def cast_records(records: DataFrame) -> DataFrame:
    """Strip and cast the 13 record fields, listing the invalid ones in `bad_fields`.

    A missing or unparseable field is invalid and set to null. `original_price` and `inventory`
    are optional, but must parse when present. Other columns pass through.
    """
    presence_flags = {f"_has_{name}": F.isnotnull(name) for name in _OPTIONAL_FIELDS}
    typed = records.withColumns(
        {**presence_flags, **{n: strip(n) for n in _TEXT_FIELDS}}
    ).withColumns(
        {
            "original_price": parse_decimal(F.col("original_price")),
            "current_price": parse_decimal(F.col("current_price")),
            "inventory": parse_integer(F.col("inventory")),
            "url": normalize_url("url"),
        }
    )
    required_when = {name: f"_has_{name}" for name in _OPTIONAL_FIELDS}
    checks = ", ".join(
        f"if({name} IS NULL AND {required_when.get(name, 'true')}, '{name}', NULL)"
        for name in RECORD_FIELDS
    )
    return typed.withColumn("bad_fields", F.expr(f"concat_ws(',', {checks})")).drop(
        *presence_flags
    )


class ValidatedRecords(NamedTuple):
    """Per-record validation results, the typed accepted records and the raw rejected records."""

    verdicts: DataFrame
    observations: DataFrame
    quarantine: DataFrame


def validate_records(records: DataFrame) -> ValidatedRecords:
    """Validate raw records from any extractor. One invalid record rejects its whole `page_no`."""
    columns = ["record_id", "page_no", *RECORD_FIELDS]
    typed = materialize(cast_records(records).select(*columns, "bad_fields"))
    invalid = to_single_partition(typed).filter("bad_fields != ''")
    rejected_pages = invalid.selectExpr("page_no", "true AS refused").distinct()
    flagged = join_dimension(
        typed, rejected_pages, ["page_no"], "left", spread_by=["record_id"]
    ).withColumn("accepted", F.isnull("refused"))
    # Cast the few rejected records again to avoid materializing the raw input.
    rejected_records = join_dimension(
        records, rejected_pages, ["page_no"], "semi", spread_by=["record_id"]
    )
    quarantined = cast_records(
        rejected_records.withColumn("raw", F.struct(*records.columns))
    )
    return ValidatedRecords(
        flagged.select(*columns, "bad_fields", "accepted"),
        flagged.filter("accepted").select(*columns),
        quarantined.select("raw.*", "bad_fields"),
    )


class NormalizedVariants(NamedTuple):
    """The observations from valid pages, and one reject per invalid page."""

    observations: DataFrame
    rejects: DataFrame


def normalize_variants(
    variants: DataFrame, shops: Shops = BUILT_IN
) -> NormalizedVariants:
    """Convert raw variants to typed observations. An invalid one rejects its whole `page_no`."""
    records = variants_to_records(
        variants.withColumn("platform", strip("platform")), shops
    )
    reason = (
        F.when(~F.col("platform").isin(shops.names), "unknown platform")
        .when(F.isnull("stock_text"), "no stock text")
        .otherwise(F.expr("'bad fields: ' || nullif(bad_fields, '')"))
    )
    typed = materialize(cast_records(records).withColumn("reason", reason))
    rejects = (
        typed.filter("reason IS NOT NULL")
        .groupBy("page_no")
        .agg(
            *exprs(
                *(
                    f"min_by({c}, variant_id) AS {c}"
                    for c in ("platform", "target", "reason")
                )
            )
        )
    )
    valid = join_dimension(
        typed, rejects.select("page_no"), ["page_no"], "anti", spread_by=["variant_id"]
    )
    return NormalizedVariants(
        valid.select("variant_id", "page_no", *RECORD_FIELDS), rejects
    )
