"""Table schemas and key columns. Timestamps are in UTC and stored without a time zone."""


def column_names(schema: str) -> list[str]:
    """Return the column names of a DDL schema. Nested types are not supported."""
    return [field.split()[0] for field in schema.split(",")]


PLATFORMS = "platform_id bigint, platform string"
ITEMS = "platform_id bigint, item_id string, name string, brand string, currency string, url string"
SPECS = "specs_id bigint, platform_id bigint, item_id string, color string, size string"
STATUS = """status_id bigint, specs_id bigint, original_price double, current_price double,
    inventory int, in_stock boolean, as_of timestamp_ntz, run_id bigint"""

RUNS = "run_id bigint, started_at timestamp_ntz, platform_choice string"
WATCH_LISTS = (
    "list_id bigint, watcher_id bigint, platform string, run_args array<string>"
)
CAPTURES = """capture_id bigint, run_id bigint, platform string, target string, html string,
    as_of timestamp_ntz"""

EXTRACTS = """extract_id bigint, platform string, target string, name string, brand string,
    regular_text string, struck_text string, sale_text string, id_cells array<string>,
    colors array<struct<color: string, sizes: array<struct<size: string, stock_text: string>>>>,
    as_of timestamp_ntz"""
RAW_VARIANTS = """variant_id bigint, page_no bigint, platform string, target string,
    item_id string, name string, brand string, currency string, color string, size string,
    original_price string, current_price string, stock_text string, as_of timestamp_ntz"""
RAW_RECORDS = """record_id bigint, page_no bigint, platform string, item_id string, name string,
    brand string, currency string, color string, size string, original_price string,
    current_price string, inventory string, in_stock boolean, url string, as_of timestamp_ntz,
    stock_text string"""

RECORD = """platform string, item_id string, name string, brand string, currency string,
    color string, size string, original_price double, current_price double, inventory int,
    in_stock boolean, url string, as_of timestamp_ntz"""
RECORD_FIELDS = column_names(RECORD)
OBSERVATIONS = f"obs_id bigint, run_id bigint, {RECORD}"
PAGE_OBSERVATIONS = (
    f"capture_id bigint, color_pos int, size_pos int, run_id bigint, {RECORD}"
)

TARGET_KEY = ["platform", "target"]
ITEM_KEY = ["platform_id", "item_id"]
ITEM_ATTRIBUTES = ["name", "brand", "currency", "url"]
SPEC_KEY = ["platform_id", "item_id", "color", "size"]
# Natural key of a SKU in observations, before the store assigns surrogate IDs.
SKU_KEY = ["platform", "item_id", "color", "size"]
STATE_FIELDS = ["original_price", "current_price", "inventory", "in_stock"]
