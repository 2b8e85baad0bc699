"""Column expressions for snapshot prices, stock levels and change detection.

A *pair* is a row that holds a previous and a new snapshot in the `PAIR_COLUMNS`.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Price and inventory differences within these tolerances do not count as changes.
ABSOLUTE_TOLERANCE = 1e-8
RELATIVE_TOLERANCE = 1e-5

_COMPARED_FIELDS = ("price", "inventory", "in_stock", "asof")
_SIDES = ("previous", "new")
PAIR_COLUMNS = [f"{side}_{field}" for field in _COMPARED_FIELDS for side in _SIDES]
PAIR_SCHEMA = """previous_price double, new_price double, previous_inventory int,
    new_inventory int, previous_in_stock boolean, new_in_stock boolean,
    previous_asof timestamp_ntz, new_asof timestamp_ntz"""


def _exceeds_tolerance_sql(field: str) -> str:
    previous = f"double(previous_{field})"
    new = f"double(new_{field})"
    return f"abs({previous} - {new}) > {ABSOLUTE_TOLERANCE} + {RELATIVE_TOLERANCE} * abs({new})"


_CHANGE_EXPRESSIONS = {
    "price_changed": _exceeds_tolerance_sql("price"),
    "inventory_changed": (
        f"coalesce({_exceeds_tolerance_sql('inventory')}, isnull(previous_inventory) != isnull(new_inventory))"
    ),
    "stock_changed": "previous_in_stock != new_in_stock",
}
CHANGE_FLAGS = list(_CHANGE_EXPRESSIONS)


def compared_state() -> Column:
    """Build a struct of the snapshot or observation fields that form one side of a pair."""
    return F.expr("struct(current_price AS price, inventory, in_stock, as_of AS asof)")


def pair_columns() -> list[Column]:
    """Flatten the `compared_state` structs named `previous` and `new` into `PAIR_COLUMNS`."""
    return [
        F.expr(f"{side}.{field} AS {side}_{field}")
        for field in _COMPARED_FIELDS
        for side in _SIDES
    ]


def change_flags() -> dict[str, Column]:
    """Return flags for price, inventory and availability changes within a pair.

    The tolerance scales with the new value, so it is asymmetric: 99,999 to 100,000 is not a
    change, but the reverse is. Inventory going to or from null counts as a change.
    """
    return {name: F.expr(condition) for name, condition in _CHANGE_EXPRESSIONS.items()}


def has_changed() -> Column:
    """Return the alert condition: a previous snapshot exists and any of `change_flags` is set."""
    return F.expr(
        f"previous_price IS NOT NULL AND ({' OR '.join(_CHANGE_EXPRESSIONS.values())})"
    )


def discount() -> Column:
    """Return the discount as a fraction of the list price, or null if not on sale."""
    return F.expr("""CASE WHEN current_price > 0 AND current_price < original_price
           THEN 1 - current_price / original_price END""")


def on_sale() -> Column:
    """Return whether the price is positive and below a known list price. Never null."""
    return discount().isNotNull()


def units_left() -> Column:
    """Return the available units: 0 when sold out, null when the shop reports no count."""
    return F.expr("if(in_stock, inventory, 0)")
