"""An example of a custom shop extractor. Register it with `BUILT_IN.register(Minishop())`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwatch.functions.numbers import parse_integer
from shelfwatch.pages.markup import Each, Tag, Text
from shelfwatch.pages.shops import Shop, raw_variant


class Minishop(Shop):
    """Extractor for an HTML table with one row per variant: colour, size, price and stock count."""

    name = "minishop"
    layout = {
        "item_id": Text(Tag("span", "code")),
        "name": Text(Tag("h2", "title")),
        "brand": Text(Tag("span", "maker")),
        "rows": Each(Tag("tr", "sku"), giving=Each(Tag("td"), giving=Text())),
    }

    def variants(self, page: Column) -> Column:
        return F.transform(
            page["rows"],
            lambda cells, position: raw_variant(
                position,
                F.lit(0),
                item_id=page["item_id"],
                name=page["name"],
                brand=page["brand"],
                currency=F.lit("JPY"),
                color=F.get(cells, 0),
                size=F.get(cells, 1),
                current_price=F.get(cells, 2),
                stock_text=F.get(cells, 3),
            ),
        )

    def in_stock(self, stock_text: Column) -> Column:
        return parse_integer(stock_text) > 0

    def inventory(self, stock_text: Column) -> Column:
        return stock_text
