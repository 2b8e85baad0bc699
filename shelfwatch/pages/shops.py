"""Shop-specific extraction rules: page layout, price format, stock texts and URLs.

To add a shop, subclass `Shop` and pass `BUILT_IN.register(MyShop())` to the jobs.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from copy import copy
from typing import Self

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwatch.functions.text import normalize_digits, remove_substrings, strip
from shelfwatch.pages.markup import Each, Fields, Layout, Tag, Text, with_fallback

ALL_PLATFORMS = "all"


class Shop(ABC):
    """Base extractor that defines which texts to read from a shop's pages and how to parse them."""

    name: str
    layout: Layout
    # Whether watch lists identify this shop's products by item id rather than by URL.
    watched_by_id = False

    @abstractmethod
    def variants(self, page: Column) -> Column:
        """Build an array of `raw_variant` structs from the struct extracted by `layout`."""

    @abstractmethod
    def in_stock(self, stock_text: Column) -> Column:
        """Return whether the stripped stock text means the variant is available."""

    @abstractmethod
    def inventory(self, stock_text: Column) -> Column:
        """Extract the count from a stripped stock text as a string, or null if there is none."""

    def item_id(self, target: Column, page_item_id: Column) -> Column:
        """Return the item id from the target if watched by id, otherwise from the page."""
        return target if self.watched_by_id else page_item_id

    def url(self, target: Column) -> Column:
        """Return the URL of a target's page."""
        return target

    def with_fallback(self, field: str, tag: Tag) -> Self:
        """This shop, reading a field such as `colors.color` from `tag` where it is missing."""
        updated = copy(self)
        updated.layout = with_fallback(
            Fields(**self.layout), field.split("."), tag
        ).rules
        return updated


RAW_VARIANT_TEXTS = "item_id name brand currency color size original_price current_price stock_text".split()


def raw_variant(color_pos: Column, size_pos: Column, **texts: Column) -> Column:
    """Build one variant's struct of unvalidated `RAW_VARIANT_TEXTS`; omitted fields are null."""
    null_string = F.expr("string(NULL)")
    return F.struct(
        color_pos.alias("color_pos"),
        size_pos.alias("size_pos"),
        *(texts.get(name, null_string).alias(name) for name in RAW_VARIANT_TEXTS),
    )


class FashionShop(Shop):
    """A shop whose page has one price pair and lists sizes under colours.

    Its layout extracts the fields of `schemas.EXTRACTS`.
    """

    currency = "JPY"
    # Matches "N left", the only stock text that includes a count.
    count_pattern = r"\A残り([0-9０-９]+)点\z"
    sold_out_text: str
    # Substrings to remove from a price text, in this order.
    price_marks: tuple[str, ...]
    struck_price_marks: tuple[str, ...]

    def price_texts(self, page: Column) -> tuple[Column, Column]:
        """Return the original and current price texts.

        Both use the regular price if present, falling back to the strikethrough and sale prices.
        """
        regular = remove_substrings(page["regular_text"], self.price_marks)
        return (
            F.coalesce(
                regular, remove_substrings(page["struck_text"], self.struck_price_marks)
            ),
            F.coalesce(regular, remove_substrings(page["sale_text"], self.price_marks)),
        )

    def id_on_page(self, page: Column) -> Column:
        """Return the item id shown on the page; null by default."""
        return F.expr("string(NULL)")

    def size_entry(self, entry: Column) -> Column:
        """Return a size entry as a struct of `size` and `stock_text`."""
        return entry

    def variants(self, page: Column) -> Column:
        original_price, current_price = self.price_texts(page)

        def build_color_variants(color_group: Column, color_pos: Column) -> Column:
            def build_variant(entry: Column, size_pos: Column) -> Column:
                entry = self.size_entry(entry)
                return raw_variant(
                    color_pos,
                    size_pos,
                    item_id=self.id_on_page(page),
                    name=page["name"],
                    brand=page["brand"],
                    currency=F.lit(self.currency),
                    color=color_group["color"],
                    size=entry["size"],
                    original_price=original_price,
                    current_price=current_price,
                    stock_text=entry["stock_text"],
                )

            return F.transform(color_group["sizes"], build_variant)

        return F.flatten(F.transform(page["colors"], build_color_variants))

    def in_stock(self, stock_text: Column) -> Column:
        return stock_text != self.sold_out_text

    def inventory(self, stock_text: Column) -> Column:
        counts = F.regexp_extract_all(stock_text, F.lit(self.count_pattern), 1)
        return normalize_digits(F.get(counts, 0))


def _price_rules(regular: Tag, strikethrough: Tag, sale: Tag) -> Layout:
    """Build rules that require the regular price, or both the strikethrough and sale prices."""
    return {
        "regular_text": Text(regular, optional_beside="sale_text"),
        "struck_text": Text(strikethrough, optional_beside="regular_text"),
        "sale_text": Text(sale, optional_beside="regular_text"),
    }


class Runway(FashionShop):
    """Extractor for nested lists of colours and sizes. Products are watched by item id."""

    name = "runway"
    watched_by_id = True
    # Stock texts, currency symbols and CSS classes as they appear on the shop's pages.
    sold_out_text = "SOLD OUT"
    price_marks = struck_price_marks = (",", "円(税込)")
    layout = {
        "name": Text(Tag("h1", "item_detail_productname")),
        "brand": Text(Tag("p", "item_detail_brandname")),
        **_price_rules(Tag("p", "proper"), Tag("del"), Tag("span", "sale_price")),
        "colors": Each(
            Tag("ul", "shopping_area_ul_01"),
            Tag("li", direct=True),
            giving=Fields(
                color=Text(Tag("div"), Tag("dl"), Tag("dd")),
                sizes=Each(
                    Tag("div", "choose_item"),
                    Tag("ul", "shopping_area_ul_02"),
                    Tag("li", direct=True),
                    giving=Fields(size=Text(Tag("dt")), stock_text=Text(Tag("dd"))),
                ),
            ),
        ),
    }

    def __init__(self, url_prefix: str = "https://shop0.example.com/item/"):
        self.url_prefix = url_prefix

    def url(self, target: Column) -> Column:
        return F.concat(F.lit(self.url_prefix), strip(target))


class Zozotown(FashionShop):
    """Extractor for pages with one definition list per colour.

    Products are watched by URL, and the item id is read from the page.
    """

    name = "zozotown"
    # Stock texts, currency symbols and CSS classes as they appear on the shop's pages.
    sold_out_text = "在庫なし"
    price_marks = ("¥", "税込", ",")
    struck_price_marks = ("¥", ",")
    id_marker = "（ZOZO）"
    size_separator = "\N{NO-BREAK SPACE}/\N{NO-BREAK SPACE}"
    layout = {
        "name": Text(Tag("h1", "p-goods-information__heading")),
        "brand": Text(Tag("div", "p-goods-information-brand-link__label")),
        **_price_rules(
            Tag("div", "p-goods-information__price"),
            Tag("span", "u-text-style-strike"),
            Tag("div", "p-goods-information__price--discount"),
        ),
        "id_cells": Each(
            Tag("dd", "p-goods-information-spec-horizontal-list__description"),
            giving=Text(),
        ),
        "colors": Each(
            Tag("dl", "p-goods-information-action"),
            giving=Fields(
                color=Text(
                    Tag("span", "txt p-goods-add-cart__color", whole_class=True)
                ),
                sizes=Each(
                    Tag("li"),
                    giving=Fields(stock_text=Text(Tag("p", "p-goods-add-cart-stock"))),
                ),
            ),
        ),
    }

    def id_on_page(self, page: Column) -> Column:
        matching_cells = F.filter(
            page["id_cells"], lambda cell: cell.contains(self.id_marker)
        )
        return F.substring_index(F.get(matching_cells, 0), self.id_marker, 1)

    def size_entry(self, entry: Column) -> Column:
        parts = F.split(entry["stock_text"], self.size_separator, 3)
        return F.when(
            F.size(parts) > 1,
            F.struct(
                F.get(parts, 0).alias("size"), F.get(parts, 1).alias("stock_text")
            ),
        )


class Shops:
    """An immutable registry of shops by platform name."""

    def __init__(self, *shops: Shop):
        self._shops = {shop.name: shop for shop in shops}

    def __iter__(self) -> Iterator[Shop]:
        return iter(self._shops.values())

    def __getitem__(self, name: str) -> Shop:
        return self._shops[name]

    @property
    def names(self) -> list[str]:
        return list(self._shops)

    def register(self, shop: Shop) -> "Shops":
        """Return a new registry with `shop` added, replacing any shop of the same name."""
        return Shops(*self, shop)

    def choose(self, platform: str) -> "Shops":
        """Return a registry with only the named platform, or with every shop for `all`."""
        if platform == ALL_PLATFORMS:
            return self
        if platform not in self._shops:
            allowed = ", ".join([*self._shops, ALL_PLATFORMS])
            raise ValueError(
                f"unknown platform choice {platform!r}; choose from {allowed}"
            )
        return Shops(self[platform])

    def by_platform(self, build_expr: Callable[[Shop], Column]) -> Column:
        """Build a CASE expression on the `platform` column with one branch per shop."""
        first, *others = self
        platform = F.col("platform")
        case_expr = F.when(platform == first.name, build_expr(first))
        for shop in others:
            case_expr = case_expr.when(platform == shop.name, build_expr(shop))
        return case_expr


BUILT_IN = Shops(Runway(), Zozotown())
