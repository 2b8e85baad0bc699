"""Small synthetic input tables with far more edge cases and bad data than real inputs.

Values are drawn from short lists, so ties, duplicates and boundary values are common. Timestamps
fall on a six-hour grid, plus or minus one microsecond. Keys are skewed: one SKU and one target
account for a third of the rows.
"""

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa

from shelfwatch.sources.tables import TABLE_SCHEMAS
from tests.sample_pages import SEPARATOR, minishop_page, runway_page, zozotown_page
from tests.support import timestamp_at, write_input_file

PLATFORMS = {1: "runway", 2: "zozotown", 4: "minishop"}
BRANDS = ["Acme"] * 9 + ["ＡＣＭＥ", "B & <C>", ""]
NAMES = [
    "Wool Coat A1",
    "ｗｏｏｌ\u3000coat a1",
    "【新】Wool Coat A1",
    "Wool Coat A12",
    "😀ab",
    "ab",
    "",
]
ITEM_IDS = ["1", "01", "2", "3", "4", "5", "6", "x", ""]
COLORS = ["Red", "Red", "red", "ﾌﾞﾗｯｸ", "ブラック"]
SIZES = ["M", "M", "M", "L", "Ｍ", "", "😀"]
PRICES = [
    1000.0,
    1000.0,
    1000.005,
    950.0,
    875.0,
    750.0,
    500.5,
    99999.0,
    100000.0,
    20.0,
    0.0,
    -5.0,
]
COUNTS = [None, None, 0, 1, 2, 3, 5, 6, 9, -1, 2**31 - 1, 2**31 - 2]
STOCK_TEXTS = [
    "SOLD OUT",
    "在庫なし",
    "sold out",
    "在庫あり",
    "残り3点",
    "残り0点",
    "残り１2点",
    "残りわずか",
    "残り5点です",
    "",
    "残り2147483647点",
]
GOOD_NUMBERS = ["1000", "800", "800", ".5", "12.", "-3", "+1e3"]
BAD_NUMBERS = ["", "NaN", "1000d", "１０", "￥9", "1e999", "0x1p3", "1 0", "1_0", "."]
PRICE_FORMATS = ["{}", "¥{}", "¥{}税込", "{}円(税込)", "{}円(,税込)", "{}税,込", "1,{}"]
ID_CELLS = [None, "x(ZOZO)", " 07 （ZOZO）a（ZOZO）", "（ZOZO）", "y"]
BAD_URLS = [
    "not_a_url",
    "ftp://a.example/",
    "https://",
    "http://a b/",
    "http://é",
    "http://a:",
]
RUNS = [(201, "all"), (202, "runway"), (204, "all"), (205, "zozotown")]


def item_url(item_id):
    return f"https://shop.example/{item_id}"


class EdgeCaseTables:
    """Seeded test data generator with one row-generating method per table."""

    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.sku_keys = [self.sku_key() for _ in range(70)]
        self.sku_keys += self.sku_keys[:2] * 4

    def rarely(self, default, *alternatives, chance=0.04):
        return self.pick(alternatives) if self.random.random() < chance else default

    def padded(self, text):
        return self.rarely(
            text, f" {text}\u3000", f"\x85\x1f{text}\n", f"{text}\u200b", chance=0.1
        )

    def time(self, step, step_hours=6):
        return timestamp_at(
            step * step_hours, microseconds=self.rarely(0, 1, -1, chance=0.15)
        )

    def sku_key(self):
        return tuple(
            map(self.pick, ([1, 1, 1, 2, 2, 2, 3, 4], ITEM_IDS, COLORS, SIZES))
        )

    def platform(self, *alternatives, chance=0.2):
        return self.rarely(
            self.pick(["runway", "zozotown"]), *alternatives, chance=chance
        )

    def target(self, platform):
        item_id = self.pick(ITEM_IDS + ["1"] * 5)
        if platform == "runway":
            return self.rarely(item_id, f" {item_id}", "a b", chance=0.1)
        url_variants = (
            f"HTTPS://Shop.Example:443/{item_id}",
            "http://shop.example:443?Q#F",
        )
        return self.rarely(item_url(item_id), *url_variants * 4, *BAD_URLS, chance=0.25)

    def colors(self, make_entry):
        size_ranges = (
            range(self.pick([0, 1, 2, 3])) for _ in range(self.pick([0, 1, 2, 2, 3]))
        )
        return [
            (self.padded(self.pick(COLORS)), [make_entry() for _ in size_range])
            for size_range in size_ranges
        ]

    def stock_text(self):
        return self.padded(
            self.rarely(self.pick(STOCK_TEXTS), "残り2147483648点", chance=0.02)
        )

    def number(self):
        return self.padded(
            self.rarely(self.pick(GOOD_NUMBERS), *BAD_NUMBERS, chance=0.07)
        )

    def shop_platforms(self):
        return PLATFORMS.items()

    def shop_items(self):
        for platform_id in (1, 2, 3, 4):
            for item_id in ITEM_IDS:
                for _ in range(self.pick([0, 1, 1, 1, 1, 1, 1, 2])):
                    suffixed_name = f"{self.pick(NAMES)} {self.random.randrange(99)}"
                    name = self.rarely(
                        self.pick(NAMES[:2]), suffixed_name, *NAMES, chance=0.6
                    )
                    url = self.rarely(
                        item_url(item_id), "", f"{item_url(item_id)}?v", chance=0.2
                    )
                    row = platform_id, item_id, name, self.pick(BRANDS), "JPY", url
                    yield from [row] * self.rarely(1, 2, chance=0.1)

    def sku_specs(self):
        return ((2 * index + 1, *key) for index, key in enumerate(self.sku_keys))

    def sku_status(self):
        """Generate status history rows.

        SKU 141 duplicates SKU 1, SKU 4 has no spec, SKUs 101 to 119 have one row each, and the
        last SKU has none.
        """
        states = {}
        specs_ids = [*range(1, 101, 2), *range(121, 2 * len(self.sku_keys) - 2, 2), 4]
        for specs_id in range(101, 121, 2):
            yield 3 * specs_id, specs_id, None, 1000.0, 2, True, timestamp_at(
                specs_id
            ), specs_id % 3 * 90
        for index in range(4000):
            step = index // 14
            active_ids = specs_ids if step < 200 else specs_ids[:10] + specs_ids[20:]
            specs_id = self.rarely(self.pick(active_ids), 1, chance=0.33)
            candidate_state = (
                self.pick([None, 1000.0, 1000.0, 1200.0, 200000.0, 0.0]),
                self.pick(PRICES),
                self.pick(COUNTS),
                self.random.random() < 0.65,
            )
            prev_state = states.get(specs_id, candidate_state)
            states[specs_id] = [
                self.rarely(*pair, chance=0.35)
                for pair in zip(prev_state, candidate_state)
            ]
            as_of = self.time(step - self.rarely(0, 1, 9, chance=0.08))
            run_id = min(step * 2 // 3, 180) - self.rarely(0, 1, 70)
            yield 3 * index + 7, specs_id, *states[specs_id], as_of, run_id
            if specs_id == 1 and index % 9 == 0:
                yield 3 * index + 8, 141, *states[1], as_of, run_id

    def monitor_runs(self):
        return (
            (run_id, timestamp_at(24 * run_id), platform_choice)
            for run_id, platform_choice in RUNS
        )

    def watch_lists(self):
        for list_id in range(70):
            platform = self.platform("Runway", "minishop")
            length = self.pick([0, 3, 6])
            targets = [self.rarely(self.target(platform), None) for _ in range(length)]
            yield list_id, self.random.randrange(25), platform, self.rarely(
                targets, None
            )

    def page(self, platform):
        fields = {
            "name": self.padded(self.pick(NAMES)),
            "brand": self.pick(["Acme", "B &amp; C"]),
        }
        if platform == "minishop":
            counts = ["0", "3", " 7 ", "-1", "5", "many"]
            row = [self.pick(COLORS), "M", self.number(), self.pick(counts), "extra"]
            return minishop_page(
                [row[: self.pick([3, 4, 4, 5])]] * self.pick([0, 1, 2]), **fields
            )
        colors = self.colors(lambda: (self.padded(self.pick(SIZES)), self.stock_text()))
        prices = self.number(), self.pick([None, None, "1,200", "1,200", "9税込"])
        if platform == "runway":
            return runway_page(colors, *prices, **fields)
        return zozotown_page(
            colors, *prices, **fields, item_id=self.padded(self.pick(ITEM_IDS))
        )

    def damaged(self, html):
        ignored_markup = (
            '<!-- <p class="proper">1</p> --><script>"<del>1</del>"</script></span>'
        )
        tags = list(re.finditer(r"<[^>]*>", html))
        tag = self.pick(tags)
        return self.rarely(
            ignored_markup + html,
            None,
            "",
            html[: tag.end()],
            html[: tag.start()] + html[tag.end() :],
            html.replace(SEPARATOR, " / ", 1),
            html.replace("（ZOZO）", "(ZOZO)"),
            html.replace("p-goods-information__heading", "p-goods-title"),
            re.sub(r'<h1 class="(.*?)">', r"<H1 title='a>b' CLASS=\1><i>", html),
            chance=0.4,
        )

    def page_captures(self):
        capture_ids = self.random.sample(range(1000), 320)
        for index, capture_id in enumerate(capture_ids):
            run_id = 201 + index // 80
            platform = self.platform("minishop", "runway ")
            as_of = self.time(
                72 * run_id + self.pick([0, 1, 2, 4, 5, 9, -40]), step_hours=0.5
            )
            target = self.rarely(self.target(platform), "unwatched")
            html = self.rarely(
                self.damaged(self.page(platform)), runway_page([]), chance=0.1
            )
            row = (
                capture_id,
                run_id,
                platform,
                target,
                html,
                self.rarely(as_of, None, chance=0.1),
            )
            yield from [row] * self.rarely(1, 2, 9, chance=0.1)

    def page_extracts(self):
        def make_entry():
            size, text = self.pick(SIZES), self.stock_text()
            entry_text = self.pick(
                [size + SEPARATOR + text, f"a{SEPARATOR}b{SEPARATOR}c", text, None]
            )
            return self.rarely((self.pick([size, None]), entry_text), None, chance=0.1)

        def make_price():
            return self.rarely(
                self.pick(PRICE_FORMATS).format(self.number()), None, chance=0.35
            )

        for extract_id in range(300):
            platform = self.pick(["runway", "zozotown", "zozotown", "minishop"])
            id_cells = self.random.sample(ID_CELLS, 2)
            color_groups = [
                self.rarely(
                    (color, sizes), None, (None, sizes), (color, None), chance=0.2
                )
                for color, sizes in self.colors(make_entry)
            ]
            yield (
                extract_id,
                platform,
                self.target(platform),
                self.pick([None, *NAMES]),
                "Acme",
                make_price(),
                make_price(),
                make_price(),
                self.rarely(id_cells, None, []),
                self.rarely(color_groups, None),
                timestamp_at(extract_id),
            )

    def texts(self, *choices):
        return (
            self.rarely(self.padded(self.pick(c)), None, chance=0.02) for c in choices
        )

    def raw_variants(self):
        for variant_id in range(400):
            platform = self.platform("minishop", chance=0.04)
            yield (
                variant_id,
                self.rarely(variant_id // 2, 0, chance=0.3),
                self.padded(platform),
                self.target(platform),
                *self.texts(ITEM_IDS, NAMES, BRANDS),
                " JPY",
                *self.texts(COLORS, SIZES),
                self.rarely(self.number(), None),
                self.rarely(self.number(), None),
                self.rarely(self.stock_text(), None),
                timestamp_at(variant_id),
            )

    def raw_records(self):
        counts = ["+7", "-2147483648", "0" * 30 + "5", "2147483648", "5.0", "５", ""]
        for record_id in range(400):
            yield (
                record_id,
                self.rarely(record_id // 2, 0, chance=0.3),
                *self.texts(
                    ["runway", "any"], ITEM_IDS, NAMES, BRANDS, ["J"], COLORS, SIZES
                ),
                self.rarely(self.number(), None, "1,0"),
                self.rarely(self.number(), None),
                self.rarely(self.pick([None, " 3"]), *counts, chance=0.2),
                self.rarely(True, None),
                *self.texts([self.target("any")]),
                self.rarely(timestamp_at(record_id), None),
                "surplus",
            )

    def sku_observations(self):
        platform_names = {**PLATFORMS, 3: "popup"}
        for index, obs_id in enumerate(self.random.sample(range(5000), 600)):
            key = self.rarely(self.pick(self.sku_keys), self.sku_keys[0], chance=0.4)
            platform_id, *sku = self.rarely(key, self.sku_key(), chance=0.15)
            item_id, color, size = sku
            row = (
                obs_id,
                190 + index // 200,
                self.rarely(platform_names[platform_id], "outlet"),
                item_id,
                self.rarely(NAMES[0], *NAMES, chance=0.3),
                self.rarely("Acme", *BRANDS),
                self.rarely("JPY", "USD"),
                color,
                size,
                self.pick([None, float("nan"), 1000.0]),
                self.rarely(1000.0, *PRICES, 5.0, chance=0.5),
                self.rarely(3, *COUNTS, chance=0.3),
                self.random.random() < 0.85,
                item_url(item_id),
                self.time(
                    index // 30 - self.rarely(0, 7, chance=0.1) + 496, step_hours=3
                ),
            )
            yield from [row] * self.rarely(1, 2, 9, chance=0.1)


def arrow_schema(table_name):
    """Convert a table's declared schema to an Arrow schema without a Spark session."""
    ddl = (
        TABLE_SCHEMAS[table_name].replace("timestamp_ntz", "timestamp").replace(":", "")
    )
    while "<" in ddl:
        ddl = re.sub(r"struct<([^<>]*)>", r"struct(\1)", ddl)
        ddl = re.sub(r"array<([^<>]*)>", r"\1[]", ddl)
    return duckdb.sql(f"SELECT unnest(NULL::struct({ddl}))").to_arrow_table().schema


def write_edge_case_tables(folder: Path, seed: int = 0) -> str:
    """Write each table as three files in random row order and return the directory path."""
    tables = EdgeCaseTables(seed)
    for name in TABLE_SCHEMAS:
        schema = arrow_schema(name)
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in getattr(tables, name)()
        ]
        tables.random.shuffle(rows)
        for part in range(3):
            write_input_file(folder, name, pa.Table.from_pylist(rows[part::3], schema))
    return str(folder)
