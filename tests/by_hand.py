"""Slow, pure Python reference implementations of jobs that cannot be expressed in SQL.

They share no code with the library under test.
"""

import math
import re
import unicodedata
from collections import defaultdict
from html.parser import HTMLParser
from itertools import chain
from types import SimpleNamespace

from tests.sample_pages import SEPARATOR
from tests.support import records

BUILT_IN = ("runway", "zozotown")


class PageRejectedError(Exception):
    """Raised when a page is rejected. The argument names the stage that failed."""


class Node:
    def __init__(self, name, classes=()):
        self.name = name
        self.classes = list(classes)
        self.children = []

    @property
    def text(self):
        return "".join(
            child if isinstance(child, str) else child.text for child in self.children
        )

    def direct(self, name=None):
        return [
            c for c in self.children if isinstance(c, Node) and name in (None, c.name)
        ]

    def every(self, name=None, css_class=None):
        matches = []
        for child in self.direct():
            if name in (None, child.name) and css_class in (None, *child.classes):
                matches.append(child)
            matches += child.every(name, css_class)
        return matches

    def first(self, name, css_class=None):
        return require_match(self.every(name, css_class))


def require_match(matches, index=0):
    if len(matches) <= index:
        raise PageRejectedError("extract")
    return matches[index]


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Node("")]

    def handle_starttag(self, tag, attrs):
        node = Node(tag, (dict(attrs).get("class") or "").split())
        self.open[-1].children.append(node)
        if tag not in ("br", "hr", "img", "input", "link", "meta"):
            self.open.append(node)

    def handle_endtag(self, tag):
        if tag in [node.name for node in self.open]:
            while self.open.pop().name != tag:
                pass

    def handle_data(self, data):
        if self.open[-1].name not in ("script", "style"):
            self.open[-1].children.append(data)


def parse(html):
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.open[0]


def fold(text):
    return re.sub(r"\s", "", unicodedata.normalize("NFKC", text).lower())


def number(text):
    if re.fullmatch(r"[-+0-9.eE]+", text):
        try:
            return float(text) if math.isfinite(float(text)) else None
        except ValueError:
            return None
    return None


def integer(text):
    is_int32 = re.fullmatch(r"[-+]?[0-9]+", text) and -(2**31) <= int(text) < 2**31
    return int(text) if is_int32 else None


def url(text):
    match = re.fullmatch(
        r"([a-zA-Z]+)://([a-zA-Z0-9.-]+)(:[0-9]+|)([/?#]\S*|)", text.strip()
    )
    if not match or match[1].lower() not in ("http", "https"):
        return None
    scheme = match[1].lower()
    host = match[2].lower()
    port = match[3]
    rest = match[4]
    port = "" if port == {"http": ":80", "https": ":443"}[scheme] else port
    return f"{scheme}://{host}{port}{rest if rest.startswith('/') else '/' + rest}"


def _extract_runway(page):
    regular_prices = page.every("p", "proper")[:1] * 2
    prices = regular_prices or [page.first("del"), page.first("span", "sale_price")]
    prices = [price.text.replace(",", "").replace("円(税込)", "") for price in prices]
    header = page.first("h1", "item_detail_productname"), page.first(
        "p", "item_detail_brandname"
    )
    color_groups = []
    for group in page.first("ul", "shopping_area_ul_01").direct("li"):
        entries = (
            group.first("div", "choose_item")
            .first("ul", "shopping_area_ul_02")
            .direct("li")
        )
        sizes = [(entry.first("dt").text, entry.first("dd").text) for entry in entries]
        color_groups.append((group.first("div").first("dl").first("dd").text, sizes))
    return header, prices, [None], color_groups


def _extract_zozotown(page, fixed):
    def extract_price(node):
        return node.text.replace("¥", "").replace("税込", "").replace(",", "")

    prices = [
        extract_price(node)
        for node in page.every("div", "p-goods-information__price")[:1] * 2
    ] or [
        re.sub("[¥,]", "", page.first("span", "u-text-style-strike").text),
        extract_price(page.first("div", "p-goods-information__price--discount")),
    ]
    name_nodes = page.every("h1", "p-goods-information__heading")
    name_nodes += page.every("h1", "p-goods-title") if fixed else []
    header = require_match(name_nodes), page.first(
        "div", "p-goods-information-brand-link__label"
    )
    cells = page.every("dd", "p-goods-information-spec-horizontal-list__description")
    item_ids = [
        cell.text.split("（ZOZO）")[0] for cell in cells if "（ZOZO）" in cell.text
    ]
    color_groups = []
    for group in page.every("dl", "p-goods-information-action"):
        colors = [
            s
            for s in group.every("span")
            if s.classes == ["txt", "p-goods-add-cart__color"]
        ]
        texts = [e.first("p", "p-goods-add-cart-stock").text for e in group.every("li")]
        sizes = [
            (t.split(SEPARATOR)[0], require_match(t.split(SEPARATOR), 1)) for t in texts
        ]
        color_groups.append((require_match(colors).text, sizes))
    return header, prices, item_ids, color_groups


def raw_variants(capture, fixed=False):
    """Extract one tuple per product variant from a captured page.

    Each tuple holds the color and size positions, item ID, name, brand, currency, color, size,
    original price, current price and stock text.
    """
    if capture.html is None:
        raise PageRejectedError("acquire")
    page = parse(capture.html)
    if capture.platform == "minishop":
        selectors = ("span", "code"), ("h2", "title"), ("span", "maker")
        header = [page.first(*selector).text for selector in selectors]
        cells = [row.every("td") for row in page.every("tr", "sku")]
        rows = [[require_match(row, n).text for n in range(4)] for row in cells]
        return [
            (n, 0, *header, "JPY", *row[:2], None, *row[2:])
            for n, row in enumerate(rows)
        ]
    extracted = (
        _extract_runway(page)
        if capture.platform == "runway"
        else _extract_zozotown(page, fixed)
    )
    (name, brand), prices, item_ids, color_groups = extracted
    header = name.text, brand.text, "JPY"
    return [
        (
            color_pos,
            size_pos,
            require_match(item_ids),
            *header,
            color,
            size,
            *prices,
            text,
        )
        for color_pos, (color, sizes) in enumerate(color_groups)
        for size_pos, (size, text) in enumerate(sizes)
    ]


def require_valid(value):
    if value is None:
        raise PageRejectedError("validate")
    return value


def observations(capture, run_start_times, platforms=BUILT_IN, fixed=False):
    if capture.platform not in platforms:
        raise PageRejectedError("dispatch")
    result = []
    for color_pos, size_pos, *raw_fields in raw_variants(capture, fixed):
        item_id, *attributes, original_price, current_price, stock_text = (
            text and text.strip() for text in raw_fields
        )
        item_url = capture.target
        if capture.platform == "runway":
            item_id = capture.target.strip()
            item_url = f"https://shop0.example.com/item/{item_id}"
        if capture.platform == "minishop":
            inventory = require_valid(integer(stock_text))
            in_stock = inventory > 0
        else:
            match = re.fullmatch("残り([0-9０-９]+)点", stock_text)
            inventory = match and require_valid(integer(str(int(match[1]))))
            in_stock = (
                stock_text
                != {"runway": "SOLD OUT", "zozotown": "在庫なし"}[capture.platform]
            )
        result.append(
            (
                capture.capture_id,
                color_pos,
                size_pos,
                capture.run_id,
                capture.platform,
                item_id,
                *attributes,
                (
                    None
                    if original_price is None
                    else require_valid(number(original_price))
                ),
                require_valid(number(current_price)),
                inventory,
                in_stock,
                require_valid(url(item_url)),
                require_valid(capture.as_of or run_start_times.get(capture.run_id)),
            )
        )
    return result


def distinct_captures(data_dir):
    by_id = {
        capture.capture_id: capture for capture in records(data_dir, "page_captures")
    }
    return [by_id[capture_id] for capture_id in sorted(by_id)]


def read_pages(data_dir, **options):
    """Return distinct captures with their `observations` and failure `stage` (None on success)."""
    run_start_times = {
        run.run_id: run.started_at for run in records(data_dir, "monitor_runs")
    }
    pages = distinct_captures(data_dir)
    for page in pages:
        try:
            page.stage, page.observations = None, observations(
                page, run_start_times, **options
            )
        except PageRejectedError as error:
            page.stage, page.observations = error.args[0], []
    return pages


def states_differ(old, new):
    def values_differ(a, b):
        return (
            (a is None) != (b is None)
            if None in (a, b)
            else abs(a - b) > 1e-8 + 1e-5 * abs(b)
        )

    return (
        values_differ(old[0], new[0])
        or values_differ(old[1], new[1])
        or old[2] != new[2]
    )


def monitor(data_dir, watched_only=True, choice=None):
    """Replay captured runs one observation at a time and return each run's counts and alerts."""
    platforms = {
        row.platform: row.platform_id for row in records(data_dir, "shop_platforms")
    }
    items = defaultdict(list)
    for row in records(data_dir, "shop_items"):
        items[row.platform_id, row.item_id].append(
            (row.name, row.brand, row.currency, row.url)
        )
    stored_specs = sorted(records(data_dir, "sku_specs"), key=lambda row: -row.specs_id)
    specs = {
        (s.platform_id, s.item_id, s.color, s.size): s.specs_id for s in stored_specs
    }
    last_specs_id = stored_specs[0].specs_id
    history = defaultdict(list)
    for row in sorted(records(data_dir, "sku_status"), key=lambda row: row.status_id):
        history[row.specs_id].append(
            (row.current_price, row.inventory, row.in_stock, row.as_of)
        )
    platform_choices = {
        run.run_id: run.platform_choice for run in records(data_dir, "monitor_runs")
    }
    watch_lists = records(data_dir, "watch_lists")
    all_targets = {
        (row.platform, t)
        for row in watch_lists
        for t in row.run_args or []
        if t is not None
    }

    all_pages, runs = read_pages(data_dir), []
    for run_id in sorted({page.run_id for page in all_pages}):
        run_platforms = [
            p
            for p in BUILT_IN
            if (choice or platform_choices.get(run_id, "all")) in (p, "all")
        ]
        run_targets = {pair for pair in all_targets if pair[0] in run_platforms}
        pages = [
            page
            for page in all_pages
            if page.run_id == run_id and page.platform in run_platforms
        ]
        pages = [
            p
            for p in pages
            if not watched_only or (p.platform, p.target) in run_targets
        ]
        n_items_before, n_specs_before, observed_skus = len(items), len(specs), {}
        run_observations = [
            observation[4:] for page in pages for observation in page.observations
        ]
        for (
            platform,
            item_id,
            name,
            brand,
            currency,
            color,
            size,
            _,
            *state,
            item_url,
            as_of,
        ) in run_observations:
            item_key = (
                platforms.setdefault(platform, max(platforms.values()) + 1),
                item_id,
            )
            item_attributes = min(
                items.setdefault(item_key, [(name, brand, currency, item_url)])
            )
            if (*item_key, color, size) not in specs:
                specs[*item_key, color, size] = last_specs_id = last_specs_id + 1
            history[specs[*item_key, color, size]].append((*state, as_of))
            observed_skus[specs[*item_key, color, size]] = (
                platform,
                *item_attributes,
                color,
                size,
            )
        alerts = [
            (specs_id, *sku_attributes, *chain(*zip(*history[specs_id][-2:])))
            for specs_id, sku_attributes in observed_skus.items()
            if len(history[specs_id]) > 1 and states_differ(*history[specs_id][-2:])
        ]
        n_loaded = sum(page.stage is None for page in pages)
        counts = (
            n_loaded,
            len(pages) - n_loaded,
            len(run_targets - {(p.platform, p.target) for p in pages}),
            len(items) - n_items_before,
            len(specs) - n_specs_before,
            len(run_observations),
            len(alerts),
            math.ceil(len(alerts) / 500),
        )
        runs.append(SimpleNamespace(run_id=run_id, alerts=alerts, counts=counts))
    return runs
