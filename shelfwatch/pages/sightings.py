"""Find current and candidate matches for each field by joining layout rules to page elements.

Python is used only to parse the HTML. A task is one rule applied within one `scope` element of a
page. A matched list generates tasks for its entries, and a missing field generates a candidate
selector (`trial`) for every tag and class in its scope. All shops' layouts are evaluated together,
one level at a time. Each task passes the `nodes` in its scope to its child tasks, so elements are
never shuffled.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.frames import local_frame, union_all
from shelfwatch.pages.markup import (
    WHOLE_PAGE,
    Each,
    Fields,
    Rule,
    parse_page_parts,
    to_css_selector,
)
from shelfwatch.pages.shops import Shops
from shelfwatch.sources.files import Materializer
from shelfwatch.watching.lists import watched_product_key

_PATH_TYPE = (
    "array<struct<name string, css_class string, whole_class boolean, direct boolean>>"
)
_RULES_SCHEMA = f"""platform string, depth int, owner string, rule string, optional_beside string,
    old_selector string, fields array<string>, is_field boolean, is_list boolean,
    paths array<{_PATH_TYPE}>, entry {_PATH_TYPE}"""
_RULE_STRUCT = "struct(rule, optional_beside, old_selector, fields, is_field, is_list, paths, entry)"
_CANDIDATE_TYPE = (
    "struct<field string, old_selector string, tag string, css_class string, scope int>"
)


def extract_field_matches(
    captures: DataFrame, shops: Shops, materializer: Materializer
) -> DataFrame:
    """Return the texts matched per page and field by current (null `tag`) or candidate selectors."""
    shop_captures = captures.filter(
        F.col("platform").isin([shop.name for shop in shops])
    )
    # Deduplicate before parsing, because a page's HTML is much smaller than its parsed parts.
    pages = materializer(
        shop_captures.filter("html != ''")
        .dropDuplicates(["platform", "capture_id"])
        .select(
            F.expr("struct(platform, capture_id) AS page"),
            "run_id",
            watched_product_key(shops).alias("product"),
            parse_page_parts("html").alias("parts"),
        )
        .select("page", "run_id", "product", "parts.*")
    )
    return (
        _evaluate_layouts(pages, shops, materializer)
        .filter("missing OR NOT is_list AND found IS NOT NULL")
        .selectExpr(
            "page",
            "trial",
            "fields",
            "missing",
            "get(found, 0).element AS element",
            "get(found, 0).last AS last",
        )
        # Repartition once so the window, the join and the deduplication share one shuffle.
        .repartition("page")
        .withColumn(
            "incomplete", F.expr("bool_or(missing) OVER (PARTITION BY page, trial)")
        )
        .filter("NOT missing AND (trial IS NULL OR NOT incomplete)")
        .join(pages.hint("merge"), "page")
        .selectExpr(
            "page",
            "run_id",
            "product",
            "trial.old_selector",
            "trial.tag",
            "trial.css_class",
            "array_join(slice(texts, element + 2, last - element), '') AS text",
            "explode(if(trial IS NULL, fields, array(trial.field))) AS field",
        )
        .distinct()
        .selectExpr("page.*", "* EXCEPT (page)")
    )


def _flatten_rules(
    rule: Rule,
    names: tuple[str, ...] = (),
    parent: str = "",
    fields: tuple[str, ...] = (),
) -> Iterator[tuple]:
    """Flatten a layout into `_RULES_SCHEMA` rows. An empty name in `names` denotes list entries.

    A rule's texts are attributed to all its enclosing `fields`. `entry` is the path from a list's
    container to its entries, and is the suffix of each of the list's `paths`.
    """
    if isinstance(rule, Fields):
        for name, child in rule.rules.items():
            yield from _flatten_rules(child, (*names, name), parent, fields)
        return
    key = ".".join(names)
    depth = names.count("")
    is_list = isinstance(rule, Each)
    is_field = bool(names[-1]) and len(fields) == depth
    if is_field:
        fields = (*fields, ".".join(filter(None, names)))
    sibling = rule.optional_beside and ".".join([*names[:-1], rule.optional_beside])
    entry = rule.path[-1:] if is_list and len(rule.path) > 1 else ()
    paths = [rule.path, *((tag, *entry) for tag in rule.fallbacks)]
    yield depth, parent, key, sibling, to_css_selector(
        rule.path
    ), fields, is_field, is_list, paths, entry
    if is_list:
        yield from _flatten_rules(rule.giving, (*names, ""), key, fields)


def _evaluate_layouts(
    pages: DataFrame, shops: Shops, materializer: Materializer
) -> DataFrame:
    """Run `_match_rules` at each layout level and return the union of the resulting tasks."""
    rows = [
        (shop.name, *row)
        for shop in shops
        for row in _flatten_rules(Fields(**shop.layout))
    ]
    rules = (
        local_frame(pages.sparkSession, rows, _RULES_SCHEMA)
        .groupBy("platform", "owner")
        .agg(F.expr(f"collect_list({_RULE_STRUCT}) AS rules"))
    )

    def join_rules(scopes: DataFrame) -> DataFrame:
        joined = scopes.select("*", "page.platform").join(
            F.broadcast(rules), ["platform", "owner"]
        )
        return joined.drop("platform", "owner")

    root_scope = f"""struct({WHOLE_PAGE} AS element, int(NULL) AS parent, size(texts) AS last,
        '' AS tag, cast(array() AS array<string>) AS classes) AS scope"""
    null_trial = f"cast(NULL AS {_CANDIDATE_TYPE}) AS trial"
    all_nodes = "sort_array(elements) AS nodes"
    entry_scope = (
        f"struct(e AS scope, filter(nodes, n -> {_is_descendant('n', 'e')}) AS nodes)"
    )
    scopes = join_rules(
        pages.selectExpr("page", null_trial, "'' AS owner", root_scope, all_nodes)
    )
    levels = []
    # Candidate selectors are evaluated one level after the field they would replace.
    for _ in range(max(depth for _, depth, *_ in rows) + 2):
        levels.append(matches := materializer(_match_rules(scopes)))
        entries = matches.filter("is_list").selectExpr(
            "page",
            "trial",
            "rule AS owner",
            f"inline(transform(found, e -> {entry_scope}))",
        )
        scopes = union_all(
            [join_rules(entries), _generate_candidate_selectors(matches)]
        )
    return union_all(levels)


def _is_descendant(node: str, scope: str) -> str:
    return f"{node}.element > {scope}.element AND {node}.element <= {scope}.last"


def _matches_step(node: str, step: str) -> str:
    return f"""{node}.tag = {step}.name AND ({step}.css_class IS NULL OR if({step}.whole_class,
        array_join({node}.classes, ' ') = {step}.css_class,
        array_contains({node}.classes, {step}.css_class)))"""


def _match_rules(scopes: DataFrame) -> DataFrame:
    """Return one task per scope and rule, with the elements of its first matching path in `found`.

    A rule is `excused` if the sibling that makes it optional has a value; otherwise it is `missing`
    when it has no value itself. `nodes` is retained only for the entries of a list and for `lost`
    fields, which need candidate selectors.
    """

    def match_nodes(step: str) -> str:
        in_scope = f"{_is_descendant('n', 'here')} AND (NOT {step}.direct OR n.parent = here.element)"
        return f"filter(nodes, n -> {_matches_step('n', step)} AND {in_scope})"

    path_matches = f"""transform(r.paths, path -> if(size(path) = 0, array(scope), aggregate(
        slice(path, 1, size(path) - 1), scope, (here, step) -> get({match_nodes("step")}, 0),
        here -> if(here IS NULL, NULL, {match_nodes("element_at(path, -1)")}))))"""
    found = f"get(filter({path_matches}, e -> e IS NOT NULL AND (size(e) > 0 OR size(r.entry) > 0)), 0)"
    has_value = "t.found IS NOT NULL OR t.task.is_list AND size(t.task.entry) = 0"
    in_entries = "n.element > get(found, 0).element AND n.element <= entries_end"
    next_nodes = f"CASE WHEN lost THEN nodes WHEN is_list THEN filter(nodes, n -> {in_entries}) END"
    return (
        scopes.selectExpr(
            "*", f"transform(rules, r -> struct(r AS task, {found} AS found)) tasks"
        )
        .selectExpr("*", f"filter(tasks, t -> {has_value}).task.rule AS valued")
        # Use an outer explode; otherwise Spark searches each scope again to filter on the size.
        .selectExpr("page", "trial", "scope", "nodes", "valued", "inline_outer(tasks)")
        .selectExpr(
            "*",
            "task.*",
            "array_contains(valued, task.optional_beside) IS TRUE excused",
        )
        .selectExpr(
            "*",
            "NOT array_contains(valued, rule) AND NOT excused AS missing",
            "trial IS NULL AND is_field AND found IS NULL AND NOT excused AS lost",
            "array_max(found.last) AS entries_end",
        )
        .selectExpr(
            "page",
            "trial",
            "scope",
            "task.*",
            "found",
            "missing",
            "lost",
            f"{next_nodes} AS nodes",
        )
    )


def _generate_candidate_selectors(matches: DataFrame) -> DataFrame:
    """Generate a candidate for each distinct tag and CSS class in an unmatched field's scope."""
    tag_class_pairs = "transform(nodes, n -> transform(n.classes, c -> struct(n.tag tag, c css_class)))"
    candidate = (
        "struct(element_at(fields, -1), old_selector, tag, css_class, scope.element)"
    )
    step = f"cast(array(struct(tag, css_class, false, false)) AS {_PATH_TYPE})"
    return (
        matches.filter("lost")
        .selectExpr("*", f"inline(array_distinct(flatten({tag_class_pairs})))")
        .withColumn("trial", F.expr(f"cast({candidate} AS {_CANDIDATE_TYPE})"))
        .withColumn("paths", F.expr(f"array(concat({step}, entry))"))
        .selectExpr(
            "page", "trial", "scope", "nodes", f"array({_RULE_STRUCT}) AS rules"
        )
    )
