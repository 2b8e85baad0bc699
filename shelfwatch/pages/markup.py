"""Extract text from HTML. This is the only step of the page jobs that runs in Python.

Parsing is lenient. Elements nest as written, with no implied end tags. An end tag closes the
nearest open element with that name and its descendants, and is ignored if there is none.
Comments, scripts and styles contain neither elements nor text.
"""

import re
import sys
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from html import unescape
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# HTML elements that never have content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_ATTRIBUTES = rf"(?:[^>=]++|=\s*+{_VALUE})*+"
# Matches a comment, a tag (with the raw content of a script or style), or a declaration.
_MARKUP = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
            | ( (?P<raw>script|style)(?=[\s/>]) | /?[a-z][^\s/>]*+ ) ({_ATTRIBUTES}) (?:>|\Z)
              (?(raw) .*? (?= </(?P=raw)[\s/>] | \Z ) )
            | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(rf"([^\s/=]++)(?:\s*+=\s*+({_VALUE}))?", re.ASCII)
_SELF_CLOSING = re.compile(r"""(?:\A|[\s"'])/\Z""", re.ASCII)
_ENTITY_PADDING = re.compile(r"(?<=&#)0+(?=[0-9])")
_OVERLONG_ENTITY = re.compile(r"&#[0-9]{100,};?")
_CLASS_TOKEN = re.compile(r"[^ \t\n\f\r]+")

# The root scope, which contains all elements.
WHOLE_PAGE = -1
# Limit how much of an Arrow batch is copied and held as Python objects at a time.
_MAX_PAGES_PER_CHUNK = 128
_MAX_BYTES_PER_CHUNK = 1 << 20


class Tag(NamedTuple):
    """A selector that matches elements by tag name and, optionally, CSS class.

    With `whole_class` the class must match the entire class attribute. With `direct` only
    direct children of the enclosing element match.
    """

    name: str
    css_class: str | None = None
    whole_class: bool = False
    direct: bool = False


def to_css_selector(path: tuple[Tag, ...]) -> str:
    """Format a path as a CSS selector for use in messages."""
    return " ".join(
        ".".join([tag.name, *(tag.css_class or "").split()]) for tag in path
    )


def _decode_entities(text: str) -> str:
    if "&" not in text:
        return text
    # Python rejects integers with thousands of digits, and a malformed page must not fail the task.
    return unescape(_OVERLONG_ENTITY.sub("\ufffd", _ENTITY_PADDING.sub("", text)))


class Page:
    """An index of a page's elements, each identified by the position of its start tag."""

    def __init__(self, html: str):
        parts = _MARKUP.split(html)
        self._texts = parts[0::4]
        self._attributes = parts[3::4]
        self._by_name = defaultdict(list)
        self._parent, self._end = {}, {}
        open_elements = [(WHOLE_PAGE, "")]
        open_counts = defaultdict(int)
        for position, tag in enumerate(parts[1::4]):
            if tag is None:
                continue
            name = tag.lower()
            if name[0] == "/":
                name, closed_name = name[1:], None
                while closed_name != name and open_counts[name]:
                    element, closed_name = open_elements.pop()
                    open_counts[closed_name] -= 1
                    self._end[element] = position
                continue
            self._by_name[name].append(position)
            self._parent[position] = open_elements[-1][0]
            attributes = self._attributes[position]
            if name in _VOID_TAGS or (
                attributes[-1:] == "/" and _SELF_CLOSING.search(attributes)
            ):
                self._end[position] = position
            else:
                open_elements.append((position, name))
                open_counts[name] += 1

    def classes(self, element: int) -> list[str]:
        """Return the element's CSS classes."""
        for name, value in _ATTRIBUTE.findall(self._attributes[element]):
            if name.lower() == "class":
                return _CLASS_TOKEN.findall(
                    _decode_entities(value[1:-1] if value[:1] in "\"'" else value)
                )
        return []

    def text(self, element: int) -> str:
        """Return all text inside the element, with entities decoded."""
        end = self._end.get(element, len(self._texts))
        return "".join(map(_decode_entities, self._texts[element + 1 : end + 1]))

    def select(self, tag: Tag, scope: int) -> Iterator[int]:
        """Yield the matching elements inside `scope`, in document order."""
        candidates = self._by_name.get(tag.name, [])
        end = self._end.get(scope, len(self._texts))
        for index in range(
            bisect_right(candidates, scope), bisect_right(candidates, end)
        ):
            element = candidates[index]
            if tag.direct and self._parent[element] != scope:
                continue
            if tag.css_class is None or self._has_class(element, tag):
                yield element

    def _has_class(self, element: int, tag: Tag) -> bool:
        if tag.whole_class:
            return tag.css_class == " ".join(self.classes(element))
        # A substring check rules out most elements without parsing their attributes.
        token = tag.css_class
        raw_attributes = self._attributes[element]
        return (
            token in raw_attributes or "&" in raw_attributes
        ) and token in self.classes(element)

    def descend(self, path: tuple[Tag, ...], scope: int) -> int | None:
        """Resolve `path` using the first match at each step, or return None if a step has none."""
        for tag in path:
            scope = next(self.select(tag, scope), None)
            if scope is None:
                break
        return scope

    def elements(self) -> Iterator[tuple[int, int, int, str, list[str]]]:
        """Yield each element with its parent, end position, tag name and classes."""
        for name, positions in self._by_name.items():
            for element in positions:
                end = self._end.get(element, len(self._texts))
                yield element, self._parent[element], end, name, self.classes(element)

    def texts(self) -> list[str]:
        """Return the decoded text before each position, followed by the page's trailing text."""
        return list(map(_decode_entities, self._texts))


class Text:
    """A rule that extracts the text of the element at `path`, or of the first matching fallback.

    The element is required unless the sibling field named by `optional_beside` was found.
    """

    arrow_type = pa.string()

    def __init__(
        self,
        *path: Tag,
        fallbacks: tuple[Tag, ...] = (),
        optional_beside: str | None = None,
    ):
        self.path = path
        self.fallbacks = fallbacks
        self.optional_beside = optional_beside

    def or_else(self, tag: Tag) -> "Text":
        """Return a copy with an additional fallback selector, e.g. after a site redesign."""
        fallbacks = (*self.fallbacks, tag)
        return Text(
            *self.path, fallbacks=fallbacks, optional_beside=self.optional_beside
        )

    def read(self, page: Page, scope: int, missing: list[str]) -> str | None:
        for path in (self.path, *((tag,) for tag in self.fallbacks)):
            element = page.descend(path, scope)
            if element is not None:
                return page.text(element)
        missing.append(to_css_selector(self.path))
        return None


class Fields:
    """A group of named rules applied to the same element."""

    optional_beside = None

    def __init__(self, **rules: "Rule"):
        self.rules = rules
        self.arrow_type = pa.struct(
            {name: rule.arrow_type for name, rule in rules.items()}
        )

    def read(self, page: Page, scope: int, missing: list[str]) -> dict:
        missing_by_field = {name: [] for name in self.rules}
        values = {
            name: rule.read(page, scope, missing_by_field[name])
            for name, rule in self.rules.items()
        }
        for name, rule in self.rules.items():
            if values.get(rule.optional_beside) is None:
                missing += missing_by_field[name]
        return values


class Each:
    """A rule that applies `giving` to every match of the last selector in `path`.

    Earlier selectors locate a required container. The `fallbacks` are alternatives for that
    container or, if `path` has only one selector, for that selector.
    """

    optional_beside = None

    def __init__(self, *path: Tag, giving: "Rule", fallbacks: tuple[Tag, ...] = ()):
        self.path = path
        self.giving = giving
        self.fallbacks = fallbacks
        self.arrow_type = pa.list_(giving.arrow_type)

    def or_else(self, tag: Tag) -> "Each":
        """Return a copy with an additional fallback selector, e.g. after a site redesign."""
        return Each(*self.path, giving=self.giving, fallbacks=(*self.fallbacks, tag))

    def elements(self, page: Page, scope: int) -> list[int] | None:
        """Return the matching elements, or None if their container is missing."""
        if len(self.path) == 1:
            matches = (
                list(page.select(tag, scope)) for tag in (*self.path, *self.fallbacks)
            )
            return next(filter(None, matches), [])
        for path in (self.path[:-1], *((tag,) for tag in self.fallbacks)):
            container = page.descend(path, scope)
            if container is not None:
                return list(page.select(self.path[-1], container))
        return None

    def read(self, page: Page, scope: int, missing: list[str]) -> list | None:
        elements = self.elements(page, scope)
        if elements is None:
            missing.append(to_css_selector(self.path[:-1]))
            return None
        return [self.giving.read(page, element, missing) for element in elements]


Rule = Text | Fields | Each
Layout = Mapping[str, Rule]


def with_fallback(rule: Rule, field_path: list[str], tag: Tag) -> Rule:
    """Return a copy of `rule` with a fallback selector for the nested field at `field_path`."""
    if not field_path:
        return rule.or_else(tag)
    if isinstance(rule, Each):
        giving = with_fallback(rule.giving, field_path, tag)
        return Each(*rule.path, giving=giving, fallbacks=rule.fallbacks)
    name, *subpath = field_path
    return Fields(**{**rule.rules, name: with_fallback(rule.rules[name], subpath, tag)})


def _chunk_pages(pages: pa.Array) -> Iterator[pa.Array]:
    """Yield contiguous chunks limited by page count and bytes. An oversized page gets its own."""
    start = chunk_bytes = 0
    for end, size in enumerate(pc.binary_length(pages).fill_null(0).to_pylist()):
        if end - start == _MAX_PAGES_PER_CHUNK or (
            chunk_bytes and chunk_bytes + size > _MAX_BYTES_PER_CHUNK
        ):
            yield pages[start:end]
            start, chunk_bytes = end, 0
        chunk_bytes += size
    yield pages[start:]


def map_pages(
    html: Column | str, extract: Callable[[Page], object], return_type: pa.DataType
) -> Column:
    """Apply `extract` to each parsed page in an Arrow UDF, returning null for null input."""

    def read_chunk(pages: pa.Array) -> pa.Array:
        # Frequently polled targets return duplicate bodies, so parse each only once per chunk.
        bodies = pages.dictionary_encode()
        values = [
            extract(Page(body.as_py().decode(errors="replace")))
            for body in bodies.dictionary
        ]
        return pa.array(values, return_type).take(bodies.indices)

    @F.arrow_udf(from_arrow_type(return_type))
    def read_markup(pages: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(map(read_chunk, _chunk_pages(pages))))

    # Cast to binary because Spark strings may contain invalid UTF-8, which Arrow does not allow.
    return read_markup((F.col(html) if isinstance(html, str) else html).cast("binary"))


def read_layout(html: Column | str, layout: Layout) -> Column:
    """Extract the layout's fields into a struct, listing absent required elements in `missing`."""
    fields = Fields(**layout)

    def extract_fields(page: Page) -> dict:
        missing = []
        return {
            **fields.read(page, WHOLE_PAGE, missing),
            "missing": list(dict.fromkeys(missing)),
        }

    return_type = pa.struct([*fields.arrow_type, ("missing", pa.list_(pa.string()))])
    return map_pages(html, extract_fields, return_type)


def parse_page_parts(html: Column | str) -> Column:
    """Parse a page into a struct of its `elements` and the `texts` between its tags."""
    position_fields = dict.fromkeys(["element", "parent", "last"], pa.int32())
    element_type = pa.struct(
        {**position_fields, "tag": pa.string(), "classes": pa.list_(pa.string())}
    )
    return_type = pa.struct(
        {"elements": pa.list_(element_type), "texts": pa.list_(pa.string())}
    )
    return map_pages(
        html, lambda page: (list(page.elements()), page.texts()), return_type
    )


def class_tokens(html: Column | str) -> Column:
    """Return the distinct CSS classes used in a page."""

    def extract_classes(page: Page) -> list[str]:
        return sorted({token for *_, classes in page.elements() for token in classes})

    return map_pages(html, extract_classes, pa.list_(pa.string()))
