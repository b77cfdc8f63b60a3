"""HTML parsing: a lenient element tree parser, and link extraction that runs in the JVM."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from html.entities import html5
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, TreeBuilder

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_except,
    length,
    lit,
    regexp_extract_all,
    substr,
    substring,
    transform,
    when,
)

VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CELL_TAGS = {"td", "th"}
_TABLE_SECTION_TAGS = {"thead", "tbody", "tfoot"}
# Optional end tags in HTML: start tag -> (tags it implicitly closes, scope boundary tags).
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu", "table"}),
    "p": ({"p"}, {"div", "li", "table"}),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl", "table"})),
    **dict.fromkeys(_CELL_TAGS, (_CELL_TAGS, {"tr", "table"})),
    "tr": ({"tr"} | _CELL_TAGS, {"table"}),
    **dict.fromkeys(
        _TABLE_SECTION_TAGS, (_TABLE_SECTION_TAGS | {"tr"} | _CELL_TAGS, {"table"})
    ),
}
# Unicode whitespace, excluding the four information separators that Python's \s also matches.
_WHITESPACE_PATTERN = re.compile(r"[^\S\x1c-\x1f]+")
_ENTITY_PATTERN = re.compile(r"&(#?[0-9A-Za-z]+[;=]?)")


class _HTMLTreeParser(HTMLParser):
    """Builds an element tree from `HTMLParser` events, automatically closing unclosed tags."""

    def __init__(self):
        super().__init__()
        self.tree = TreeBuilder()
        self.open_tags: list[str] = []

    def handle_starttag(self, tag, attrs):
        if tag in IMPLIED_END_TAGS:
            tags_to_close, boundary_tags = IMPLIED_END_TAGS[tag]
            while self._close(tags_to_close, boundary_tags):
                pass
        self.tree.start(tag, dict(reversed(attrs)))
        if tag in VOID_TAGS:
            self.tree.end(tag)
        else:
            self.open_tags.append(tag)

    def handle_endtag(self, tag):
        self._close({tag}, {"table"})

    def handle_data(self, data):
        if self.cdata_elem not in ("script", "style"):
            self.tree.data(data)

    def parse_marked_section(self, i, report=1):
        """Skip `<![...>` as browsers do; the inherited method raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def _close(self, tags, boundary_tags) -> bool:
        """Close the innermost open element in `tags`, unless a boundary tag is open inside it."""
        for depth in reversed(range(len(self.open_tags))):
            if self.open_tags[depth] in tags:
                while len(self.open_tags) > depth:
                    self.tree.end(self.open_tags.pop())
                return True
            if self.open_tags[depth] in boundary_tags:
                break
        return False

    def read(self, markup: str) -> Element:
        self.handle_starttag("#page", [])
        self.feed(markup)
        # close() would resume parsing inside an unterminated comment.
        if not self.rawdata.startswith("<!--"):
            self.close()
        self._close({"#page"}, set())
        return self.tree.close()


def parse_html(markup: str | None) -> Element:
    """Parse HTML into a tree, decoding entities and dropping comments and script/style content."""
    return _HTMLTreeParser().read(markup or "")


def find_all(
    root: Element | None, tag: str, css_class: str | None = None
) -> Iterator[Element]:
    """Yield descendants matching `tag` and, if given, the exact CSS class, in document order."""
    for element in () if root is None else root.iter(tag):
        classes = (element.get("class") or "").split()
        if element is not root and (css_class is None or css_class in classes):
            yield element


def find(
    root: Element | None, tag: str, css_class: str | None = None
) -> Element | None:
    """Return the first `find_all` match, or None. `root` may be None, so calls can be chained."""
    return next(find_all(root, tag, css_class), None)


def find_after_label(root: Element, tag: str, label: str) -> Element | None:
    """Return the next sibling of the first `tag` element whose text is `label`."""
    label_element = next(
        (match for match in find_all(root, tag) if extract_text(match) == label), None
    )
    sibling_pairs = (pair for parent in root.iter() for pair in zip(parent, parent[1:]))
    return next(
        (sibling for element, sibling in sibling_pairs if element is label_element),
        None,
    )


def extract_text(element: Element | None) -> str | None:
    """Return the text of an element and its descendants, with whitespace collapsed and trimmed."""
    if element is None:
        return None
    return _WHITESPACE_PATTERN.sub(" ", "".join(element.itertext())).strip(" ")


# Matches the rest of a tag, allowing for `>` inside quoted attribute values.
_TAG_REMAINDER_PATTERN = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"|'[^']*+')?+[^>=]*+)*+"""
_ATTRIBUTE_VALUE_PATTERN = r""" "[^"]*+" | '[^']*+' | (?!["'])[^\s>]*+ """
# Also consumes comments, scripts, styles and other tags, so links inside them are not matched.
_LINK_PATTERN = rf"""(?isx) < (?:
    !-- .*? (?: --> | \z )
  | (script|style) (?=[\s/>]) .*? (?: </\1 (?=[\s/>]) | \z )
  | a (?=[\s/]) (?: [\s/]*+ (?!href[\s/>=]) [^\s/>][^\s/>=]*+ (?: \s*+=\s*+ (?:{_ATTRIBUTE_VALUE_PATTERN}) )?+ )*+
      [\s/]*+ href \s*+=\s*+ ({_ATTRIBUTE_VALUE_PATTERN}) {_TAG_REMAINDER_PATTERN} >
  | [a-z] {_TAG_REMAINDER_PATTERN}
)"""


def extract_raw_hrefs(markup: Column | str) -> Column:
    """Extract the `href` values of `a` elements, stripping quotes but not decoding entities."""

    def strip_quotes(value: Column) -> Column:
        inner = substr(value, lit(2), length(value) - 2)
        return when(substring(value, 1, 1).isin('"', "'"), inner).otherwise(value)

    matches = regexp_extract_all(markup, lit(_LINK_PATTERN), 2)
    return transform(array_except(matches, lit([""])), strip_quotes)


def decode_attribute(value: str) -> str:
    """Decode entities using the HTML attribute rules, which leave `&copy=2` in a URL unchanged."""

    def decode_entity(match: re.Match) -> str:
        return (
            unescape(match[0])
            if match[1].startswith("#") or match[1] in html5
            else match[0]
        )

    return _ENTITY_PATTERN.sub(decode_entity, value)
