"""Parse job cards from saved job board result pages."""

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from hirelens.runtime import register_pickle_by_value

register_pickle_by_value(__name__)


class Selector(NamedTuple):
    """Criteria for matching an HTML element. Criteria set to None are ignored."""

    tag: str | None = None
    css_class: str | None = None
    attribute: str | None = None
    value: str | None = None
    child_of: "Selector | None" = None
    inside: "Selector | None" = None


# Selectors for a job card and each of its fields, in priority order.
Layout = Mapping[str, Sequence[Selector]]
JOB_BOARD_LAYOUT: Layout = {
    "card": (
        Selector("div", "job_seen_beacon"),
        Selector("div", child_of=Selector("div", "jobsearch-ResultsList")),
    ),
    "job_title": (
        Selector("a", inside=Selector("h2", "jobTitle")),
        Selector("a", attribute="data-jk"),
    ),
    "company": (
        Selector("span", "css-63koeb"),
        Selector(attribute="data-testid", value="company-name"),
    ),
    "location": (
        Selector("div", "css-1p0sjhy"),
        Selector(attribute="data-testid", value="text-location"),
    ),
    "salary_text": (
        Selector("div", "salary-snippet-container"),
        Selector(attribute="data-testid", value="attribute_snippet_testid"),
    ),
    "description": (Selector("div", "css-9446fg"), Selector("ul")),
}
CARD_FIELDS = ("job_title", "company", "location", "salary_text", "description")

# HTML elements that never have content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_TAG_REST = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+>?"""
# Matches the markup between text nodes: a comment, a whole script or style element, or a tag.
# Any of these may be truncated at the end of the page.
MARKUP_PATTERN = re.compile(
    rf"(<(?:!--.*?(?:-->|\Z)|script(?=[\s/>]).*?(?:</script\s*>|\Z)|style(?=[\s/>]).*?(?:</style\s*>|\Z)"
    rf"|[a-z/!?]{_TAG_REST}))",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
TAG_NAME_PATTERN = re.compile(
    r"<(/?)((?!(?:script|style)[\s/>])[a-z][^\s/>]*)", re.ASCII | re.IGNORECASE
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?|(/>)""", re.ASCII
)


def _safe_unescape(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        return text


class JobCardParser:
    """Extracts job cards from HTML. An unclosed element ends with its parent or at the end of the page.

    A job board repeats the same few tags on every page, so parsed tags are cached. This makes the
    parser several times faster than a general-purpose HTML parser.
    """

    def __init__(self, layout: Layout = JOB_BOARD_LAYOUT):
        self.layout = layout
        layout_selectors = {
            selector for selectors in layout.values() for selector in selectors
        }
        ancestors = {
            ancestor
            for selector in layout_selectors
            for ancestor in (selector.child_of, selector.inside)
            if ancestor
        }
        self.selectors = layout_selectors | ancestors
        self.describe = lru_cache(maxsize=4096)(self._describe)

    def read(self, html: str) -> list[dict]:
        """Return the text of each field and the title's ``href`` for every card, in document order."""
        tokens = MARKUP_PATTERN.split(html)
        texts, tags = tokens[0::2], tokens[1::2]
        starts, ends = self._locate(tags)
        matches = {
            name: [starts[selector] for selector in selectors]
            for name, selectors in self.layout.items()
        }
        cards = []
        for card_start in next(filter(None, matches.pop("card")), ()):
            fields = {}
            for name, candidates in matches.items():
                if (
                    start := _find_first_in_range(
                        card_start, ends[card_start], candidates
                    )
                ) is not None:
                    nodes = texts[start + 1 : ends[start] + 1]
                    fields[name] = "".join(
                        [_safe_unescape(text).strip() for text in nodes if text]
                    )
                    if name == "job_title":
                        fields["href"] = self.describe(tags[start])[-1]
            cards.append(fields)
        return cards

    def _locate(self, tags: list[str]) -> tuple[dict[Selector, list[int]], list[int]]:
        """Return the indices of the start tags matching each selector, and the end index of each element."""
        starts = defaultdict(list)
        ends = [len(tags)] * len(tags)
        stack = []
        open_by_name = defaultdict(int)
        open_by_selector = defaultdict(int)
        for index, (name, is_end_tag, is_void, matched_selectors, _) in enumerate(
            map(self.describe, tags)
        ):
            if is_end_tag:
                closed_name = None
                while closed_name != name and open_by_name[name]:
                    start, closed_name, closed_selectors = stack.pop()
                    ends[start] = index
                    open_by_name[closed_name] -= 1
                    for selector in closed_selectors:
                        open_by_selector[selector] -= 1
                continue
            for selector in matched_selectors:
                if selector.child_of and not (
                    stack and selector.child_of in stack[-1][2]
                ):
                    continue
                if not selector.inside or open_by_selector[selector.inside]:
                    starts[selector].append(index)
            if is_void:
                ends[index] = index
            else:
                stack.append((index, name, matched_selectors))
                open_by_name[name] += 1
                for selector in matched_selectors:
                    open_by_selector[selector] += 1
        return starts, ends

    def _describe(
        self, markup: str
    ) -> tuple[str, bool, bool, list[Selector], str | None]:
        """Parse a tag into (name, is end tag, is void or self-closing, matching selectors, href)."""
        if not (tag := TAG_NAME_PATTERN.match(markup)) or not markup.endswith(">"):
            return "", False, True, [], None
        name = tag[2].lower()
        raw_attrs = ATTRIBUTE_PATTERN.findall(markup, tag.end())
        attributes = {
            key.lower(): _safe_unescape(double or single or bare)
            for key, double, single, bare, _ in raw_attrs
        }
        classes = attributes.get("class", "").split()
        matched_selectors = [
            selector
            for selector in self.selectors
            if selector.tag in (None, name)
            and (selector.css_class is None or selector.css_class in classes)
            and (selector.attribute is None or selector.attribute in attributes)
            and (
                selector.value is None
                or selector.value == attributes[selector.attribute]
            )
        ]
        return (
            name,
            bool(tag[1]),
            name in VOID_TAGS or bool(raw_attrs and raw_attrs[-1][-1]),
            matched_selectors,
            attributes.get("href"),
        )


def _find_first_in_range(
    start: int, end: int, candidates: Sequence[list[int]]
) -> int | None:
    for tag_indices in candidates:
        i = bisect_right(tag_indices, start)
        if i < len(tag_indices) and tag_indices[i] < end:
            return tag_indices[i]
    return None


def parse_job_cards(html: Column | str, layout: Layout = JOB_BOARD_LAYOUT) -> Column:
    """Parse each page into an array of job card structs in document order. A null page yields an empty array."""
    return_type = pa.list_(
        pa.struct([(name, pa.string()) for name in (*CARD_FIELDS, "href")])
    )

    @F.arrow_udf(from_arrow_type(return_type))
    def find_cards(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        parser = JobCardParser(layout)
        for pages in batches:
            yield pa.array(
                [parser.read(page.as_py() or "") for page in pages], return_type
            )

    # Mark the UDF as nondeterministic. Otherwise, a filter on its result is pushed down and parses each page again.
    return find_cards.asNondeterministic()(F.make_valid_utf8(html))
