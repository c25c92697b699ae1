"""Extract fields from HTML pages using declarative layouts."""

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from threadlake.functions.batches import map_slices
from threadlake.functions.markup import (
    find_markup,
    is_self_closing,
    join_text,
    split_markup,
    parse_tag_attributes,
    parse_tag_name,
)

_SELECTOR_STEP = re.compile(r"([\w-]*)((?:\.[\w-]+)*)(?:\[([\w-]+)=([^\]]*)\])?")
# HTML's void elements, which have no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_TAG_CACHE_SIZE = 500


@dataclass(frozen=True)
class Field:
    """A card field: the text or an attribute of the element matched by ``selector``.

    A selector is a space-separated path of steps such as ``div.Author meta[itemprop=url]``. Each
    step selects the first match inside the previous one. Class names match whole tokens.
    """

    name: str
    selector: str
    attribute: str | None = None
    required: bool = True


@dataclass(frozen=True)
class Layout:
    """A single-step card selector (None for the whole page) and the fields to extract.

    With ``ends_at_next``, a card that contains another card ends where the nested one starts.
    """

    card: str | None
    fields: Sequence[Field]
    ends_at_next: bool = False

    def __post_init__(self):
        for step in self.steps():
            if not _SELECTOR_STEP.fullmatch(step):
                raise ValueError(
                    f"{step!r} is not of the form tag.class[attribute=value]"
                )

    def steps(self) -> set[str]:
        """Return all selector steps used by the layout."""
        steps = {step for field in self.fields for step in field.selector.split()}
        return steps | {self.card} if self.card else steps

    def classes(self) -> set[str]:
        """Return all class names used in the layout's selectors."""
        return {
            name
            for step in self.steps()
            for name in _SELECTOR_STEP.match(step)[2].split(".")[1:]
        }


def page_cards(
    source: Column | str,
    layout_name: Column | str,
    layouts: Mapping[str, Layout],
    fields: Sequence[str] | None = None,
    with_html: bool = True,
) -> Column:
    """Extract each page's cards in document order, using the layout named by ``layout_name``.

    Each card is a struct of ``fields`` (by default those of all layouts) and a sorted
    ``missing_fields`` array. With ``with_html``, cards that lack a required field also include
    their ``card_html``. The HTML of an unclosed card contains all subsequent cards, so the output
    can be much larger than the page.
    """
    if fields is None:
        fields = list(
            dict.fromkeys(f.name for layout in layouts.values() for f in layout.fields)
        )
    steps = set().union(*(layout.steps() for layout in layouts.values()))
    extra_fields = {"missing_fields": pa.list_(pa.string())}
    if with_html:
        extra_fields["card_html"] = pa.string()
    return_type = pa.list_(pa.struct(dict.fromkeys(fields, pa.string()) | extra_fields))
    output_fields = (*fields, *extra_fields)

    def parse_pages(
        sources: list[memoryview | None], layout_names: list[str | None]
    ) -> list[list[dict]]:
        tag_cache = _TagCache(steps)
        return [
            (
                _PageIndex(page or b"", tag_cache).cards(layouts[name], output_fields)
                if name in layouts
                else []
            )
            for page, name in zip(sources, layout_names)
        ]

    @F.arrow_udf(from_arrow_type(return_type))
    def extract_cards(sources: pa.Array, layout_names: pa.Array) -> pa.Array:
        return map_slices(
            parse_pages, return_type, sources.cast(pa.large_binary()), layout_names
        )

    return extract_cards(source, layout_name)


class _TagCache(dict):
    """Bounded cache of raw markup to (name, is end tag, is container, matched steps, attributes)."""

    def __init__(self, steps: set[str]):
        self._steps = defaultdict(list)
        for step in steps:
            name, classes, attribute, value = _SELECTOR_STEP.fullmatch(step).groups()
            parsed_step = (
                step,
                set(classes.split(".")[1:]),
                attribute and attribute.lower(),
                value,
            )
            self._steps[name.lower()].append(parsed_step)

    def __missing__(self, raw_markup: bytes) -> tuple:
        if len(self) == _TAG_CACHE_SIZE:
            self.clear()
        markup = raw_markup.decode()
        name = parse_tag_name(markup)
        is_end = markup.startswith("</")
        matched_steps, attributes = [], {}
        if name and not is_end:
            attributes = parse_tag_attributes(markup)
            tag_classes = set(attributes.get("class", "").split())
            matched_steps = [
                step
                for step, classes, attribute, value in self._steps[name]
                + self._steps[""]
                if classes <= tag_classes and attributes.get(attribute) == value
            ]
        is_container = (
            bool(name) and name not in _VOID_TAGS and not is_self_closing(markup)
        )
        self[raw_markup] = tag_info = (
            name,
            is_end,
            is_container,
            matched_steps,
            attributes,
        )
        return tag_info


class _PageIndex:
    """Start and end byte offsets of the elements in a page that match a selector step.

    A scrolled listing grows with the number of answers, so the page is scanned without copying
    and only the extracted fields are decoded.
    """

    def __init__(self, source: bytes | memoryview, tag_cache: _TagCache):
        self.source = source
        self.tags = tag_cache
        self.starts = defaultdict(list)
        self.ends = {}
        self.attributes = {}

    def cards(self, layout: Layout, output_fields: Sequence[str]) -> list[dict]:
        cards = []
        for starts in self._closed_cards(layout):
            ends = [self.ends.get(offset, len(self.source)) for offset in starts]
            if layout.ends_at_next:
                ends = map(min, ends, [*starts[1:], len(self.source)])
            cards += (
                self._card(start, end, layout, output_fields)
                for start, end in zip(starts, ends)
            )
        return cards

    def _closed_cards(self, layout: Layout) -> Iterator[list[int]]:
        """Yield card start offsets each time the outermost card closes, then clear the index.

        If the whole page is the card, scanning stops once the elements containing its fields close.
        """
        tag_cache = self.tags
        starts = self.starts
        ends = self.ends
        card_step = layout.card
        root_steps = {
            step for field in layout.fields for step in field.selector.split()[:1]
        }
        stack = []
        open_counts = defaultdict(int)
        outer_card_start = None
        for match in find_markup(self.source):
            name, is_end, is_container, matched_steps, attributes = tag_cache[match[0]]
            if is_end:
                # An end tag closes everything opened since its start tag; ignore it if unmatched.
                while open_counts[name]:
                    closed_name, start = stack.pop()
                    open_counts[closed_name] -= 1
                    if start is not None:
                        ends[start] = match.start()
                    if closed_name == name:
                        break
                if outer_card_start in ends:
                    yield starts[card_step]
                    starts.clear()
                    ends.clear()
                    self.attributes.clear()
                    outer_card_start = None
                if not card_step and all(
                    starts[step] and starts[step][0] in ends for step in root_steps
                ):
                    break
                continue
            offset = match.start() if matched_steps else None
            for step in matched_steps:
                starts[step].append(offset)
                self.attributes[offset] = attributes
            if is_container:
                stack.append((name, offset))
                open_counts[name] += 1
                if outer_card_start is None and card_step in matched_steps:
                    outer_card_start = offset
            elif matched_steps:
                ends[offset] = offset
        yield starts[card_step] if card_step else [-1]

    def _card(
        self, start: int, end: int, layout: Layout, output_fields: Sequence[str]
    ) -> dict:
        card, missing_fields = {}, []
        for field in layout.fields:
            value = None
            if span := self._find(field.selector, start, end):
                if field.attribute:
                    value = self.attributes[span[0]].get(field.attribute.lower())
                else:
                    value = self._text(*span) if field.name in output_fields else ""
            if field.name in output_fields:
                card[field.name] = value
            if value is None and field.required:
                missing_fields.append(field.name)
        card["missing_fields"] = sorted(missing_fields)
        if missing_fields and "card_html" in output_fields:
            card["card_html"] = self._html(start, end)
        return card

    def _find(self, selector: str, start: int, end: int) -> tuple[int, int] | None:
        for step in selector.split():
            candidates = self.starts[step]
            index = bisect_right(candidates, start)
            if index == len(candidates) or candidates[index] >= end:
                return None
            start = candidates[index]
            end = min(end, self.ends.get(start, end))
        return start, end

    def _text(self, start: int, end: int) -> str:
        return join_text(split_markup(str(self.source[start:end], "utf-8"))[::2])

    def _html(self, start: int, end: int) -> str:
        closing_tag = next(find_markup(self.source, end), None)
        return str(
            self.source[max(start, 0) : closing_tag.end() if closing_tag else end],
            "utf-8",
        )
