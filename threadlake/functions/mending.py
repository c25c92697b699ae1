"""Repair malformed listing HTML so that the strict parser reads it correctly.

Repairs apply only where there is evidence of malformed markup, such as a card with unbalanced
tags. Well-formed pages therefore parse as before, and no card gains fields from adjacent blocks.
"""

import re
from collections.abc import Iterator, Set
from itertools import accumulate, groupby, pairwise

from threadlake.functions.markup import (
    is_self_closing,
    split_markup,
    parse_tag_attributes,
    parse_tag_name,
)

# An attribute value with no closing quote before ">": the next quote, if any, opens another value.
_UNCLOSED_QUOTE = re.compile(r'(="[^"<>\s]*+)>(?=[^"]*+(?:(?<==)"|\Z))')
# A tag's name and attributes. Group 1 matches if text or another tag follows instead of ">".
_TAG = re.compile(
    r"""</?[a-z][a-z0-9-]*+(?:\s*+[a-z_][\w:-]*+=(?:"[^"]*+"|'[^']*+'|[^\s<>]*+))*+"""
    r"""((?=<|[^\x00-\x7f])|(?<=["'])(?=[^\s/>]))?""",
    re.ASCII | re.IGNORECASE,
)
# In a browser, the end tags of these elements do not close a block opened inside them.
_INLINE_TAGS = frozenset(
    "a b body code em font html i p s small span strong sub sup u".split()
)


def repair_listing(source: str, card_class: str, part_classes: Set[str]) -> str:
    """Repair a page whose cards are ``card_class`` divs containing ``part_classes`` elements."""
    repaired = _TAG.sub(
        lambda match: match[0] + ">" * (match[1] == ""),
        _UNCLOSED_QUOTE.sub(r'\1">', source),
    )
    tokens = split_markup(repaired)
    _Listing(tokens, card_class, part_classes).balance_cards()
    tokens = split_markup("".join(tokens))
    for i in list(_find_misnested_end_tags(tokens)):
        tokens[i] = ""
    return "".join(tokens)


def _find_misnested_end_tags(tokens: list[str]) -> Iterator[int]:
    """Yield the indexes of inline end tags with no start tag in the innermost ``div``."""
    scopes = [set()]
    tag_names = {tag: parse_tag_name(tag) for tag in set(tokens[1::2])}
    for i in range(1, len(tokens), 2):
        name = tag_names[tokens[i]]
        is_end = tokens[i].startswith("</")
        if name == "div" and is_end:
            scopes = scopes[:-1] or [set()]
        elif name == "div" and not is_self_closing(tokens[i]):
            scopes.append(set())
        elif not is_end:
            scopes[-1].add(name)
        elif name in _INLINE_TAGS and name not in scopes[-1]:
            yield i


def _parse_div(tag: str) -> tuple[int, set[str]]:
    """Return a tag's change in nesting depth and its class names."""
    depth_delta = -1 if tag.startswith("</") else 0 if is_self_closing(tag) else 1
    return depth_delta, set(parse_tag_attributes(tag).get("class", "").split())


class _Listing:
    """A page's ``div`` tags, split into segments that run from one card's start to the next."""

    def __init__(self, tokens: list[str], card_class: str, part_classes: Set[str]):
        divs = {
            tag: _parse_div(tag)
            for tag in set(tokens[1::2])
            if parse_tag_name(tag) == "div"
        }
        div_indices = [i for i in range(1, len(tokens), 2) if tokens[i] in divs]
        self.pieces = tokens
        self.steps = {i: divs[tokens[i]][0] for i in div_indices}
        self.classes = {i: divs[tokens[i]][1] for i in div_indices}
        card_starts = [
            position
            for position, i in enumerate(div_indices)
            if card_class in self.classes[i]
        ]
        self.before, *self.stretches = (
            div_indices[a:b] for a, b in pairwise([0, *card_starts, len(div_indices)])
        )
        # Infer from the balanced cards which classes belong inside a card, and their maximum depth.
        self.fields, self.levels = part_classes, {}
        for segment in self.stretches:
            card = self._first_element(segment) if not self._surplus(segment) else []
            for i, depth in zip(card, accumulate(map(self.steps.get, card))):
                for name in self.classes[i]:
                    self.levels[name] = max(depth, self.levels.get(name, 0))
        self.parts = part_classes | self.levels.keys()

    def balance_cards(self) -> None:
        """Add or remove end tags so that each card's ``div`` tags are balanced."""
        for segment in self.stretches:
            if (surplus := self._surplus(segment)) > 0:
                self._drop_end_tags(segment, surplus)
            elif surplus < 0:
                self._add_end_tags(segment, -surplus)

    def _depth(self, div_indices: list[int]) -> int:
        return sum(map(self.steps.get, div_indices))

    def _surplus(self, segment: list[int]) -> int:
        """Count excess end tags. The last segment also closes the elements enclosing the list."""
        enclosing_depth = (
            self._depth(self.before) if segment is self.stretches[-1] else 0
        )
        return -self._depth(segment) - enclosing_depth

    def _first_element(self, div_indices: list[int]) -> list[int]:
        """Return the shortest balanced prefix of the tags, or all of them if there is none."""
        depths = [*accumulate(map(self.steps.get, div_indices)), 0]
        return div_indices[: depths.index(0) + 1]

    def _drop_end_tags(self, segment: list[int], surplus: int) -> None:
        card = self._first_element(segment)
        # Browsers treat "<div/>" as a start tag, and the excess end tags show that was intended.
        for i in [i for i in card if self.steps[i] == 0][:surplus]:
            self.pieces[i], surplus = self.pieces[i][:-2] + ">", surplus - 1
        runs = [run for run in self._end_tag_runs(segment) if run[0] <= card[-1]]
        runs = [run for run in runs if len(run) >= surplus]
        runs_in_text = [run for run in runs if self._text_follows(run[-1])]
        tags_before_parts = {
            i for i, next_i in pairwise(segment) if self.classes[next_i] & self.parts
        }
        premature_runs = [
            run for run in runs if card[-1] in run and run[-1] in tags_before_parts
        ]
        for i in next(iter(runs_in_text + premature_runs), [])[:surplus]:
            self.pieces[i] = ""

    def _end_tag_runs(self, segment: list[int]) -> list[list[int]]:
        """Group consecutive end tags that are separated only by whitespace."""
        end_tags = [i for i in segment if self.steps[i] < 0]
        is_run_start = (
            self.steps.get(i - 2) != -1 or bool(self.pieces[i - 1].strip())
            for i in end_tags
        )
        run_ids = dict(zip(end_tags, accumulate(is_run_start)))
        return [list(run) for _, run in groupby(end_tags, run_ids.get)]

    def _text_follows(self, index: int) -> bool:
        next_tag = "".join(self.pieces[index + 2 : index + 3])
        is_inline_start = parse_tag_name(
            next_tag
        ) in _INLINE_TAGS and not next_tag.startswith("</")
        return is_inline_start or bool(self.pieces[index + 1].strip())

    def _add_end_tags(self, segment: list[int], missing_count: int) -> None:
        """Insert missing end tags before fields that are nested too deeply, then close the card."""
        depth = 0
        for i in (card := self._without_trailing_blocks(segment)):
            depth += self.steps[i]
            field_classes = self.classes[i] & self.fields
            expected_depth = max(
                (self.levels.get(name, depth) for name in field_classes), default=depth
            )
            if 0 < depth - expected_depth <= missing_count:
                self.pieces[i - 1] += "</div>" * (depth - expected_depth)
                depth, missing_count = expected_depth, missing_count - (
                    depth - expected_depth
                )
            if depth <= 0:
                return
        # Close just before the next div tag, so a trailing start tag keeps its content.
        following_divs = (
            i for i in range(card[-1] + 2, len(self.pieces), 2) if i in self.steps
        )
        if (end := next(following_divs, None)) is not None:
            self.pieces[end - 1] += "</div>" * depth

    def _without_trailing_blocks(self, segment: list[int]) -> list[int]:
        """Drop complete trailing blocks that, judging by the balanced cards, are not card parts."""
        while (
            self.levels
            and self._depth(block := self._first_element(segment[::-1])) == 0
        ):
            classes = self.classes[block[-1]]
            if len(block) == len(segment) or not classes or classes & self.parts:
                break
            segment = segment[: -len(block)]
        return segment
