"""Normalize arbitrary HTML into well-formed markup that matches the DOM a browser would build.

This follows the HTML standard's error recovery for the document body, with scripting disabled:
implied and unmatched end tags, misnested formatting, tables, raw text and inline SVG or MathML. The
head is parsed as part of the body, and framesets are ignored. Comments, scripts, styles and
templates are dropped.
"""

import html
import re
from collections import defaultdict
from collections.abc import Callable, Container, Set
from dataclasses import dataclass, field
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from threadlake.functions.batches import map_slices
from threadlake.functions.markup import decode_attribute, decode_text


def _names(tag_names: str) -> frozenset[str]:
    return frozenset(tag_names.split())


# Element categories from the HTML standard. SVG and MathML elements have a namespace prefix.
_BLOCK_TAGS = _names(
    """address article aside blockquote center details dialog dir div dl fieldset
    figcaption figure footer header hgroup listing main menu nav ol p pre search section summary
    ul"""
)
_HEADING_TAGS = _names("h1 h2 h3 h4 h5 h6")
_FORMATTING_TAGS = _names("a b big code em font i nobr s small strike strong tt u")
_IMPLIED_END_TAGS = _names("dd dt li optgroup option p rb rp rt rtc")
_INLINE_VOID_TAGS = _names("area br embed img input keygen wbr")
_OTHER_VOID_TAGS = _names("base basefont bgsound hr link meta param source track")
_RAW_TEXT_TAGS = _names(
    "iframe noembed noframes plaintext script style textarea title xmp"
)
_IGNORED_TAGS = _names("body frame frameset head html")
_TABLE_SECTION_TAGS = _names("tbody tfoot thead")
_TABLE_CELL_TAGS = _names("caption td th")
_TABLE_STRUCTURE_TAGS = _TABLE_SECTION_TAGS | {"table", "tr"}
_TABLE_CHILD_TAGS = _TABLE_SECTION_TAGS | _TABLE_CELL_TAGS | {"col", "colgroup", "tr"}
_MARKER_TAGS = _TABLE_CELL_TAGS | _names("applet marquee object template")
_INTEGRATION_POINT_TAGS = _names(
    """math:mi math:mn math:mo math:ms math:mtext svg:desc svg:foreignobject
    svg:title"""
)
_SCOPE_TAGS = (
    _MARKER_TAGS
    | _INTEGRATION_POINT_TAGS
    | {"html", "math:annotation-xml", "select", "table"}
)
_SPECIAL_TAGS = (
    _BLOCK_TAGS - {"dialog"} | _HEADING_TAGS | _SCOPE_TAGS | _TABLE_CHILD_TAGS
)
_SPECIAL_TAGS |= _names("button dd dt form li noscript")
_P_CLOSING_TAGS = _BLOCK_TAGS | _HEADING_TAGS | _names("dd dt form hr li plaintext xmp")
_FOREIGN_BREAKOUT_TAGS = _HEADING_TAGS | _names(
    """b big blockquote body br center code dd div dl dt em embed
    head hr i img li listing menu meta nobr ol p pre ruby s small span strike strong sub sup table
    tt u ul var"""
)
# Start tags that need more than the default rule: reopen formatting or close a <p>, then push.
_CUSTOM_RULE_TAGS = (
    _FORMATTING_TAGS
    | _IMPLIED_END_TAGS
    | _INLINE_VOID_TAGS
    | _OTHER_VOID_TAGS
    | _RAW_TEXT_TAGS
    | _IGNORED_TAGS
)
_CUSTOM_RULE_TAGS |= _SPECIAL_TAGS - _BLOCK_TAGS | {"image", "math", "svg"}

_ATTRIBUTE = r"""
    ([^\t\n\f\ />][^\t\n\f\ />=]*+)
    (?: [\t\n\f\ ]*+ = [\t\n\f\ ]*+ (?: "([^"]*+)"? | '([^']*+)'? | ([^\t\n\f\ >]*+) ) )?+"""
_ATTRIBUTES = re.compile(_ATTRIBUTE, re.VERBOSE)
_NON_CAPTURING_ATTRIBUTE = _ATTRIBUTE.replace("([", "(?:[")
_TAG = re.compile(r"<(/?)([a-zA-Z][^\t\n\f />]*+)")
# Group 1 is empty if the input ends inside a tag. The first branch is only a simple-tag fast path.
_MARKUP = re.compile(
    rf"""<(?: /?[a-z]++ (?:\ [a-z-]++="[^"]*+")*+ >
            | /?[a-zA-Z][^\t\n\f\ />]*+ (?: [\t\n\f\ /]++ | {_NON_CAPTURING_ATTRIBUTE} )*+ (>?)
            | !--(?:-?>|.*?(?:--!?>|\Z)) | (?:[!?]|/(?!\Z))[^>]*+>? )""",
    re.VERBOSE | re.DOTALL,
)
_SCRIPT_DELIMITERS = re.compile(
    r"<!(?=--)|-->|</?script(?=[\t\n\f />])", re.ASCII | re.IGNORECASE
)
_NUMERIC_CHAR_REF = re.compile(
    r"&#(?:0*([0-9]{1,7})(?![0-9])|[xX]0*([0-9a-fA-F]{1,6})(?![0-9a-fA-F]));?"
)
_SIMPLE_NAME = re.compile(r"[a-z][a-z0-9_-]*", re.ASCII | re.IGNORECASE)


@dataclass(eq=False, slots=True)
class _Element:
    name: str
    attributes: str = ""
    children: list = field(default_factory=list)
    parent: "_Element | None" = None


class _TreeBuilder:
    """Build a DOM tree, tracking the stack of open elements and the active formatting elements."""

    def __init__(self, has_doctype: bool):
        self.stack = [_Element("html")]
        self.open = defaultdict(int)
        # None is a marker that keeps outer formatting from leaking into a cell or similar element.
        self.formatting: list[_Element | None] = []
        self.form: _Element | None = None
        self.closes_p = _P_CLOSING_TAGS | {"table"} if has_doctype else _P_CLOSING_TAGS

    def in_foreign(self) -> bool:
        return (
            ":" in self.stack[-1].name
            and self.stack[-1].name not in _INTEGRATION_POINT_TAGS
        )

    def text(self, text: str) -> None:
        current = self.stack[-1]
        if (
            current.name in _TABLE_STRUCTURE_TAGS or current.name == "colgroup"
        ) and not text.strip("\t\n\f\r "):
            current.children.append(text)
        elif self.in_foreign():
            current.children.append(text.replace("\0", "\ufffd"))
        elif text := text.replace("\0", ""):
            self._reopen_formatting()
            self._attach(text, self.stack[-1])

    def start(self, name: str, attributes: str, self_closing: bool) -> None:
        if name not in _CUSTOM_RULE_TAGS and ":" not in self.stack[-1].name:
            if name in _BLOCK_TAGS and self.open["p"]:
                self.end("p")
            elif name not in _BLOCK_TAGS and self.formatting:
                self._reopen_formatting()
            self._push(name, attributes)
            return
        if name in _FOREIGN_BREAKOUT_TAGS:
            self._leave_foreign()
        if self.in_foreign() or name in ("svg", "math"):
            if self.in_foreign():
                prefix = self.stack[-1].name.partition(":")[0]
            else:
                prefix = name
                self._reopen_formatting()
            self._push(f"{prefix}:{name}", attributes)
            if self_closing:
                self._pop()
        elif name in _TABLE_CHILD_TAGS:
            self._start_table_part(name, attributes)
        elif name == "select" and self._close({name}):
            return
        elif name not in _IGNORED_TAGS and not (name == "form" and self.form):
            self._start_in_body("img" if name == "image" else name, attributes)

    def end(self, name: str) -> None:
        if (
            name == self.stack[-1].name
            and name not in _FORMATTING_TAGS
            and name not in ("form", "html")
        ):
            return self._pop()
        if name in ("br", "p"):
            self._leave_foreign()
        for element in reversed(self.stack):
            if ":" not in element.name:
                break
            if element.name.partition(":")[2] == name:
                return self._pop_through(element)
        if name in _FORMATTING_TAGS:
            self._end_formatting(name)
        elif name == "p":
            self._close({name}, _SCOPE_TAGS | {"button"})
        elif name == "li":
            self._close({name}, _SCOPE_TAGS | {"ol", "ul"})
        elif name in _TABLE_CHILD_TAGS or name == "table":
            self._close({name}, {"table", "template"})
        elif name == "template":
            self._close({name}, ())
        elif (
            name in _BLOCK_TAGS
            or name in _MARKER_TAGS
            or name in ("button", "dd", "dt", "select")
        ):
            self._close({name})
        elif name in _HEADING_TAGS:
            self._close(_HEADING_TAGS)
        elif name == "br":
            self._start_in_body(name, "")
        elif name == "form":
            form, self.form = self.form, None
            if form and self._find({name}) is form:
                self._pop_while(_IMPLIED_END_TAGS)
                self._remove(form)
        elif name not in _IGNORED_TAGS:
            self._close({name}, _SPECIAL_TAGS)

    def _start_in_body(self, name: str, attributes: str) -> None:
        if name in ("li", "dd", "dt"):
            sibling_tags = {"li"} if name == "li" else {"dd", "dt"}
            self._close(sibling_tags, _SPECIAL_TAGS - {"address", "div", "p"})
        elif name == "table":
            self._close({name}, _TABLE_CELL_TAGS | {"template"})
        if name in self.closes_p and self.open["p"]:
            self.end("p")
        if name in _HEADING_TAGS and self.stack[-1].name in _HEADING_TAGS:
            self._pop()
        elif name == "button":
            self._close({name})
        elif name in ("option", "optgroup") and self.stack[-1].name == "option":
            self._pop()
        elif name in ("rb", "rp", "rt", "rtc") and self._find({"ruby"}):
            self._pop_while(
                _IMPLIED_END_TAGS - {"rtc"}
                if name in ("rp", "rt")
                else _IMPLIED_END_TAGS
            )
        elif name in ("a", "nobr") and (previous := self._last_formatting(name)):
            self._end_formatting(name)
            self._remove(previous)

        if not (
            name in _P_CLOSING_TAGS
            or name in _OTHER_VOID_TAGS
            or name in _RAW_TEXT_TAGS
            or name == "table"
        ):
            self._reopen_formatting()
        in_table_structure = self.stack[-1].name in _TABLE_STRUCTURE_TAGS
        element = self._push(name, attributes)
        if name in _FORMATTING_TAGS:
            self._remember(element)
        elif name == "form":
            self.form = element
        if (
            name in _INLINE_VOID_TAGS
            or name in _OTHER_VOID_TAGS
            or name == "form"
            and in_table_structure
        ):
            self._pop()

    def _start_table_part(self, name: str, attributes: str) -> None:
        """Open a table child, closing invalid parents and inserting any implied ancestors first."""
        if not self.open["table"]:
            return
        required_ancestors = {
            "td": ["tbody", "tr"],
            "th": ["tbody", "tr"],
            "tr": ["tbody"],
        }.get(name, [])
        allowed_ancestors = {
            "table",
            *required_ancestors,
            *(_TABLE_SECTION_TAGS if required_ancestors else ()),
        }
        while self.stack[-1].name not in allowed_ancestors:
            self._pop()
        depth = {"table": 0, "tr": 2}.get(self.stack[-1].name, 1)
        for implied_tag in required_ancestors[depth:]:
            self._push(implied_tag, "")
        self._push(name, attributes)
        self._pop_while({"col", "colgroup"})

    def _end_formatting(self, name: str) -> None:
        """Close a formatting element, fixing misnested blocks (adoption agency algorithm)."""
        if self.stack[-1].name == name and self.stack[-1] not in self.formatting:
            return self._pop()
        for _ in range(8):
            if not (element := self._last_formatting(name)):
                self._close({name}, _SPECIAL_TAGS)
                return
            if element is self.stack[-1] or element not in self.stack:
                return self._remove(element)
            descendants = self.stack[self.stack.index(element) + 1 :]
            if any(node.name in _SCOPE_TAGS for node in descendants):
                return
            if not (
                block := next(
                    (node for node in descendants if node.name in _SPECIAL_TAGS), None
                )
            ):
                self._pop_through(element)
                return self._remove(element)
            self._adopt(element, descendants[: descendants.index(block)], block)

    def _adopt(
        self, element: _Element, intermediate_nodes: list[_Element], block: _Element
    ) -> None:
        """Move a block out of a formatting element and wrap its children in the element's clone."""
        last_node, bookmark = block, element
        for count, node in enumerate(reversed(intermediate_nodes), 1):
            if count > 3 or node not in self.formatting:
                self._remove(node)
                continue
            clone = _Element(node.name, node.attributes)
            for elements in (self.formatting, self.stack):
                elements[elements.index(node)] = clone
            self._attach(last_node, clone)
            last_node, bookmark = clone, clone if last_node is block else bookmark
        self._attach(last_node, self.stack[self.stack.index(element) - 1])
        clone = _Element(element.name, element.attributes, block.children, block)
        for child in clone.children:
            if isinstance(child, _Element):
                child.parent = clone
        block.children = [clone]
        self.formatting.insert(self.formatting.index(bookmark) + 1, clone)
        self.stack.insert(self.stack.index(block) + 1, clone)
        self.open[clone.name] += 1
        self._remove(element)

    def _active(self) -> list[_Element]:
        return list(takewhile(bool, reversed(self.formatting)))

    def _last_formatting(self, name: str) -> _Element | None:
        return next(
            (element for element in self._active() if element.name == name), None
        )

    def _remember(self, element: _Element) -> None:
        key = element.name, element.attributes
        duplicates = [
            other for other in self._active() if (other.name, other.attributes) == key
        ]
        if len(duplicates) >= 3:
            self.formatting.remove(duplicates[-1])
        self.formatting.append(element)

    def _reopen_formatting(self) -> None:
        start_index = len(self.formatting)
        while start_index and self.formatting[start_index - 1]:
            if self.formatting[start_index - 1] in reversed(self.stack):
                break
            start_index -= 1
        for index, closed_element in enumerate(
            self.formatting[start_index:], start_index
        ):
            self.formatting[index] = self._push(
                closed_element.name, closed_element.attributes
            )

    def _leave_foreign(self) -> None:
        while self.in_foreign():
            self._pop()

    def _attach(self, node: _Element | str, parent: _Element) -> None:
        """Append a node, or insert it before the table if not allowed there (foster parenting)."""
        is_element = isinstance(node, _Element)
        if is_element and node.parent:
            node.parent.children.remove(node)
        if parent.name in _TABLE_STRUCTURE_TAGS and not (
            is_element and node.name in _TABLE_CHILD_TAGS
        ):
            table = self._find({"table"}, ())
            parent = table.parent
            parent.children.insert(parent.children.index(table), node)
        else:
            parent.children.append(node)
        if is_element:
            node.parent = parent

    def _push(self, name: str, attributes: str) -> _Element:
        element = _Element(name, attributes)
        if (parent := self.stack[-1]).name in _TABLE_STRUCTURE_TAGS:
            self._attach(element, parent)
        else:
            parent.children.append(element)
            element.parent = parent
        self.stack.append(element)
        self.open[name] += 1
        if name in _MARKER_TAGS:
            self.formatting.append(None)
        return element

    def _pop(self) -> None:
        name = self.stack.pop().name
        self.open[name] -= 1
        if name in _MARKER_TAGS:
            del self.formatting[-len(self._active()) - 1 :]

    def _pop_while(self, names: Container[str]) -> None:
        while self.stack[-1].name in names:
            self._pop()

    def _pop_through(self, element: _Element) -> None:
        while self.stack[-1] is not element:
            self._pop()
        self._pop()

    def _remove(self, element: _Element) -> None:
        """Remove an element from the stack and formatting list without closing its descendants."""
        if element in self.formatting:
            self.formatting.remove(element)
        if element in self.stack:
            self.stack.remove(element)
            self.open[element.name] -= 1

    def _find(
        self, names: Set[str], scope: Container[str] = _SCOPE_TAGS
    ) -> _Element | None:
        """Return the innermost open element in ``names``, stopping at any ``scope`` boundary."""
        if any(map(self.open.get, names)):
            for element in reversed(self.stack):
                if element.name in names:
                    return element
                if element.name in scope:
                    break
        return None

    def _close(self, names: Set[str], scope: Container[str] = _SCOPE_TAGS) -> bool:
        if element := self._find(names, scope):
            self._pop_through(element)
        return element is not None


def normalize_html(source: str, tag_cache: dict[str, tuple] | None = None) -> str:
    """Return a page as well-formed HTML. Pass ``tag_cache`` to reuse parsed tags across pages."""
    source = re.sub("\r\n?", "\n", source)
    tag_cache = {} if tag_cache is None else tag_cache
    builder = _TreeBuilder(source.lstrip()[:14].lower() == "<!doctype html")
    position = 0
    name = None
    while True:
        match = _MARKUP.search(source, position)
        if text := source[position : match.start() if match else None]:
            text = _decode_char_refs(text, decode_text)
            builder.text(
                text.removeprefix("\n") if name in ("pre", "listing") else text
            )
        if not match:
            return _serialize_tree(builder.stack[0])
        position, name = match.end(), None
        if (raw_tag := match[0]) not in tag_cache:
            tag_cache[raw_tag] = None if match[1] == "" else _parse_tag(raw_tag)
        if not (tag := tag_cache[raw_tag]):
            continue
        if raw_tag[1] == "/":
            builder.end(tag[0])
            continue
        builder.start(*tag)
        if (name := tag[0]) in _RAW_TEXT_TAGS and builder.stack[-1].name == name:
            end = _find_raw_text_end(source, position, name)
            text = source[position:end].replace("\0", "\ufffd")
            position = end
            if name in ("textarea", "title"):
                text = _decode_char_refs(text, decode_text)
            builder.stack[-1].children.append(
                text.removeprefix("\n" * (name == "textarea"))
            )


@F.arrow_udf(StringType())
def as_browser_builds(sources: pa.Array) -> pa.Array:
    """Normalize each page into well-formed HTML, preserving nulls."""

    def normalize_pages(pages: list[str | None]) -> list[str | None]:
        tag_cache = {}
        return [page and normalize_html(page, tag_cache) for page in pages]

    return map_slices(normalize_pages, pa.string(), sources)


def _parse_tag(raw_tag: str) -> tuple[str, str, bool] | None:
    """Return a tag's name, its serialized attributes sorted by name, and its self-closing flag."""
    if not (tag := _TAG.match(raw_tag)):
        return None
    attributes, end = {}, tag.end()
    for match in _ATTRIBUTES.finditer(raw_tag.replace("\0", "\ufffd"), end):
        (name, *value_groups), end = match.groups(""), match.end()
        if _SIMPLE_NAME.fullmatch(name):
            attributes.setdefault(
                name.lower(), _decode_char_refs("".join(value_groups), decode_attribute)
            )
    serialized = "".join(
        f' {name}="{html.escape(attributes[name])}"' for name in sorted(attributes)
    )
    return tag[2].lower().replace(":", "\0"), serialized, raw_tag[end:].endswith("/>")


def _decode_char_refs(text: str, decode: Callable[[str], str]) -> str:
    """Decode character references, keeping control characters that Python drops but browsers keep."""

    def preserve_control_char(match: re.Match) -> str:
        code_point = int(match[1]) if match[1] else int(match[2], 16)
        return match[0] if html.unescape(f"&#{code_point};") else chr(code_point)

    return (
        decode(_NUMERIC_CHAR_REF.sub(preserve_control_char, text))
        if "&" in text
        else text
    )


def _find_raw_text_end(source: str, start: int, name: str) -> int:
    if name == "script":
        # Inside "<!--", a nested "<script" enters the double-escaped state, where the next end tag
        # does not close the element.
        escape_level = 0
        for delimiter in _SCRIPT_DELIMITERS.finditer(source, start):
            if delimiter[0][1] == "/" and escape_level < 2:
                return delimiter.start()
            escape_level = {"!": escape_level or 1, "-": 0, "/": 1}.get(
                delimiter[0][1], 2 if escape_level else 0
            )
    elif name != "plaintext":
        if end_tag := re.compile(rf"(?ai)</{name}[\t\n\f />]").search(source, start):
            return end_tag.start()
    return len(source)


def _serialize_tree(root: _Element) -> str:
    parts, stack = [], [(iter(root.children), "")]
    while stack:
        for node in stack[-1][0]:
            if isinstance(node, str):
                parts.append(html.escape(node, quote=False))
                continue
            # Break reference cycles so the tree is freed without waiting for garbage collection.
            node.parent = None
            if (name := node.name.rpartition(":")[2]) not in (
                "script",
                "style",
                "template",
            ):
                name = name if _SIMPLE_NAME.fullmatch(name) else "unknown"
                parts.append(f"<{name}{node.attributes}>")
                stack.append((iter(node.children), f"</{name}>"))
                break
        else:
            parts.append(stack.pop()[1])
    return "".join(parts)
