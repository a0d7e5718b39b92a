"""Parse HTML into a tree of block elements with text leaves and extract per-node features."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

FEATURE_CELLS = 1 << 16
TEXT_TAG = "#text"

# Block elements grouped by role. A node's role selects its parent-child potential.
ROLES = {
    "text": TEXT_TAG,
    "page": "html body",
    "article": "article main",
    "box": "center details div section table tbody td tfoot th thead tr",
    "margin": "aside dialog footer menu nav",
    "header": "header hgroup",
    "form": "fieldset form legend",
    "heading": "h1 h2 h3 h4 h5 h6",
    "list": "dl ol ul",
    "prose": "address blockquote caption dd dt figcaption figure li p pre summary",
}
# Keywords in an element's names (class, id, role, etc.) that indicate its purpose.
HINTS = {
    "margin": """
        ad ads advert advertisement adverts alert aside banner bottom breadcrumb breadcrumbs comment
        comments complementary consent contentinfo cookie cookies copyright crumbs dialog discussion
        foot footer gdpr legal login masthead menu modal nav navbar navigation newsletter notice
        pager pagination popup promo rail recommended related replies reply respond responses search
        share side sidebar signup social sponsor sponsored subscribe tags teaser toolbar topbar
        trending widget
    """,
    "header": "head header top",
    "article": "article body content entry main post prose story text",
}

# Prefixes and suffixes that sites concatenate with a hint, as in "rightsidebar" and "commentlist".
AFFIXES = """
    area bar block box column container form item left links list page primary right section site
    sub wrap wrapper
"""

_ROLE_BY_TAG = {
    tag: role for role, tags in enumerate(ROLES.values()) for tag in tags.split()
}
_HINT_BY_WORD = {word: hint for hint, words in HINTS.items() for word in words.split()}
_HINT_BY_WORD |= {
    compound: hint
    for word, hint in _HINT_BY_WORD.items()
    for affix in AFFIXES.split()
    for compound in (affix + word, word + affix)
    if compound not in _HINT_BY_WORD
}
_HEADING_TAGS = frozenset(ROLES["heading"].split())
_BOILERPLATE_TAGS = frozenset(ROLES["margin"].split())
_CONTAINER_TAGS = frozenset("article body center div form html main section td".split())
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Start tag -> (open elements it implicitly closes, elements that limit the scope of that close).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}
# Parent region -> child region. A node is "within" the most prose-dense container, "beside" it
# under its lowest common ancestor with the title ("joint"), or "outside" that ancestor.
_CHILD_REGION = {
    "above": "outside",
    "outside": "outside",
    "joint": "beside",
    "between": "beside",
    "beside": "beside",
    "densest joint": "within",
    "densest": "within",
    "within": "within",
}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Names with these prefixes, such as "has-sidebar", describe the page and are not used as hints.
_MODIFIER_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")
_ADVERT = re.compile(r"\b(?:ad|ads\w*|advert\w*|sponsor\w*)\b", re.IGNORECASE)
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(slots=True)
class Node:
    """A tree node. ``chars`` and ``link_chars`` are subtree totals; only leaves have ``text``."""

    tag: str
    parent: int
    depth: int
    hints: tuple[str, ...] = ()
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    controls: bool = False

    @property
    def role(self) -> int:
        return _ROLE_BY_TAG[self.tag]

    @property
    def is_container(self) -> bool:
        return self.tag in _CONTAINER_TAGS

    @property
    def is_header(self) -> bool:
        return self.tag == "header" or "header" in self.hints

    @property
    def is_article(self) -> bool:
        has_marker = self.tag in ("article", "main") or "article" in self.hints
        return (
            has_marker
            and self.tag not in _BOILERPLATE_TAGS
            and 2 * self.link_chars < self.chars
        )


def parse(html: str | None) -> list[Node]:
    """Return the root, visible text blocks and their enclosing block elements in document order."""
    parser = _BlockParser()
    parser.feed(html or "")
    parser.close()
    nodes = parser.nodes
    for node in reversed(nodes[1:]):
        parent = nodes[node.parent]
        parent.chars += node.chars
        parent.link_chars += node.link_chars
    retained_indices = [idx for idx, node in enumerate(nodes) if node.chars or idx == 0]
    index_map = {old: new for new, old in enumerate(retained_indices)}
    for idx in retained_indices[1:]:
        nodes[idx].parent = index_map[nodes[idx].parent]
    return [nodes[idx] for idx in retained_indices]


def flag_boilerplate(nodes: list[Node]) -> list[bool]:
    """Flag nodes that the markup places in a menu, sidebar, form, comment or similar boilerplate.

    An ancestor of the page's main heading is treated as a wrapper, despite any boilerplate markers,
    if it holds over half of the page's text, or is marked as the article and isn't mostly links.
    """
    title_ancestors = _collect_ancestors(
        nodes, [idx for idx, node in enumerate(nodes) if node.tag == "h1"]
    )
    flags = [False]
    for idx, node in enumerate(nodes[1:], 1):
        has_marker = (
            node.tag in _BOILERPLATE_TAGS
            or node.tag == "form"
            or "margin" in node.hints
        )
        has_marker |= node.depth == 1 and node.is_header and "article" not in node.hints
        is_wrapper = idx in title_ancestors and (
            2 * node.chars > nodes[0].chars or node.is_article
        )
        flags.append(flags[node.parent] or (has_marker and not is_wrapper))
    return flags


def features(nodes: list[Node]) -> list[tuple[int, ...]]:
    """Return a fixed-length tuple of hashed features for each node."""
    is_boilerplate = flag_boilerplate(nodes)
    prose_chars = [0] * len(nodes)
    scores = [0.0] * len(nodes)
    containers = [0] * len(nodes)
    in_article = [False] * len(nodes)
    for idx, node in enumerate(nodes[1:], 1):
        containers[idx] = idx if node.is_container else containers[node.parent]
        is_semantic_article = (
            node.tag in ("article", "main") and not is_boilerplate[idx]
        )
        in_article[idx] = in_article[node.parent] or is_semantic_article
        if node.text and not is_boilerplate[idx]:
            prose_chars[idx] = node.chars - node.link_chars
            scores[containers[idx]] += prose_chars[idx]
            scores[containers[max(nodes[containers[idx]].parent, 0)]] += (
                0.5 * prose_chars[idx]
            )
    for idx in range(len(nodes) - 1, 0, -1):
        prose_chars[nodes[idx].parent] += prose_chars[idx]

    titles = [
        idx for idx, node in enumerate(nodes) if node.tag == "h1" and prose_chars[idx]
    ]
    # An <article> or <main> that contains a title takes precedence over longer text outside it.
    article_has_title = any(in_article[idx] for idx in titles)
    densest = max(
        range(len(nodes)),
        key=lambda i: (article_has_title and in_article[i], scores[i]),
    )
    densest_ancestors = _collect_ancestors(nodes, [densest])
    title = max(
        (idx for idx in titles if idx <= densest + 3), default=(titles or [-1])[0]
    )
    title_ancestors = _collect_ancestors(nodes, [title])
    common_ancestor = max(densest_ancestors & title_ancestors, default=densest)
    has_article = any(in_article)

    rows, regions = [], []
    for idx, node in enumerate(nodes):
        if idx == common_ancestor:
            region = "joint" if idx != densest else "densest joint"
        elif idx in densest_ancestors:
            region = (
                "above"
                if idx < common_ancestor
                else "densest" if idx == densest else "between"
            )
        else:
            region = _CHILD_REGION[regions[node.parent]]
        regions.append(region)
        order = (
            "title" if idx in title_ancestors else "before" if idx < title else "after"
        )
        rows.append(
            _cells(
                node.tag if node.tag != TEXT_TAG else TEXT_TAG + nodes[node.parent].tag,
                node.hints if "©" not in node.text else ("©",),
                is_boilerplate[idx],
                node.controls,
                region,
                order if titles else "",
                in_article[idx] if has_article else None,
                min(node.chars.bit_length(), 11) // 2,
                -(-4 * node.link_chars // max(node.chars, 1)),
                5 * prose_chars[idx] // max(prose_chars[0], 1),
            )
        )
    return rows


@lru_cache(maxsize=1 << 15)
def _cells(
    tag: str,
    hints: tuple[str, ...],
    margin: bool,
    controls: bool,
    region: str,
    order: str,
    declared: bool | None,
    length: int,
    links: int,
    share: int,
) -> tuple[int, ...]:
    role = _ROLE_BY_TAG.get(tag, 0)
    feature_values = {
        "tag": tag,
        "hints": (hints, margin),
        "margin": margin,
        "controls": controls,
        "region": region,
        "region of role": (region, role),
        "order": (order, region),
        "declared": (declared, role == _ROLE_BY_TAG["article"]),
        "length": (length, role),
        "links": (links, role),
        "share": share,
    }
    return tuple(
        zlib.crc32(repr(item).encode()) % FEATURE_CELLS
        for item in feature_values.items()
    )


def _collect_ancestors(nodes: list[Node], indices: list[int]) -> set[int]:
    """Return the indices of the given nodes and all of their ancestors."""
    ancestors = set()
    for idx in indices:
        while idx >= 0 and idx not in ancestors:
            ancestors.add(idx)
            idx = nodes[idx].parent
    return ancestors


def _get_element_names(tag: str, attributes: dict[str, str]) -> str:
    """Join an element's identifying attributes and custom tag name. Skip long labels as prose."""
    names = [
        attributes[name]
        for name in ("class", "id", "role", "itemprop")
        if name in attributes
    ]
    if (label := attributes.get("aria-label")) and label.count(" ") < 2:
        names.append(label)
    return " ".join([*names, tag] if "-" in tag else names)


@lru_cache(maxsize=1 << 12)
def _extract_hints(names: str) -> tuple[str, ...]:
    relevant_names = [
        name for name in names.split() if not name.startswith(_MODIFIER_PREFIXES)
    ]
    words = map(str.lower, _NAME_WORDS.findall(" ".join(relevant_names)))
    return tuple(
        sorted({_HINT_BY_WORD[word] for word in words if word in _HINT_BY_WORD})
    )


class _BlockParser(HTMLParser):
    """HTML parser that builds the node tree, tolerating unclosed, unmatched and truncated tags."""

    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("html", -1, 0)]
        # One entry per open element: (tag, node_idx, is_hidden, in_link).
        self.stack = [("html", 0, False, False)]
        self.open_at: dict[str, list[int]] = {}
        self.pieces: list[str] = []
        self.link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in _ROLE_BY_TAG or tag in ("br", "hr"):
            self._end_block()
            self._close_implied(tag)
        elif tag == "a" == self.stack[-1][0]:
            self._close(len(self.stack) - 1)
        _, node_idx, is_hidden, in_link = self.stack[-1]
        if tag in ("button", "input", "select", "textarea"):
            self.nodes[node_idx].controls = True
        if tag in _VOID_TAGS:
            return
        attributes = {name: value or "" for name, value in attrs}
        is_hidden = is_hidden or tag in _IGNORED_TAGS or "hidden" in attributes
        is_hidden = is_hidden or (
            "style" in attributes and bool(_HIDDEN_STYLE.search(attributes["style"]))
        )
        names = _get_element_names(tag, attributes)
        if not is_hidden and (
            block_tag := tag if tag in _ROLE_BY_TAG else self._acts_as(tag, names)
        ):
            self._end_block()
            self.nodes.append(
                Node(
                    block_tag,
                    node_idx,
                    self.nodes[node_idx].depth + 1,
                    _extract_hints(names),
                )
            )
            node_idx = len(self.nodes) - 1
        self.open_at.setdefault(tag, []).append(len(self.stack))
        self.stack.append(
            (tag, node_idx, is_hidden, in_link or (tag == "a" and "href" in attributes))
        )

    def handle_endtag(self, tag: str) -> None:
        if tag in _ROLE_BY_TAG:
            self._end_block()
        if level := self._innermost(_HEADING_TAGS if tag in _HEADING_TAGS else (tag,)):
            # An inline element's end tag doesn't close the blocks that were opened inside it.
            if (
                tag in _ROLE_BY_TAG
                or tag == "a"
                or self.stack[level][1] == self.stack[-1][1]
            ):
                self._close(level)

    def handle_data(self, data: str) -> None:
        _, _, is_hidden, in_link = self.stack[-1]
        if not is_hidden:
            self.pieces.append(data)
            self.link_chars += len(data) * in_link

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Parse marked sections as comments, like browsers; HTMLParser fails on unknown ones."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        """Finish parsing. Discard a truncated final tag or comment so it isn't emitted as text."""
        if re.match(r"<[A-Za-z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_block()

    def _acts_as(self, tag: str, names: str) -> str | None:
        """Infer the equivalent block tag, if any, from an inline or custom element's names.

        Ads count as blocks even mid-sentence; other elements only between a container's blocks.
        """
        if _ADVERT.search(names):
            return "aside"
        hints = _extract_hints(names)
        if "margin" in hints or (hints and "-" in tag):
            between_blocks = all(map(str.isspace, reversed(self.pieces)))
            return (
                "div"
                if between_blocks and self.nodes[self.stack[-1][1]].is_container
                else None
            )
        return None

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            (levels[-1] for tag in tags if (levels := self.open_at.get(tag))), default=0
        )

    def _close_implied(self, tag: str) -> None:
        if tag != "br" and (levels := self.open_at.get("p")):
            self._close(levels[-1])
        if tag in _IMPLIED_END_TAGS:
            close_level, scope_level = map(self._innermost, _IMPLIED_END_TAGS[tag])
            if close_level > scope_level:
                self._close(close_level)

    def _close(self, level: int) -> None:
        if self.stack[level - 1][1] != self.stack[-1][1]:
            self._end_block()
        while len(self.stack) > level:
            self.open_at[self.stack.pop()[0]].pop()

    def _end_block(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            parent_idx = self.stack[-1][1]
            link_chars = min(self.link_chars, len(text))
            depth = self.nodes[parent_idx].depth + 1
            self.nodes.append(
                Node(TEXT_TAG, parent_idx, depth, (), text, len(text), link_chars)
            )
        self.pieces, self.link_chars = [], 0
