"""Split an HTML page into text blocks, each annotated with its ancestor elements.

The parser runs in linear time and, like a browser, tolerates unclosed and stray tags, markup
inside scripts, and truncated pages.
"""

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

BLOCK_TAGS = (
    """address article aside blockquote body caption center dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header legend li main menu nav ol p pre
    section summary table td th tr ul""".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements whose content is not rendered as page text.
_SKIPPED_TAGS = (
    "iframe noscript script select style svg template textarea title".split()
)
# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"th": {"td", "th"}, "tr": {"td", "th", "tr"}}

# Keywords in an element's tag, class, id or role that indicate its purpose.
CUE_WORDS = {
    "content": "article content entry main post prose story",
    "header": "header masthead topbar",
    "menu": "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination tags toc",
    "footer": "bottom colophon contentinfo copyright foot footer legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar trending widget",
    "advert": "ad ads adsbygoogle advert advertisement advertising banner promo sponsor sponsored",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice paywall popup",
    "form": "button fieldset form label login newsletter search signup subscribe",
    "comments": "comment comments discussion disqus replies reply respond responses",
    "sharing": "byline share sharing social",
}
PATH_NAMES = [*BLOCK_TAGS, "a", *(f"cue:{cue}" for cue in CUE_WORDS)]
PATH_BIT = {name: 1 << index for index, name in enumerate(PATH_NAMES)}

_BLOCK_TAG_SET = set(BLOCK_TAGS)
_HIDDEN_BIT = 1 << len(PATH_NAMES)
_CUE_BIT = {
    word: PATH_BIT[f"cue:{cue}"]
    for cue, words in CUE_WORDS.items()
    for word in words.split()
}
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|</?\Z
    |<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]+|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL | re.VERBOSE,
)
_CLOSING_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in _SKIPPED_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Modifier classes like `has-sidebar` or `tag-search` describe an element's contents, not its role.
_MODIFIER_CLASS = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S*")
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Long cue words are distinctive enough to match as substrings.
_LONG_CUE = re.compile("|".join(word for word in _CUE_BIT if len(word) > 5))
# Truncate long numeric character references: Python rejects integers with thousands of digits,
# and eight digits already exceed the highest Unicode code point.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Block(NamedTuple):
    """A text block, the `PATH_BIT` flags shared by all of its text, and its containing element."""

    text: str
    path: int
    tag: str
    parent: int
    link_share: float


class _Element(NamedTuple):
    """An open element, with the tag, ID and parent of its nearest block (itself or an ancestor)."""

    tag: str
    path: int
    block_tag: str
    block: int
    block_parent: int


def _compute_element_mask(tag: str, attributes: str) -> int:
    mask = PATH_BIT.get(tag, 0) | _CUE_BIT.get(tag, 0)
    if attributes and tag not in ("html", "body"):
        for name, value in _ATTRIBUTE.findall(attributes):
            name = name.lower()
            if name in ("class", "id", "role"):
                for part in map(
                    str.lower, _NAME_PART.findall(_MODIFIER_CLASS.sub("", value))
                ):
                    for word in [part, *_LONG_CUE.findall(part)]:
                        mask |= _CUE_BIT.get(word, 0)
            elif (
                name == "hidden"
                or name == "style"
                and "display:none" in value.replace(" ", "")
            ):
                mask |= _HIDDEN_BIT
    return mask


def _tokenize_html(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield (preceding text, is end tag, tag name, attributes) for each tag."""
    pos = 0
    while markup := _MARKUP.search(html, pos):
        end_slash, tag, attributes = markup.groups("")
        text = html[pos : markup.start()]
        tag = tag.lower()
        pos = markup.end()
        if tag in _CLOSING_TAG_PATTERNS:
            if not end_slash and not attributes.endswith("/"):
                pos = _CLOSING_TAG_PATTERNS[tag].search(html, pos).end()
            tag = ""
        yield text, bool(end_slash), tag, attributes
    yield html[pos:], True, "body", ""


def _decode_entities(text: str) -> str:
    return unescape(_LONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


def _build_block(text_nodes: list[tuple[str, _Element]]) -> Iterator[Block]:
    text = " ".join("".join(part for part, _ in text_nodes).split())
    if text:
        mask, link_chars = -1, 0
        for part, element in text_nodes:
            if part.strip():
                mask &= element.path
                link_chars += len(part) if element.path & PATH_BIT["a"] else 0
        container = text_nodes[0][1]
        yield Block(
            text,
            mask,
            container.block_tag,
            container.block_parent,
            min(link_chars / len(text), 1),
        )


def split_blocks(html: str) -> list[Block]:
    """Return visible blocks in document order, with entities decoded and whitespace collapsed.

    A block ends at a block-level tag, an `<hr>` or two consecutive `<br>` tags. A single `<br>`
    becomes a space.
    """
    stack = [_Element("", 0, "body", 0, 0)]
    open_tags = Counter()
    blocks: list[Block] = []
    text_nodes: list[tuple[str, _Element]] = []
    after_break = False

    def close_element(tag: str) -> None:
        while open_tags[tag]:
            closed_tag = stack.pop().tag
            open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    for token_id, (text, is_end_tag, tag, attributes) in enumerate(
        _tokenize_html(html), 1
    ):
        if text and not stack[-1].path & _HIDDEN_BIT:
            text_nodes.append((_decode_entities(text), stack[-1]))
            after_break = after_break and text.isspace()
        if text_nodes and (
            tag in _BLOCK_TAG_SET or tag == "hr" or tag == "br" and after_break
        ):
            blocks += _build_block(text_nodes)
            text_nodes = []
        if tag == "br":
            text_nodes.append((" ", stack[-1]))
            after_break = True
        elif is_end_tag:
            close_element(tag)
        elif tag and tag not in _VOID_TAGS:
            if tag in _BLOCK_TAG_SET:
                close_element("p")
            while stack[-1].block_tag in _IMPLIED_END_TAGS.get(tag, ()):
                close_element(stack[-1].block_tag)
            parent = stack[-1]
            block_info = (
                (tag, token_id, parent.block) if tag in _BLOCK_TAG_SET else parent[2:]
            )
            stack.append(
                _Element(
                    tag,
                    parent.path | _compute_element_mask(tag, attributes),
                    *block_info,
                )
            )
            open_tags[tag] += 1
    return blocks
