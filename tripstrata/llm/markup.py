"""A lenient HTML tokeniser that yields a balanced stream of block tags and the text between them."""

import re
from collections.abc import Iterator
from html import unescape

OPEN, CLOSE, TEXT = range(3)
MAX_DEPTH = 60

# Standard HTML element names, grouped by how they affect text extraction.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q "
    "ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr input link meta param source track".split()
)
DOCUMENT_TAGS = frozenset("html head body".split())
UNRENDERED_TAGS = "script style title textarea noscript template iframe svg".split()
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Maps a start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}

# Element names, and words in a class, id or role, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select video".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts alert alertdialog banner breadcrumb "
    "breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookiebar "
    "cookies dialog disqus footer gdpr header hidden mainmenu masthead menu menubar modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies share sidebar "
    "sidenav signup social sponsor sponsored submenu subscribe toolbar topbar topnav widget".split()
)

_TOKEN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"|!--.*?(?:-->|\Z)|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL,
)
_UNRENDERED_END = {
    name: re.compile(rf"</{name}\b[^>]*>?", re.IGNORECASE) for name in UNRENDERED_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_NAME_PART = re.compile(r"col-[\w-]+|[^\W_]+")
_GENERATED_NAME = re.compile(r"\d[A-Za-z]")
_STATE_CLASS = re.compile(
    r"\b(?:has|no|with|tag|category)[-_][\w-]*|\b[a-z]++[-_](?:open|closed|enabled|disabled)\b"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none", re.IGNORECASE)


def tokens(html: str) -> Iterator[tuple]:
    """Yield (`OPEN`, label), (`CLOSE`,) and (`TEXT`, text, link character count) tokens.

    A label is the element's name and the words of its class, id and role, joined by dots. Inline
    markup, comments and unrendered elements are stripped. Character references are decoded and
    whitespace is collapsed. Missing end tags are inserted. Unmatched end tags and elements nested
    deeper than `MAX_DEPTH` only act as text separators.
    """
    open_tags: list[str] = []
    text_buffer: list[str] = []
    in_link, link_chars, position = False, 0, 0

    def flush() -> Iterator[tuple]:
        nonlocal link_chars
        if text := " ".join("".join(text_buffer).split()):
            yield TEXT, text, min(link_chars, len(text))
        text_buffer.clear()
        link_chars = 0

    while tag := _TOKEN.search(html, position):
        if tag.start() > position:
            text_buffer.append(unescape(html[position : tag.start()]))
            link_chars += in_link * len(text_buffer[-1])
        position = tag.end()
        if not tag[2]:
            continue
        is_end_tag, name, attributes = bool(tag[1]), tag[2].lower(), tag[3]
        if name in _UNRENDERED_END:
            if not is_end_tag and not attributes.endswith("/"):
                end_tag = _UNRENDERED_END[name].search(html, position)
                position = end_tag.end() if end_tag else len(html)
            continue
        label = (
            _build_label(name, attributes) if attributes and not is_end_tag else name
        )
        if name == "a":
            in_link = not is_end_tag and "href" in attributes.lower()
        # Treat an inline element as a block only if it marks boilerplate, and never inside <pre>.
        treat_as_block = (
            name in open_tags
            or is_boilerplate(label)
            and name != "img"
            and "pre" not in open_tags
        )
        if name in INLINE_TAGS and not treat_as_block:
            continue
        if name in VOID_TAGS or name in DOCUMENT_TAGS:
            text_buffer.append(" ")
            continue

        yield from flush()
        if is_end_tag:
            n_to_close = open_tags[::-1].index(name) + 1 if name in open_tags else 0
            in_link = False
        else:
            auto_closed = (
                set()
                if name in INLINE_TAGS
                else {"p", *HEADING_TAGS, *IMPLIED_END_TAGS.get(name, ())}
            )
            n_to_close = next(
                (n for n, t in enumerate(open_tags[::-1]) if t not in auto_closed),
                len(open_tags),
            )
        for _ in range(n_to_close):
            open_tags.pop()
            yield (CLOSE,)
        if not is_end_tag and len(open_tags) < MAX_DEPTH:
            open_tags.append(name)
            yield OPEN, label
    text_buffer.append(unescape(html[position:]))
    yield from flush()
    yield from [(CLOSE,)] * len(open_tags)


def is_boilerplate(label: str) -> bool:
    """Return whether an element's label indicates boilerplate, such as a menu, advert or comment."""
    name, *words = label.split(".")
    return name in BOILERPLATE_TAGS or not BOILERPLATE_WORDS.isdisjoint(words)


def _build_label(name: str, attributes: str) -> str:
    words = set()
    for attribute, value in _ATTRIBUTE.findall(attributes):
        attribute = attribute.lower()
        if (
            attribute in ("class", "role")
            or attribute == "id"
            and name not in HEADING_TAGS
        ):
            words.update(
                map(
                    str.lower, _tokenize_attribute(value, is_class=attribute == "class")
                )
            )
        elif (
            attribute == "hidden"
            or attribute == "style"
            and _HIDDEN_STYLE.search(value)
        ):
            words.add("hidden")
    return ".".join([name, *sorted(words)])


def _tokenize_attribute(value: str, is_class: bool) -> Iterator[str]:
    """Yield the words of an attribute value. Generated names like `x3ad9` are not split into words.

    Digits are kept in classes, where they distinguish `c1` from `c2`, but dropped from ids, where
    they only number instances.
    """
    for part in _NAME_PART.findall(_STATE_CLASS.sub("", value)):
        if not _GENERATED_NAME.search(part):
            yield from _NAME_WORD.findall(part)
        if is_class and not (part.isalpha() or part.isdigit()):
            yield part
