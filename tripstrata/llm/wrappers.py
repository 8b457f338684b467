"""Wrapper induction: union-free regular expressions over the token streams of a site's pages.

The algorithm follows Crescenzi, Mecca and Merialdo (VLDB 2001). Each page starts as a wrapper that
matches only itself, and aligning two wrappers produces one that matches the pages of both:

- on a text mismatch, the constant becomes a text slot;
- on a tag mismatch, similar adjacent terms are merged into a repeated group, and any remaining
  unmatched terms become optional.

The same operation adds a page to a wrapper and merges wrappers from different tasks.
"""

import json
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

from tripstrata.llm import markup

TEXT_LABEL = "#text"
MAX_GROUP_TERMS = 4
MAX_SEQUENCE_TERMS = 64
MAX_WRAPPER_TERMS = 2_000
# Text must appear unchanged with this many distinct articles to count as part of the template.
MIN_SUPPORT = 3


@dataclass(slots=True, eq=False)
class Term:
    """A wrapper node: either an element with a sequence of child terms, or a text node.

    Attributes:
        opens_group, closes_group: whether a repeated group starts before or ends after this term.
        constant: the text's checksum if it has never varied; None for a slot.
        witnesses: checksums of up to `MIN_SUPPORT` distinct articles seen with the constant.
        n_pages, n_chars, n_linked: the term's page, character and link character counts.
        blocks: for terms of a parsed page, the indices of the text blocks they represent.
    """

    label: str
    children: list["Term"] = field(default_factory=list)
    optional: bool = False
    opens_group: bool = False
    closes_group: bool = False
    constant: int | None = None
    witnesses: tuple[int, ...] = ()
    n_pages: int = 1
    n_chars: int = 0
    n_linked: int = 0
    blocks: list[int] = field(default_factory=list)

    @property
    def tag(self) -> str:
        """The element's tag name, without the label suffix."""
        return self.label.partition(".")[0]

    def walk(self) -> Iterator["Term"]:
        """Yield this term and all its descendants, in no particular order."""
        stack = [self]
        while stack:
            yield (term := stack.pop())
            stack += term.children

    def expression(self) -> str:
        """Render the child terms as a regular expression."""
        parts, depth = [], 0
        for term in self.children:
            if term.label == TEXT_LABEL:
                body = "#slot" if term.constant is None else "#constant"
            else:
                body = f"<{term.label}>{term.expression()}</>"
            closes_group = term.closes_group and depth + term.opens_group > 0
            depth += term.opens_group - closes_group
            body = f"({body})?" if term.optional else body
            parts += ["(" * term.opens_group, body, ")+" * closes_group]
        return "".join(parts) + ")+" * depth


def parse_page(html: str, numbered: bool = True) -> tuple[Term, list[str]]:
    """Parse a page into a wrapper and its text blocks. Terms store block indices if `numbered`."""
    stack, texts, leaves = [Term("")], [], []
    for kind, *token in markup.tokens(html):
        if kind == markup.OPEN:
            stack.append(Term(token[0]))
        elif kind == markup.CLOSE:
            if (closed_term := stack.pop()).children:
                stack[-1].children.append(closed_term)
        else:
            text, n_linked = token
            leaf = Term(TEXT_LABEL, n_chars=len(text), n_linked=n_linked)
            leaf.constant, leaf.blocks = (
                zlib.crc32(text.encode()),
                [len(texts)] * numbered,
            )
            stack[-1].children.append(leaf)
            leaves.append(leaf)
            texts.append(text)
    longest_leaf = max(
        leaves, key=lambda leaf: leaf.n_chars - leaf.n_linked, default=None
    )
    for leaf in leaves:
        leaf.witnesses = (longest_leaf.constant,)
    return stack[0], texts


def generalise(wrapper: Term, other: Term, same_pages: bool = False) -> Term:
    """Generalise `wrapper` to also match `other`. Both inputs are mutated; use only the result."""
    page_counts = (wrapper.n_pages, other.n_pages)
    wrapper.n_pages = max(page_counts) if same_pages else sum(page_counts)
    wrapper.optional |= other.optional
    wrapper.opens_group |= other.opens_group
    wrapper.closes_group |= other.closes_group
    if wrapper.label == TEXT_LABEL:
        wrapper.n_chars += other.n_chars
        wrapper.n_linked += other.n_linked
        wrapper.blocks += other.blocks
        if wrapper.constant is None or wrapper.constant != other.constant:
            wrapper.constant, wrapper.witnesses = None, ()
        else:
            article_checksums = sorted({*wrapper.witnesses, *other.witnesses})
            wrapper.witnesses = tuple(article_checksums[:MIN_SUPPORT])
        return wrapper

    if _get_labels(wrapper.children) != _get_labels(other.children):
        wrapper.children, other.children = _merge_repeated_terms(
            wrapper.children
        ), _merge_repeated_terms(other.children)
    merged = []
    for left, right in _align(wrapper.children, other.children):
        if left and right:
            merged.append(generalise(left, right, same_pages))
        else:
            merged.append(left or right)
            merged[-1].optional = True
    wrapper.children = merged
    return wrapper


def match(wrapper: Term, page: Term) -> Iterator[tuple[Term, Term]]:
    """Yield aligned (wrapper term, page term) pairs, merging the page's repeated terms in place."""
    yield wrapper, page
    if _get_labels(wrapper.children) != _get_labels(page.children):
        page.children = _merge_repeated_terms(page.children)
    for wrapper_term, page_term in _align(wrapper.children, page.children):
        if wrapper_term and page_term:
            yield from match(wrapper_term, page_term)


def dumps(wrapper: Term) -> bytes:
    """Prune a wrapper and serialise it to compressed JSON."""
    text = json.dumps(
        prune(wrapper), default=lambda term: [getattr(term, name) for name in _FIELDS]
    )
    return zlib.compress(text.encode())


def loads(data: bytes) -> Term:
    """Deserialise a wrapper produced by `dumps`."""

    def build_term(values: list) -> Term:
        label, children, *rest = values
        return Term(label, [build_term(child) for child in children], *rest)

    return build_term(json.loads(zlib.decompress(data)))


def prune(wrapper: Term) -> Term:
    """Drop an oversized wrapper's rarest terms. Their text is then classified without it."""
    terms = list(wrapper.walk())
    if len(terms) > MAX_WRAPPER_TERMS:
        frequent_terms = sorted(terms, key=lambda term: -term.n_pages)[
            :MAX_WRAPPER_TERMS
        ]
        retained_ids = set(map(id, frequent_terms))
        for term in frequent_terms:
            term.children = [
                child for child in term.children if id(child) in retained_ids
            ]
    return wrapper


_FIELDS = Term.__slots__[:-1]


def _get_labels(terms: list[Term]) -> list[str]:
    return [term.label for term in terms]


def _term_similarity(term: Term, other: Term) -> float:
    """Return 0 if the labels differ, else 1 plus the Jaccard similarity of the child labels."""
    if term.label != other.label:
        return 0
    labels = set(_get_labels(term.children))
    other_labels = set(_get_labels(other.children))
    return (
        2
        if labels == other_labels
        else 1 + len(labels & other_labels) / len(labels | other_labels)
    )


def _merge_repeated_terms(terms: list[Term]) -> list[Term]:
    """Merge similar consecutive runs of terms into repeated groups."""
    merged: list[Term] = []
    for term in terms:
        merged.append(term)
        for size in range(1, min(MAX_GROUP_TERMS, len(merged) // 2) + 1):
            pairs = list(zip(merged[-2 * size : -size], merged[-size:]))
            if all(_term_similarity(*pair) >= 1.5 for pair in pairs):
                merged[-2 * size :] = [
                    generalise(*pair, same_pages=True) for pair in pairs
                ]
                merged[-size].opens_group = merged[-1].closes_group = True
                break
    if len(merged) <= MAX_SEQUENCE_TERMS:
        return merged

    # Free-form content has no fixed order, so fall back to the compact pattern (a? b? c?)+.
    by_label: dict[str, Term] = {}
    for term in merged:
        term.optional = True
        if (first := by_label.setdefault(term.label, term)) is not term:
            generalise(first, term, same_pages=True)
    merged = list(by_label.values())
    for term in merged:
        term.opens_group, term.closes_group = term is merged[0], term is merged[-1]
    return merged


def _align(
    left: list[Term], right: list[Term]
) -> list[tuple[Term | None, Term | None]]:
    """Align two term sequences by similarity, pairing unmatched terms with None."""
    if _get_labels(left) == _get_labels(right):
        return list(zip(left, right))
    if max(len(left), len(right)) > MAX_SEQUENCE_TERMS:
        right_by_label = {term.label: term for term in right}
        pairs = [(term, right_by_label.pop(term.label, None)) for term in left]
        matched_ids = {id(right_term) for _, right_term in pairs}
        return pairs + [(None, term) for term in right if id(term) not in matched_ids]

    scores = [[0.0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i in reversed(range(len(left))):
        for j in reversed(range(len(right))):
            similarity = _term_similarity(left[i], right[j])
            scores[i][j] = max(
                scores[i + 1][j], scores[i][j + 1], scores[i + 1][j + 1] + similarity
            )
    pairs, i, j = [], 0, 0
    while i < len(left) and j < len(right):
        similarity = _term_similarity(left[i], right[j])
        if similarity and scores[i][j] == scores[i + 1][j + 1] + similarity:
            pairs.append((left[i], right[j]))
        else:
            pairs.append(
                (left[i], None)
                if scores[i][j] == scores[i + 1][j]
                else (None, right[j])
            )
        i, j = i + bool(pairs[-1][0]), j + bool(pairs[-1][1])
    return (
        pairs
        + [(term, None) for term in left[i:]]
        + [(None, term) for term in right[j:]]
    )
