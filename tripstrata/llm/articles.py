"""Main content extraction: select the wrapper slots that contain a page's article.

A host's wrapper identifies template text and records the average amount of prose in each slot. The
article is the smallest element containing most of that prose, plus any siblings that continue it.
Boilerplate marked up as navigation, ads or comments is excluded, as are repeated records that start
with a short label, such as comments that start with an author name.
"""

from collections import Counter
from collections.abc import Iterable

from tripstrata.llm import markup, wrappers
from tripstrata.llm.markup import HEADING_TAGS
from tripstrata.llm.wrappers import TEXT_LABEL, Term

# Minimum share of the prose for an article container. The lower one applies if it has a headline.
MIN_ARTICLE_SHARE, MIN_HEADED_SHARE = 0.6, 0.2
MAX_LINK_DENSITY = 0.8
MAX_LABEL_CHARS = 40
# Text at least this long counts as a paragraph even without an enclosing `p` tag.
MIN_PARAGRAPH_CHARS = 80

ARTICLE_TAGS = frozenset({"article", "main"})
PROSE_TAGS = frozenset({"p", "pre", "blockquote", *HEADING_TAGS})
SECTION_HEADINGS = frozenset({"h1", "h2", "h3"})
TITLE_TAGS = frozenset({"th", *HEADING_TAGS})
RECORD_TAGS = frozenset({"div", "li", "article"})
LIST_TAGS = frozenset({"ul", "ol", "dl", "figure"})
# Class or id tokens that indicate an article and its body text, respectively.
ARTICLE_WORDS = frozenset({"article", "entry", "post", "story"})
BODY_WORDS = frozenset({"body", "content", "text"})


class WrappedPage:
    """A parsed page whose terms are aligned with the slots of its host's wrapper."""

    def __init__(self, html: str, wrapper: Term):
        self.root, self.texts = wrappers.parse_page(html)
        self.n_pages = wrapper.n_pages
        self.size = _count_unlinked_chars(self.root)
        self.slots = {term: slot for slot, term in wrappers.match(wrapper, self.root)}
        self.weights: dict[Term, float] = {}

    def main_text(self) -> str:
        """Return the article text in document order, including a headline outside the article."""
        self._drop_furniture(self.root)
        self._weigh(self.root)
        if self._has_paragraph(self.root):
            self._drop_records(self.root)
            self._weigh(self.root)
        block_ids = self._blocks(self._article(self.root))
        return " ".join(
            self.texts[i] for i in sorted(block_ids | self._outer_headline(block_ids))
        )

    def _drop_furniture(self, element: Term, in_article: bool = False) -> None:
        """Remove boilerplate elements, keeping main content containers and article titles."""
        children = []
        for child in element.children:
            tokens = child.label.split(".")
            child_in_article = (
                in_article
                or tokens[0] == "main"
                or not ARTICLE_WORDS.isdisjoint(tokens)
            )
            if not markup.is_boilerplate(child.label) or self._wraps_article(child):
                self._drop_furniture(child, child_in_article)
                children.append(child)
            elif child_in_article and "header" in tokens:
                children += [term for term in child.walk() if term.tag in TITLE_TAGS]
        element.children = children

    def _wraps_article(self, element: Term) -> bool:
        tags = {term.tag for term in element.walk()}
        marker_tags = {"article", "h1", "h2"} if element.tag == "form" else {"h1"}
        has_article = "p" in tags and not marker_tags.isdisjoint(tags)
        return (
            "main" in tags
            or has_article
            and 2 * _count_unlinked_chars(element) > self.size
        )

    def _weigh(self, term: Term, ancestor_tags: frozenset[str] = frozenset()) -> float:
        """Compute and store each term's weight: its average prose length across the host's pages."""
        if term.label == TEXT_LABEL:
            self.weights[term] = self._text_weight(term, ancestor_tags)
        else:
            path_tags = ancestor_tags | {term.tag}
            self.weights[term] = sum(
                self._weigh(child, path_tags) for child in term.children
            )
        return self.weights[term]

    def _text_weight(self, text: Term, ancestor_tags: frozenset[str]) -> float:
        """Return a text term's weight, or 0 for link lists and template text.

        Prose inside an `article` is never treated as template text, however often it recurs.
        """
        slot = self._usual(text)
        is_prose = not PROSE_TAGS.isdisjoint(ancestor_tags)
        is_template = (
            len(slot.witnesses) >= wrappers.MIN_SUPPORT
            and slot.constant == text.constant
            and 2 * slot.n_pages >= self.n_pages
            and not (is_prose and "article" in ancestor_tags)
        )
        is_link_list = not is_prose and slot.n_linked > MAX_LINK_DENSITY * slot.n_chars
        return (
            0
            if is_template or is_link_list
            else (slot.n_chars - slot.n_linked + 1) / slot.n_pages
        )

    def _records(self, element: Term, in_article: bool = False) -> set[Term]:
        """Return the children that start with a short label and repeat in the page or wrapper.

        Inside an `article`, list items and children that start with a heading count as content,
        while a nested `article` counts as a record even if it does not repeat.
        """
        candidates = [child for child in element.children if _starts_with_label(child)]
        if in_article:
            candidates = [
                t
                for t in candidates
                if t.tag != "li" and t.children[0].tag not in HEADING_TAGS
            ]
        if not candidates:
            return set()
        label_counts = Counter(term.label for term in candidates)
        nested_articles = {
            term for term in candidates if in_article and term.tag == "article"
        }
        return nested_articles | {
            term
            for term in candidates
            if label_counts[term.label] > 1 or self._repeats(term)
        }

    def _has_paragraph(self, term: Term, in_article: bool = False) -> bool:
        """Check for a paragraph outside all records. Without one, the records are the content."""
        if not self.weights[term] or term.tag in HEADING_TAGS:
            return False
        if term.tag == "p" or term.n_chars - term.n_linked >= MIN_PARAGRAPH_CHARS:
            return True
        records = self._records(term, in_article)
        return any(
            self._has_paragraph(c, in_article)
            for c in term.children
            if c not in records
        )

    def _drop_records(self, element: Term, in_article: bool = False) -> None:
        """Remove repeated records, along with their subheadings if nothing else remains."""
        if element.tag == "article":
            self._drop_closing_thread(element)
            return
        records = self._records(element, in_article)
        is_record_list = bool(records) or any(
            slot.tag in RECORD_TAGS and _is_group(slot)
            for slot in self._usual(element).children
        )
        remaining = [child for child in element.children if child not in records]
        only_subheadings = all(
            child.tag in HEADING_TAGS and child.tag != "h1" for child in remaining
        )
        element.children = [] if is_record_list and only_subheadings else remaining
        for child in element.children:
            self._drop_records(child, in_article)

    def _drop_closing_thread(self, article: Term) -> None:
        """Remove records from an `article`, but only in containers after its last paragraph."""
        trailing_children = []
        for child in reversed(article.children):
            if self._has_paragraph(child, in_article=True):
                for container in trailing_children:
                    self._drop_records(container, in_article=True)
                return
            trailing_children.append(child)

    def _article(self, element: Term) -> list[Term]:
        """Find the article by descending while one child has most prose and no sibling paragraph."""
        get_weight = self.weights.get
        children = [child for child in element.children if get_weight(child)]
        if element.tag == "article" or not children:
            return [element]
        candidates = self._likeliest(children, MIN_HEADED_SHARE * get_weight(element))
        top_candidate = max(candidates, key=get_weight)
        is_dominant = get_weight(top_candidate) >= MIN_ARTICLE_SHARE * sum(
            map(get_weight, candidates)
        )
        is_block = top_candidate.label == TEXT_LABEL or top_candidate.tag in LIST_TAGS
        if (
            not is_dominant
            or is_block
            or any(child.tag in PROSE_TAGS for child in candidates)
        ):
            return [element]
        return self._article(top_candidate) + self._other_parts(top_candidate, children)

    def _likeliest(self, siblings: list[Term], min_weight: float) -> list[Term]:
        """Return the siblings most likely to contain the article.

        Prefer those with an `article` or `main` tag, then those with a headline and paragraphs, and
        fall back to all siblings. A headline also outranks `article` elements that repeat or have
        no heading, since those are typically teasers.
        """
        tags_by_term = {term: self._tags_inside(term) for term in siblings}
        with_h1 = [term for term in siblings if "h1" in tags_by_term[term]]
        headline_matches = [
            t
            for t in with_h1
            if self.weights[t] >= min_weight and self._has_paragraph(t)
        ]
        tag_matches = [term for term in siblings if tags_by_term[term] & ARTICLE_TAGS]
        strong_matches = [
            term for term in tag_matches if tags_by_term[term] & {"h1", "main"}
        ]
        if headline_matches and not strong_matches:
            tag_matches = [
                t
                for t in tag_matches
                if tags_by_term[t] & HEADING_TAGS and self._count("article", t) == 1
            ]
        return strong_matches or tag_matches or headline_matches or siblings

    def _other_parts(self, part: Term, siblings: list[Term]) -> list[Term]:
        """Return the siblings in the same article as `part`: its continuations, lead or body."""
        continuations = [
            term
            for term in siblings
            if term is not part and _is_continuation(term, part)
        ]
        tags = self._tags_inside(part)
        index = siblings.index(part)
        if tags & ARTICLE_TAGS:
            return continuations if part.tag == "article" else []
        if self._is_lead(part):
            next_siblings = siblings[index + 1 :]
            return continuations + (
                next_siblings
                if self._runs_on(next_siblings)
                else list(filter(self._is_body, next_siblings))
            )
        if "h1" in tags or part.children[0].tag in HEADING_TAGS:
            return continuations
        return continuations + list(filter(self._is_lead, siblings[:index][-1:]))

    def _is_lead(self, term: Term) -> bool:
        return "h1" in self._tags_inside(term) and self._count("p", term) == 1

    def _is_body(self, term: Term) -> bool:
        has_body_token = not BODY_WORDS.isdisjoint(term.label.split("."))
        return (
            self._runs_on(term.children) or has_body_token and self._has_paragraph(term)
        )

    def _outer_headline(self, block_ids: set[int]) -> set[int]:
        """Return the block IDs of the headline for an article that has no `h1` of its own.

        Use the page's `h1`, falling back to a heading immediately before the article. If the
        article starts with a heading, use an `h1` only if it is known to vary between pages, since
        it could otherwise be the site name.
        """
        headings = [term for term in self.root.walk() if term.tag in HEADING_TAGS]
        titles = [
            text for term in headings if term.tag == "h1" for text in term.children
        ]
        if not block_ids or self._blocks(titles) & block_ids:
            return set()
        first_id = min(block_ids)
        if first_id in self._blocks(headings):
            return self._blocks(
                text for text in titles if self._usual(text).constant is None
            )
        previous_id = max(
            (i for i in self._blocks([self.root]) if i < first_id), default=first_id
        )
        return self._blocks(titles) or self._blocks(headings) & {previous_id}

    def _usual(self, term: Term) -> Term:
        """Return the wrapper slot matched to a term, or the term itself if it is unmatched."""
        return self.slots.get(term, term)

    def _repeats(self, term: Term) -> bool:
        return _is_group(term) or _is_group(self._usual(term))

    def _count(self, tag: str, element: Term) -> int:
        """Count occurrences of a tag in an element's subtree, counting repeated terms twice."""
        return sum(
            1 + self._repeats(term) for term in element.walk() if term.tag == tag
        )

    def _runs_on(self, terms: list[Term]) -> bool:
        """Check whether the terms include multiple paragraphs, in the page or its wrapper."""
        return sum(1 + self._repeats(term) for term in terms if term.tag == "p") > 1

    def _tags_inside(self, element: Term) -> set[str]:
        return {term.tag for term in element.walk() if self.weights[term]}

    def _blocks(self, parts: Iterable[Term]) -> set[int]:
        terms = (term for part in parts for term in part.walk() if self.weights[term])
        return {block_id for term in terms for block_id in term.blocks}


def _starts_with_label(term: Term) -> bool:
    """Check whether an element has a short label followed by more blocks, and no title."""
    if (
        len(term.children) < 2
        or term.tag not in RECORD_TAGS
        or term.children[1].tag in LIST_TAGS
    ):
        return False
    label_terms = list(term.children[0].walk())
    n_chars = sum(t.n_chars for t in label_terms)
    n_blocks = sum(len(t.blocks) for t in label_terms)
    is_short = 0 < n_chars <= MAX_LABEL_CHARS * n_blocks
    if not is_short or any(t.tag in SECTION_HEADINGS for t in label_terms):
        return False
    return all(t.tag != "h1" for t in term.walk())


def _is_continuation(term: Term, part: Term) -> bool:
    """Check whether `term` continues `part`: same label, and a section or starting with `h1` or `p`."""
    if term.label != part.label or not any(child.tag == "p" for child in term.children):
        return False
    has_specific_label = term.label != term.tag or term.tag == "article"
    return (
        term.tag == "section"
        or has_specific_label
        and term.children[0].tag in ("h1", "p")
    )


def _is_group(term: Term) -> bool:
    return term.opens_group and term.closes_group


def _count_unlinked_chars(element: Term) -> int:
    return sum(term.n_chars - term.n_linked for term in element.walk())
