"""Extract the main text of web pages by composite text density (after Sun, Song and Liao, 2011).

An element's density is its characters per tag, penalized by the fraction of link text. Articles
consist of many dense sibling blocks, so the element with the highest sum of child densities is
selected as the article. The minimum density on the path from the body to that element is the
threshold for including the article's siblings and removing link lists inside it.
"""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.batches import add_columns
from orderlake.llm.page_tree import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    Element,
    PageTree,
)

# Tags, roles, and id or class keywords that mark an element as boilerplate.
BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
BOILERPLATE_WORDS = set("""
    ad ads advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies dialog footer header masthead
    menu modal nav navbar navigation newsletter notice pagination popup promo related replies reply
    share sharing sidebar social sponsor sponsored subscribe toolbar widget
    """.split())
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Stems that indicate boilerplate even in undelimited names such as "commentlist" and "topnav".
BOILERPLATE_STEM = re.compile(
    r"adsby|breadcrumb|comment(?!ar[iy]|ator|ed)|cookie|footer|newsletter|sidebar|menu\b|nav\b"
)
# Classes such as "has-sidebar" and "tag-social" describe the content rather than name the element.
MODIFIER_CLASS = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")

# Headings that start a comments or related-content section after an article.
TRAILING_SECTION_HEADING = re.compile(
    r"(?:\d+ |no |readers?'?s? |user )?(?:comments?|kommentare?|commentaires?|comentarios?)"
    r"(?: \(?\d+\)?)?:?|\d+ (?:replies|reply|responses?|thoughts?)(?: (?:on|to) [“\"].*)?"
    r"|(?:add|leave|post) a (?:comment|reply)|related (?:articles|posts|stories)",
    re.IGNORECASE,
)
# The full text of comment reply links and ad labels.
REPLY_LINKS = {"reply", "antworten", "répondre", "responder"}
ADVERT_LABELS = {
    "advertisement",
    "sponsored",
    "anzeige",
    "werbung",
    "publicité",
    "publicidad",
}
# Prefixes of copyright and cookie notices that may appear next to an article.
LEGAL_NOTICE = re.compile(
    r"(?i)©|\(c\) \d|copyright (?:©|\(c\)|\d)|(?:we use|this (?:web)?site uses) cookies"
)
# Block tags used for body text rather than layout.
PROSE_TAGS = {"blockquote", "p", "pre"}

# The formula compares an element's link ratio with the page's, so the latter needs a lower bound.
MIN_PAGE_LINK_SHARE = 0.1
# Multiplier for the density sum of the headline's parent container.
HEADLINE_BONUS = 2.0
# A container with this many times the text under the headline is too long to be a notice.
NOTICE_RATIO = 4


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add the article ``text`` extracted from ``html`` and its length ``n_chars`` in code points.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a space in
    document order. Null, empty and boilerplate-only pages yield an empty string. Malformed markup
    is repaired, with no limit on length or depth. If density sums tie, the last (innermost) element
    is selected as the article.
    """

    def extract_batch(htmls: pa.StringArray) -> dict[str, list[str]]:
        return {"text": [main_text(html) for html in htmls.to_pylist()]}

    return add_columns(pages, "text string", extract_batch, "html").withColumn(
        "n_chars", F.length("text").cast("long")
    )


def main_text(html: str) -> str:
    """Extract the article text from a single page."""
    page = _Page(PageTree(html))
    is_content = page.content()
    return " ".join(
        "".join(text if is_content[idx] else " " for idx, text in page.texts).split()
    )


def composite_density(
    chars: np.ndarray,
    tags: np.ndarray,
    link_chars: np.ndarray,
    links: np.ndarray,
    link_ratio: float,
) -> np.ndarray:
    """Return link-adjusted characters per tag. ``link_ratio`` is the page's link text fraction."""
    tags = np.maximum(tags, 1)
    inv_link_ratio = np.maximum(
        chars / np.maximum(link_chars, 1) * tags / np.maximum(links, 1), 1
    )
    base = np.log(
        chars / np.maximum(chars - link_chars, 1) * link_chars
        + link_ratio * chars
        + np.e
    )
    return chars / tags * np.log(inv_link_ratio) / np.maximum(np.log(base), 1e-9)


class _Page:
    """Text density statistics for a page, stored as arrays with one value per element."""

    def __init__(self, tree: PageTree) -> None:
        self.elements = tree.elements
        self.texts = tree.texts
        self.ends = np.array([element.end for element in self.elements])
        self.parents = np.array([element.parent for element in self.elements])
        self.tags: dict[str, int] = {}
        self.tag_of = np.array(
            [self.tags.setdefault(e.tag, len(self.tags)) for e in self.elements]
        )
        n = len(self.elements)
        own_chars = np.zeros(n)
        self.openings: dict[int, str] = {}
        for idx, text in self.texts:
            if text := text.strip():
                own_chars[idx] += len(text)
                # The body is its own parent, so this loop always terminates.
                while idx not in self.openings:
                    self.openings[idx] = text
                    idx = self.elements[idx].parent

        is_link = self._tagged({"a"})
        in_link = self._within(is_link)
        self.furniture = self._furniture(self._totals(own_chars * ~in_link))
        own_chars[self.furniture] = 0
        self.chars, self.link_chars = self._totals(own_chars), self._totals(
            own_chars * in_link
        )
        self.headlines = self._tagged({"h1"}) & (self.chars > self.link_chars)
        self.headed = self._totals(self._tagged(HEADING_TAGS)) > 0
        link_ratio = max(
            self.link_chars[0] / max(self.chars[0], 1), MIN_PAGE_LINK_SHARE
        )
        n_tags = self.ends - np.arange(n) - 1
        self.density = composite_density(
            self.chars, n_tags, self.link_chars, self._totals(is_link), link_ratio
        )
        # Treat an element's direct text as an additional child.
        own_density = composite_density(
            own_chars, np.ones(n), own_chars * in_link, in_link, link_ratio
        )
        self.sums = own_density + np.bincount(self.parents[1:], self.density[1:], n)

    def content(self) -> np.ndarray:
        """Return a mask of the elements whose direct text belongs to the article."""
        path = [self._densest()]
        while path[-1]:
            path.append(self.parents[path[-1]])
        threshold = self.density[path].min()
        article_indices = [idx for idx in path if self.elements[idx].tag == "article"]
        article = self.elements[(article_indices or path)[0]]

        roots = np.zeros(len(self.elements), bool)
        for idx in self.elements[article.parent].children:
            roots[idx] = self._continues(article, self.elements[idx], threshold)
        if not article_indices:
            roots[self._under_same_headline(article, threshold)] = True
        roots[article.number] = True
        in_article = self._within(roots)
        link_lists = (
            self._tagged(CONTAINER_TAGS | LIST_TAGS)
            & (self.density < threshold)
            & (2 * self.link_chars > self.chars)
        )
        return (
            in_article
            & ~self._within(link_lists & in_article & ~roots)
            & ~self.furniture
        )

    def _densest(self) -> int:
        """Find the container with the highest density sum, within <article> or <main> if any."""
        candidates = self._tagged(CONTAINER_TAGS | {"body"})
        in_content = self._within(
            self._tagged({"article", "main"}) & (self.chars > self.link_chars)
        )
        if in_content.any():
            candidates &= in_content
        scores = np.where(candidates, self.sums, -1.0)
        scores[self.parents[self.headlines & (self.parents > 0)]] *= HEADLINE_BONUS
        return len(scores) - 1 - int(np.argmax(scores[::-1]))

    def _continues(self, article: Element, sibling: Element, threshold: float) -> bool:
        """Return whether ``sibling`` is the article's headline or another part of its body."""
        idx = sibling.number
        if sibling.tag == "h1":
            return idx < article.number and self.headlines[idx]
        css_class = article.attributes.get("class")
        same_markup = (
            sibling.tag == article.tag and sibling.attributes.get("class") == css_class
        )
        eligible = bool(css_class) or article.tag == "section"
        eligible |= 2 * self.sums[idx] >= self.sums[article.number]
        # An article with no heading starts earlier in its wrapper, so allow even short siblings.
        eligible |= (
            0 < article.parent < idx < article.number
            and not self.headed[article.number]
        )
        return same_markup and eligible and self.density[idx] >= threshold

    def _under_same_headline(self, article: Element, threshold: float) -> list[int]:
        """For an article with no headline, find the one preceding it and the adjacent prose."""
        if article.parent == 0 or self.headlines[article.number : article.end].any():
            return []
        siblings = [i for i in self.elements[article.parent].children if self.chars[i]]
        is_prose = self._tagged(PROSE_TAGS)
        preceding = [i for i in siblings if i < article.number and not is_prose[i]]
        title_chars = self._totals(self.headlines * self.chars)
        if not preceding or title_chars[preceding[-1]] < self.chars[preceding[-1]]:
            return []
        following = (i for i in siblings if i > preceding[-1] and i != article.number)
        prose_indices = takewhile(lambda idx: is_prose[idx], following)
        return [
            preceding[-1],
            *(i for i in prose_indices if self.density[i] >= threshold),
        ]

    def _lesser_articles(
        self, nonlink_chars: np.ndarray, has_title: np.ndarray
    ) -> np.ndarray:
        """Flag comments and teasers: untitled articles in or after one with a headline and text."""
        is_article = self._tagged({"article"})
        has_text = nonlink_chars > self._totals(self._tagged({"h1"}) * nonlink_chars)
        return (
            is_article & ~has_title & (np.cumsum(is_article & has_title & has_text) > 0)
        )

    def _notices(self, nonlink_chars: np.ndarray, is_block: np.ndarray) -> np.ndarray:
        """Flag short blocks before the headline's container and legal notices outside it."""
        mask = np.zeros(len(self.elements), bool)
        for h1 in np.flatnonzero(self._tagged({"h1"}) & (nonlink_chars > 0))[:1]:
            parent = self.parents[h1]
            mask[:parent] = nonlink_chars[:parent] < NOTICE_RATIO * (
                nonlink_chars[parent] - nonlink_chars[h1]
            )
            mask &= ~self._within(is_block & ~mask)
            for idx, first_text in self.openings.items():
                if not parent <= idx < self.ends[parent] and LEGAL_NOTICE.match(
                    first_text
                ):
                    mask[idx] = len(first_text) * 2 > nonlink_chars[idx]
        return mask & is_block & ~self._within(self._tagged({"article", "main"}))

    def _labelled_boxes(
        self, nonlink_chars: np.ndarray, is_block: np.ndarray
    ) -> np.ndarray:
        """Flag blocks that start with an ad label, and groups of siblings with reply links."""
        mask = np.zeros(len(self.elements), bool)
        comment_groups, visited = defaultdict(set), {0}
        for idx, first_text in self.openings.items():
            label = first_text.lower().rstrip(":")
            if label in ADVERT_LABELS and is_block[idx]:
                mask[idx] = 2 * nonlink_chars[idx] < nonlink_chars[self.parents[idx]]
            elif label in REPLY_LINKS and self.elements[idx].tag == "a":
                while idx not in visited and not (is_block[idx] and nonlink_chars[idx]):
                    visited.add(idx)
                    idx = self.parents[idx]
                if is_block[idx] and nonlink_chars[idx]:
                    comment_groups[self.parents[idx]].add(idx)
        mask[
            [
                idx
                for group in comment_groups.values()
                if len(group) > 1
                for idx in group
            ]
        ] = True
        return mask

    def _afterwords(self) -> np.ndarray:
        """Flag trailing comments and related-content sections, identified by their headings.

        Such a heading is kept if an ordinary sibling heading of equal or higher rank follows it.
        """
        mask = np.zeros(len(self.elements), bool)
        is_heading = self._tagged(HEADING_TAGS)
        last_heading = np.maximum.accumulate(np.arange(len(is_heading)) * is_heading)
        in_heading = self._within(is_heading)
        heading_texts = defaultdict(list)
        for element_idx, text in self.texts:
            if in_heading[element_idx]:
                heading_texts[last_heading[element_idx]].append(text)
        cutoffs: dict[int, Element] = {}
        for heading_idx, texts in heading_texts.items():
            heading = self.elements[heading_idx]
            if heading.tag != "h1" and TRAILING_SECTION_HEADING.fullmatch(
                " ".join("".join(texts).split())
            ):
                cutoffs.setdefault(heading.parent, heading)
            elif (
                heading.parent in cutoffs and heading.tag <= cutoffs[heading.parent].tag
            ):
                del cutoffs[heading.parent]
        for parent, heading in cutoffs.items():
            mask[heading.number : self.ends[parent]] = True
        return mask

    def _furniture(self, nonlink_chars: np.ndarray) -> np.ndarray:
        """Return a boilerplate mask, given each element's count of non-link characters."""
        markers = [_boilerplate_names(element) for element in self.elements]
        mask = np.array([bool(names) for names in markers]) | self._afterwords()
        has_title = self._totals(self._tagged({"h1"})) > 0
        is_block = self._tagged(CONTAINER_TAGS | {"li"}) & ~has_title
        mask |= self._lesser_articles(nonlink_chars, has_title)
        mask |= self._notices(nonlink_chars, is_block) | self._labelled_boxes(
            nonlink_chars, is_block
        )
        # Some sites wrap the whole page in a form, or name the wrapper after its sidebar.
        is_wrapper = (self._totals(self._tagged({"h1", "main"})) > 0) & (
            2 * nonlink_chars > nonlink_chars[0]
        )
        # An article's header mixes its headline with bylines and buttons, so keep only headings.
        in_content = self._within(self._tagged({"article", "main"}))
        is_article_header = (
            np.array([names == {"header"} for names in markers]) & in_content
        )
        return self._within(mask & ~is_wrapper & ~is_article_header) | (
            self._within(is_article_header) & ~self._within(self._tagged(HEADING_TAGS))
        )

    def _tagged(self, tags: set[str] | frozenset[str]) -> np.ndarray:
        return np.array([tag in tags for tag in self.tags])[self.tag_of]

    def _totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each element and its descendants."""
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def _within(self, mask: np.ndarray) -> np.ndarray:
        """Extend ``mask`` to include all descendants of the flagged elements."""
        end_counts = np.bincount(self.ends[mask], minlength=len(mask) + 1)[:-1]
        return np.cumsum(mask - end_counts) > 0


def _boilerplate_names(element: Element) -> set[str]:
    markers = BOILERPLATE_TAGS & {element.tag}
    # Skip headings because their ids are slugs of their text, such as "related-work".
    if element.attributes and element.tag not in HEADING_TAGS:
        names = " ".join(
            element.attributes.get(key, "") for key in ("class", "id", "role")
        )
        words = " ".join(NAME_WORD.findall(MODIFIER_CLASS.sub("", names))).lower()
        markers |= BOILERPLATE_WORDS.intersection(words.split()) | {
            *BOILERPLATE_STEM.findall(words)
        }
    return markers
