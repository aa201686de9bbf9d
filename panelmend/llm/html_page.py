"""Per-page main content extraction: remove boilerplate and score the containers of the remaining text."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import lru_cache
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

from panelmend.llm.html_tree import Tag, parse_html

# Tags, roles and class name keywords that identify the boilerplate around an article.
BOILERPLATE_TAGS = frozenset(
    "aside dialog fieldset footer form header menu nav search".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner comment complementary contentinfo dialog form menu menubar navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment commentlist comments
    consent cookie cookies copyright disclaimer discussion footer gdpr header login masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo recommended related replies reply respond responses share
    sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
ARTICLE_WORDS = frozenset(
    "article articlebody body content entry main post story text".split()
)
SECTION_WORDS = ARTICLE_WORDS | frozenset(
    "chapter chunk para paragraph part section".split()
)
CONTAINER_TAGS = frozenset("article body center div form main section td".split())

# Text has full weight in its nearest container; the weight decays by this factor for each ancestor container.
ANCESTOR_SCORE_DECAY = 0.5
ARTICLE_TAG_BONUS = 4.0
ARTICLE_WORD_BONUS = 1.5
TITLE_BONUS = 2.0
WHOLE_PAGE_PENALTY = 0.75

# Minimum link count and link density for an element to be classified as a menu.
MENU_MIN_LINKS = 3
MENU_MIN_LINK_DENSITY = 0.7

# Classes that describe a page's topic or state rather than its layout.
_IGNORED_LABEL_PATTERN = re.compile(
    r".(?:(?:author|category|format|has|is|no|status|tag|with)[-_].*|active|even|odd)$"
)
_LABEL_WORD_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())


class _TagFeatures(NamedTuple):
    step: str
    """One segment of a normalised DOM path: the tag name and its stable labels, sorted and with numbers masked."""

    exact_step: str
    may_be_part: bool
    """Whether siblings with the same path segment are likely to be sections of the same text."""

    is_furniture: bool
    is_header: bool
    is_article: bool
    bonus: float


class Page:
    """A page's containers of non-boilerplate text, each with a score and a normalised DOM path."""

    def __init__(self, html: str) -> None:
        self._elements, self._blocks = parse_html(html)
        self._traits = [
            _extract_tag_features(element.tag) for element in self._elements
        ]
        is_excluded = self._find_furniture()
        self._blocks = [
            block for block in self._blocks if not is_excluded[block.element]
        ]
        self._title = next(
            (
                block
                for block in self._blocks
                if self._elements[block.element].tag.name == "h1"
            ),
            None,
        )
        self._scores = self._score_containers()
        self._steps = self._tell_siblings_apart()
        self._by_path: dict[int, list[int]] = {}
        path_ids = self._path_ids()
        for index in sorted(
            self._scores, key=lambda index: (-self._scores[index], index)
        ):
            self._by_path.setdefault(path_ids[index], []).append(index)

    @property
    def paths(self) -> list[int]:
        """Container path hashes by descending score, with ties broken by document order."""
        return list(self._by_path)

    def choose(self, host_paths: Sequence[int]) -> int | None:
        """Return the first of the host's top-ranked paths that occurs on this page, or None.

        Paths containing the title take priority. If the top-scoring container has the title, only those are eligible.
        """
        present = [path for path in host_paths if path in self._by_path]
        title_ancestors = (
            set(self._lineage(self._title.element)[:-1]) if self._title else set()
        )
        titled = [
            path
            for path in [*present, *self.paths[:1]]
            if not title_ancestors.isdisjoint(self._by_path[path])
        ]
        return next((path for path in titled or present if path in present), None)

    def text_at(self, path: int) -> str:
        """Return the text in a path's containers, prepending the title if it precedes them and they have no `h1`."""
        containers = self._by_path[path]
        included = set(containers)
        for element in self._elements[min(containers) :]:
            if element.parent in included:
                included.add(element.number)
        has_own_title = any(
            self._elements[index].tag.name == "h1" for index in included
        )
        if self._title and self._title.element < min(containers) and not has_own_title:
            included.add(self._title.element)
        return "\n\n".join(
            block.text for block in self._blocks if block.element in included
        )

    def spell(self, path: int) -> str:
        """Format a path as a string, such as `body>div.post-#>section`."""
        return ">".join(
            self._steps[index]
            for index in reversed(self._lineage(self._by_path[path][0]))
        )

    def _find_furniture(self) -> list[bool]:
        elements = self._elements
        chars = [0] * len(elements)
        link_chars = [0] * len(elements)
        for index, text, block_link_chars in self._blocks:
            chars[index] += len(text)
            link_chars[index] += block_link_chars
        link_counts = [element.n_links for element in elements]
        has_main_content = [element.tag.name in ("h1", "main") for element in elements]
        for element in reversed(elements[1:]):
            index, parent = element.number, element.parent
            chars[parent] += chars[index]
            link_chars[parent] += link_chars[index]
            has_main_content[parent] |= has_main_content[index]
            if not _is_menu(link_counts[index], link_chars[index], chars[index]):
                link_counts[parent] += link_counts[index]

        is_excluded, in_article, in_header = ([False] * len(elements) for _ in range(3))
        for element, features in zip(elements[1:], self._traits[1:]):
            index, parent = element.number, element.parent
            in_article[index] = in_article[parent] or features.may_be_part
            is_menu = element.tag.name != "p" and _is_menu(
                link_counts[index], link_chars[index], chars[index]
            )
            # Some sites wrap the whole page in a form, or in a class such as `sidebar-layout`.
            is_wrapper = (
                has_main_content[index]
                and not features.is_header
                and 2 * chars[index] > chars[0]
            )
            is_article_header = features.is_header and in_article[index]
            in_header[index] = in_header[parent] or is_article_header
            is_boilerplate = is_menu or (
                features.is_furniture and not is_wrapper and not is_article_header
            )
            is_excluded[index] = is_excluded[parent] or is_boilerplate
        # Keep only the headings from an article's own header.
        return [
            excluded or (header and element.tag.name not in _HEADINGS)
            for element, excluded, header in zip(elements, is_excluded, in_header)
        ]

    def _score_containers(self) -> dict[int, float]:
        """Score containers. Articles are never split, and a `div` without labels or children counts as a paragraph."""
        parents = {element.parent for element in self._elements}
        container_of = [0]
        for element, features in zip(self._elements[1:], self._traits[1:]):
            outer = container_of[element.parent]
            is_container = element.tag.name in CONTAINER_TAGS and (
                features.step != "div" or element.number in parents
            )
            container_of.append(
                element.number
                if is_container and not self._traits[outer].is_article
                else outer
            )

        weights: dict[int, float] = {}
        for index, text, link_chars in self._blocks:
            weights[container_of[index]] = (
                weights.get(container_of[index], 0) + len(text) - link_chars
            )
        for element in reversed(self._elements[1:]):
            if element.number in weights:
                outer = container_of[element.parent]
                weights[outer] = (
                    weights.get(outer, 0)
                    + ANCESTOR_SCORE_DECAY * weights[element.number]
                )
        if self._title and container_of[self._title.element]:
            weights[container_of[self._title.element]] *= TITLE_BONUS
        return {
            index: weight * self._traits[index].bonus
            for index, weight in weights.items()
        }

    def _tell_siblings_apart(self) -> list[str]:
        """Return path segments, disambiguating sibling layout columns (`col-8`, `col-4`) by exact label or position."""
        steps = [features.step for features in self._traits]
        sibling_groups = {}
        for index in sorted(self._scores):
            if not self._traits[index].may_be_part:
                sibling_groups.setdefault(
                    (self._elements[index].parent, steps[index]), []
                ).append(index)
        for siblings in sibling_groups.values():
            for position, index in enumerate(
                siblings if len(siblings) > 1 else [], start=1
            ):
                exact_step = self._traits[index].exact_step
                steps[index] = (
                    f"{exact_step}[{position}]"
                    if exact_step in CONTAINER_TAGS
                    else exact_step
                )
        return steps

    def _path_ids(self) -> list[int]:
        """Hash each path incrementally from its parent's hash, so the cost is independent of nesting depth."""
        ids = [0]
        for element, step in zip(
            self._elements[1 : max(self._scores, default=0) + 1], self._steps[1:]
        ):
            ids.append(xxh3_64_intdigest(step.encode(), seed=ids[element.parent]) >> 1)
        return ids

    def _lineage(self, index: int) -> list[int]:
        ancestors = [index]
        while ancestors[-1]:
            ancestors.append(self._elements[ancestors[-1]].parent)
        return ancestors


def _is_menu(n_links: int, link_chars: int, chars: int) -> bool:
    return n_links >= MENU_MIN_LINKS and link_chars >= MENU_MIN_LINK_DENSITY * chars


@lru_cache(maxsize=1024)
def _extract_tag_features(tag: Tag) -> _TagFeatures:
    labels = [label for label in tag.labels if not _IGNORED_LABEL_PATTERN.match(label)]
    if tag.name in _HEADINGS:
        # Ignore heading ids, which just repeat the heading text.
        labels = [label for label in labels if not label.startswith("#")]
    words = {
        word.lower() for label in labels for word in _LABEL_WORD_PATTERN.findall(label)
    }
    markers = (
        (words & BOILERPLATE_WORDS)
        | ({tag.name} & BOILERPLATE_TAGS)
        | ({tag.role} & BOILERPLATE_ROLES)
    )
    is_article = "article" in (tag.name, tag.role)
    bonus = ARTICLE_WORD_BONUS if ARTICLE_WORDS & {*words, tag.name, tag.role} else 1.0
    return _TagFeatures(
        step=tag.name
        + "".join(sorted({re.sub(r"\d+", "#", label.lower()) for label in labels})),
        exact_step=tag.name + "".join(sorted({label.lower() for label in labels})),
        may_be_part=bool(SECTION_WORDS & {*words, tag.name, tag.role}),
        is_furniture=bool(markers),
        is_header=markers == {"header"},
        is_article=is_article,
        bonus=(
            ARTICLE_TAG_BONUS
            if is_article
            else WHOLE_PAGE_PENALTY if tag.name == "body" else bonus
        ),
    )
