"""Main text of web pages, chosen by boosted trees over the page's element tree.

A page is read into a tree of its block elements.  Each element is described by
its tag, the words of its class, id and role, its text and link density, its
depth and its siblings.  The trees give the log-odds that an element's subtree
holds article text.  Decoding then picks the set of elements with the highest
total in which every chosen element's parent is chosen too, so an element is
never kept inside a dropped one, and a menu inside an article can still go.

The trees learn from made-up pages assembled here from the usual building
blocks of web pages, in many layouts, each element labelled as it is made.

Defined results: a NULL or empty page gives an empty text.  Unclosed, stray and
wrongly nested tags are read as browsers do in the common cases.  Scripts,
styles, controls and other elements without prose never count as text.
"""

from __future__ import annotations

import html
import random
import re
from collections import Counter
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from areastats.llm.boosting import Trees, fit_trees

MARKUP = re.compile(r"<!--|<[!?]|<(/?)([a-zA-Z][^\s/>]*)")
#: The rest of a tag; a quoted value may hold its closing bracket.
TAG_REST = re.compile(r"""(?:[^>"']++|"[^"]*"|'[^']*')*+>""")
NAMES = re.compile(r"""(?:class|id|role|aria-label|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements whose content is never prose.
SKIPPED = frozenset(
    "script style title noscript template svg iframe select button textarea object canvas math audio video".split()
)
#: Of these, the ones whose content browsers read as text: without an end tag they run to the end of the page.
RAW_TEXT = frozenset("script style title textarea iframe".split())
RAW_TEXT_ENDS = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in RAW_TEXT}
BLOCKS = frozenset(
    "html body div p section article main aside nav header footer ul ol li dl dt dd table thead tbody tfoot tr td th "
    "h1 h2 h3 h4 h5 h6 form fieldset blockquote pre figure figcaption details summary dialog address hgroup menu center".split()
)
#: A start tag of a key closes an open element of its values, up to the nearest of ``SCOPES``.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th")}
SCOPES = frozenset("html body div section article main ul ol dl table blockquote td th form aside nav header footer".split())
BOILERPLATE_TAGS = frozenset("nav aside footer header form menu dialog fieldset".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs captcha comment comments consent cookie cookies "
    "copyright discussion disqus feedback footer form gdpr header legal login masthead menu modal nav navbar navigation "
    "newsletter notice notices notification pager pagination popup promo promotion recommended related replies reply "
    "respond search share sharing sidebar signup skip social sponsor sponsored subscribe tags teaser toolbar topbar "
    "trending widget alert outbrain taboola complementary contentinfo".split()
)
CONTENT_NAMES = frozenset("article body content entry main post story text articlebody prose".split())


class Element:
    """A block element: its own text runs, and elements, in page order."""

    __slots__ = ("tag", "names", "parent", "scope", "content", "links", "controls", "size", "ends", "blocks", "articles", "paragraphs")

    def __init__(self, tag: str, names: frozenset[str], parent: Element | None):
        self.tag, self.names, self.parent = tag, names, parent
        #: How many elements of each tag are open from the nearest one of ``SCOPES`` on.
        self.scope: Counter[str] = parent.scope if parent and tag not in SCOPES else Counter()
        self.content: list[str | Element] = []
        self.links = self.controls = self.size = self.ends = self.blocks = self.articles = self.paragraphs = 0


@lru_cache(maxsize=10_000)
def _names(attributes: str) -> frozenset[str]:
    found = " ".join("".join(m) for m in NAMES.findall(attributes))
    return frozenset(part.lower() for part in NAME_PARTS.findall(found))


def _markup(page: str) -> list[tuple[int, int, bool, str, str]]:
    """(start, end, closing, tag, attributes) of all tags; comments and the like have no tag, raw text belongs to its start tag.

    Reading takes time in proportion to the page.  Once a tag doesn't end
    outside quotes, quotes are no longer looked at.
    """
    found, position, last, quotes = [], 0, page.rfind(">"), True
    while match := MARKUP.search(page, position):
        start, position = match.span()
        closing, tag, attributes = bool(match.group(1)), (match.group(2) or "").lower(), ""
        if match.group() == "<!--":
            end = page.find("-->", position)
            position = end + 3 if end >= 0 else len(page)
        elif position > last:
            # Nothing ends from here on but a comment, which hides all that follows.
            start = page.find("<!--", position)
            if start >= 0:
                found.append((start, len(page), False, "", ""))
            break
        else:
            rest = TAG_REST.match(page, position) if tag and quotes else None
            quotes = quotes and (rest is not None or not tag)
            end = rest.end() if rest else page.index(">", position) + 1
            attributes, position = page[position: end - 1], end
            if tag in RAW_TEXT and not closing:
                over = RAW_TEXT_ENDS[tag].search(page, position)
                position = over.end() if over else len(page)
        found.append((start, position, closing, tag, attributes))
    return found


def _skipped_ends(markup: list[tuple[int, int, bool, str, str]]) -> dict[int, int]:
    """Where each skipped element that has an end tag ends, by the position after its start tag."""
    ends: dict[int, int] = {}
    opened: dict[str, list[int]] = {}
    for _, end, closing, tag, attributes in markup:
        if tag not in SKIPPED or tag in RAW_TEXT:
            continue
        starts = opened.setdefault(tag, [])
        if not closing:
            if not _is_empty(tag, attributes):
                starts.append(end)
        elif starts:
            ends[starts.pop()] = end
    return ends


def _is_empty(tag: str, attributes: str) -> bool:
    """Whether a slash closes the start tag itself, which only drawings and formulas allow."""
    return tag in ("svg", "math") and attributes.endswith("/")


def _leave(element: Element, above: Element, open_tags: Counter[str]) -> Element:
    """Close ``element`` and all around it up to ``above``, which stays open."""
    while element is not above:
        open_tags[element.tag] -= 1
        element.scope[element.tag] -= 1
        element = element.parent
    return above


def read_page(page: str) -> Element:
    """The page's block elements under one root; white space is kept as found."""
    root = current = Element("html", frozenset(), None)
    position, in_link, markup = 0, False, _markup(page)
    # Elements are only looked for on the way up if there is one.
    open_tags: Counter[str] = Counter()
    ends: dict[int, int] | None = None
    for start, end, closing, tag, attributes in [*markup, (len(page), len(page), False, "", "")]:
        if start < position:
            continue  # within a skipped element
        if start > position:
            text = html.unescape(page[position:start])
            current.content.append(text)
            if in_link:
                current.links += len(text.strip())
        position = end
        if tag in SKIPPED and not closing:
            if tag not in RAW_TEXT:
                ends = _skipped_ends(markup) if ends is None else ends
                position = ends.get(position, position)
            current.controls += tag in ("select", "button", "textarea")
            current.content.append(" ")
        elif tag == "a":
            in_link = not closing
        elif tag in ("br", "hr", "img"):
            current.content.append(" ")
        elif tag == "input":
            current.controls += 1
        elif tag in BLOCKS and not closing:
            in_link = False
            if tag in ("html", "body") and tag == current.tag:
                continue
            closed = CLOSES.get(tag) or ("p",)
            if any(current.scope[name] for name in closed):
                at = current
                while at.tag not in closed:
                    at = at.parent
                current = _leave(current, at.parent, open_tags)
            element = Element(tag, _names(attributes), current)
            open_tags[tag] += 1
            element.scope[tag] += 1
            current.content.append(element)
            current = element
        elif tag in BLOCKS:
            in_link = False
            if open_tags[tag]:
                at = current
                while at.tag != tag:
                    at = at.parent
                current = _leave(current, at.parent, open_tags)
    return root


def _elements(root: Element) -> list[Element]:
    """All elements, parents before children, in page order."""
    found, stack = [], [root]
    while stack:
        element = stack.pop()
        found.append(element)
        stack.extend(x for x in reversed(element.content) if not isinstance(x, str))
    return found


def describe(elements: list[Element]) -> np.ndarray:
    """One row of features per element of a page."""
    for element in reversed(elements):
        for part in element.content:
            if isinstance(part, str):
                element.size += len(part.strip())
                element.ends += part.count(". ") + part.count(", ") + part.rstrip().endswith(".")
            else:
                element.blocks += 1 + part.blocks
                for name in ("size", "links", "controls", "ends", "articles", "paragraphs"):
                    setattr(element, name, getattr(element, name) + getattr(part, name))
        element.articles += element.tag in ("article", "main")
        element.paragraphs += element.tag == "p"
    whole = max(elements[0].size, 1)
    above: dict[int, tuple[int, bool, bool]] = {id(None): (0, False, False)}
    place: dict[int, tuple[int, int, int]] = {}
    rows = []
    for element in elements:
        parent = element.parent
        depth, unwanted_above, article_above = above[id(parent)]
        unwanted = element.tag in BOILERPLATE_TAGS or bool(element.names & BOILERPLATE_NAMES)
        article = element.tag in ("article", "main") or bool(element.names & CONTENT_NAMES)
        above[id(element)] = (depth + 1, unwanted_above or unwanted, article_above or article)
        kinds: dict[tuple[str, frozenset[str]], int] = {}
        children = [x for x in element.content if not isinstance(x, str)]
        for child in children:
            kinds[child.tag, child.names] = kinds.get((child.tag, child.names), 0) + 1
        for i, child in enumerate(children):
            place[id(child)] = (i, len(children), kinds[child.tag, child.names])
        index, siblings, alike = place.get(id(element), (0, 1, 1))
        rows.append((
            np.log1p(element.size), element.links / max(element.size, 1), element.ends / max(element.size, 1) * 100,
            element.size / whole, element.size / max(parent.size if parent else whole, 1), depth, index / siblings,
            siblings, alike, element.blocks, element.controls, element.paragraphs, element.articles,
            element.tag in BOILERPLATE_TAGS, len(element.names & BOILERPLATE_NAMES), len(element.names & CONTENT_NAMES),
            unwanted_above, article_above, element.tag == "p", element.tag in ("h1", "h2", "h3", "h4", "h5", "h6"),
            element.tag in ("ul", "ol", "dl", "li", "table", "tr", "td"), element.tag in ("html", "body"),
        ))
    return np.array(rows, dtype=float)


def choose(elements: list[Element], scores: np.ndarray) -> set[int]:
    """Ids of the chosen elements: the highest total of log-odds with every chosen element's parent chosen."""
    odds = np.log(np.clip(scores, 1e-6, 1 - 1e-6)) - np.log(np.clip(1 - scores, 1e-6, 1 - 1e-6))
    best = dict(zip(map(id, elements), odds.tolist()))
    for element in reversed(elements[1:]):
        best[id(element.parent)] += max(0.0, best[id(element)])
    chosen: set[int] = set()
    for element in elements:
        if best[id(element)] > 0 and (element.parent is None or id(element.parent) in chosen):
            chosen.add(id(element))
    return chosen


def _text(root: Element, chosen: set[int]) -> str:
    parts: list[str] = []
    stack: list[str | Element] = [root]
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            parts.append(part)
        elif id(part) in chosen:
            parts.append(" ")
            stack.append(" ")
            stack.extend(reversed(part.content))
        else:
            parts.append(" ")
    return " ".join("".join(parts).split())


def main_texts(pages: list[str | None], model: Trees) -> list[str]:
    """The main text of each whole page, white space as single spaces."""
    read = [_elements(read_page(page or "")) for page in pages]
    if not read:
        return []
    scores = model.scores(np.concatenate([describe(elements) for elements in read]))
    texts, start = [], 0
    for elements in read:
        texts.append(_text(elements[0], choose(elements, scores[start: start + len(elements)])))
        start += len(elements)
    return texts


class _Maker:
    """Made-up pages for training: every element carries the mark of its label in ``data-y``."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def words(self, low: int, high: int) -> str:
        pick = self.random
        made = ["".join(pick.choices("abcdefghijklmnoprstuv", k=pick.randint(2, 9))) for _ in range(pick.randint(low, high))]
        for i in range(8, len(made), pick.randint(6, 14)):
            made[i] += pick.choice([".", ",", "."])
        return " ".join(made).capitalize() + "."

    def element(self, tag: str, inner: str, label: int, names: str = "") -> str:
        attribute = self.random.choice(["class", "class", "id"])
        return f"<{tag}" + (f' {attribute}="{names}"' if names else "") + f' data-y="{label}">{inner}</{tag}>'

    def links(self, label: int = 0) -> str:
        items = [self.element("li", f'<a href="/x">{self.words(1, 4)}</a>', label) for _ in range(self.random.randint(2, 9))]
        return self.element("ul", "".join(items), label)

    def prose(self, low: int, high: int, label: int, most: int = 80) -> str:
        return "".join(self.element("p", self.words(2, most), label) for _ in range(self.random.randint(low, high)))

    def boilerplate(self) -> str:
        """One block that is not part of the article."""
        pick = self.random
        kind = pick.choice(["menu", "aside", "notice", "ad", "form", "comments", "related", "share", "legal"])
        if kind == "menu":
            return self.element(*pick.choice([("nav", self.links(), 0), ("div", self.links(), 0, "main-menu"), ("div", self.links(), 0, "breadcrumbs")]))
        if kind == "aside":
            inner = self.element("h3", self.words(1, 3), 0) + pick.choice([self.links(), self.prose(1, 3, 0, 40)])
            return self.element(*pick.choice([("aside", inner, 0), ("div", inner, 0, "sidebar"), ("aside", inner, 0, "widget")]))
        if kind == "comments":
            name = pick.choice(["comment", "reply", "comment-body"])
            inner = "".join(self.element(pick.choice(["div", "li", "article"]), self.prose(1, 2, 0, 60), 0, name) for _ in range(pick.randint(1, 8)))
            return self.element(pick.choice(["section", "div", "ol"]), inner, 0, pick.choice(["comments", "discussion", "comment-list", "disqus"]))
        if kind == "form":
            return self.element("form", f"<label>{self.words(1, 6)}</label><input name=q>" + self.prose(0, 1, 0, 20), 0, pick.choice(["", "search", "newsletter"]))
        names = {
            "notice": ["cookie-notice", "notice", "alert", "gdpr-consent", "banner"], "ad": ["ad", "advert", "sponsored", "promo"],
            "related": ["related", "recommended-posts", "trending"], "share": ["share", "social-links"], "legal": ["copyright", "legal"],
        }[kind]
        inner = self.links() if kind in ("related", "share") else pick.choice([self.words(3, 40), self.prose(1, 2, 0, 40)])
        return self.element(pick.choice(["div", "section", "div"]), inner, 0, pick.choice(names))

    def page(self) -> str:
        pick = self.random
        parts = [self.element("h1", self.words(2, 12), 1)] if pick.random() < 0.8 else []
        for _ in range(pick.randint(1, 9)):
            chance = pick.random()
            if chance < 0.75:
                parts.append(self.prose(1, 2, 1, 140))
            elif chance < 0.82:
                parts.append(self.element("h2", self.words(1, 8), 1))
            elif chance < 0.88:
                items = "".join(self.element("li", self.words(2, 25), 1) for _ in range(pick.randint(2, 6)))
                parts.append(self.element("ul", items, 1))
            elif chance < 0.92:
                parts.append(self.element("blockquote", self.words(5, 40), 1))
            else:
                parts.append(self.boilerplate())
        inner = "".join(parts)
        article = self.element(*pick.choice([
            ("article", inner, 1), ("article", inner, 1), ("main", inner, 1), ("div", inner, 1, "content"),
            ("div", inner, 1, "post-content"), ("div", inner, 1, "article-body"), ("div", inner, 1, "entry"), ("section", inner, 1, "story"),
        ]))
        around = [self.boilerplate() for _ in range(pick.randint(0, 3))]
        after = [self.boilerplate() for _ in range(pick.randint(0, 3))]
        if pick.random() < 0.7:
            around.insert(0, self.element("header", pick.choice([self.words(1, 8), self.element("h1", self.words(1, 5), 0) + self.links()]), 0))
        if pick.random() < 0.8:
            after.append(self.element("footer", pick.choice([self.words(3, 30), self.links(), self.prose(1, 2, 0, 30)]), 0))
        middle = "".join(around) + article + "".join(after)
        if pick.random() < 0.4:
            middle = self.element("div", middle, 1, pick.choice(["", "wrapper", "page", "container"]))
        return f'<html><body data-y="1">{middle}</body></html>'


def training_pages(count: int = 400, seed: int = 7) -> list[str]:
    """Made-up pages whose elements are labelled in ``data-y`` (1: holds article text)."""
    maker = _Maker(seed)
    return [maker.page() for _ in range(count)]


def fit_extractor(pages: list[str] | None = None) -> Trees:
    """Fit the trees on labelled pages; by default on ``training_pages()``."""
    features, labels = [], []
    for page in pages if pages is not None else training_pages():
        marks = [1, *map(int, re.findall(r'data-y="([01])"', page))]
        elements = _elements(read_page(page))
        if len(elements) != len(marks):
            raise ValueError("every block element of a training page needs data-y")
        features.append(describe(elements))
        labels += marks
    return fit_trees(np.concatenate(features), np.array(labels, dtype=float), trees=80)


def extract_main_text(pages: DataFrame, model: Trees, page: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with the main text of every whole page."""

    @F.pandas_udf(StringType())
    def texts(series: pd.Series) -> pd.Series:
        found: list[str] = []
        for start in range(0, len(series), 500):
            found += main_texts(series.iloc[start: start + 500].tolist(), model)
        return pd.Series(found, dtype=object)

    return pages.withColumn(text, texts(F.col(page)))
