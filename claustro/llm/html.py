"""Main text of web pages, by a consensus on where each host keeps it.

Every page's containers are scored by the running text they hold. The best one
may be only a part of the article, so it is widened to the element that holds
all parts. Each page votes for the tag-and-class path of that element; the path
with most votes wins for the host, and all pages of the host are read from there.

What stands beside the article is known by its tag or by words in its class. A
`<header>` within an `<article>` holds its title and counts as part of it.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claustro.llm.common import sized, stored
from claustro.llm.urls import url_parts

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s
samp small span strike strong sub sup time tt u var wbr math mfrac mi mn mo mover mroot mrow ms msqrt mstyle msub msubsup msup
mtext munder munderover semantics""".split())
# Elements that hold one paragraph; their parent is the container it counts for.
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 li blockquote pre dd dt td th figcaption tr ul ol dl table tbody".split())
# An element that closes an open one of these before it starts.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"),
          "option": ("option",), "a": ("a",)}
SCOPES = frozenset("ul ol dl table td th div section article main body html aside nav footer header form".split())
NOT_TEXT = frozenset("""head title script style noscript template iframe object svg annotation canvas audio video nav header footer
aside form button select textarea dialog menu""".split())
# Words in an element's class, id or role that mark it as no part of the article.
SIDE_WORDS = frozenset("""ad ads adsense advert adverts advertisement advertising alert alertdialog banner breadcrumb breadcrumbs
comment comments complementary consent contentinfo cookie cookies copyright dialog disqus disclaimer footer gdpr
login masthead menu menubar modal nav navbar navigation newsletter notice notification outbrain pager pagination popup
promo promoted promotion recommended related replies reply search share sharing sidebar signup skip social sponsor
sponsored subscribe subscription taboola toolbar widget""".split())
# Of these, the words of what readers write, which can be longer than the article.
READER_WORDS = frozenset("comment comments disqus replies reply".split())
BODY_WORDS = frozenset("article body content entry hentry main post story text".split())
# With these words alone, an element around a header is the site's, not the article's.
HEADER_WORDS = frozenset("header site page top main global wrapper container inner bar".split())
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Classes such as "with-sidebar" say what stands beside an element, not what it is.
_BESIDE = re.compile(r"(?<!\S)(?:has|with|no|without)[-_]\S*")
# On an article's own element, classes such as "category-social" or "comments-open" are its properties.
_PROPERTY = re.compile(r"(?<!\S)(?:(?:author|cat|category|format|layout|status|tag|template|type)[-_]\S*|\S*[-_](?:open|closed))(?!\S)")


def marking_words(value: str) -> frozenset[str]:
    """The words of an attribute, in lower case; "mainText" and "main-text" both have two."""
    return frozenset(w.lower() for w in _WORDS.findall(value))


class Page(HTMLParser):
    """The elements of a page and its text in page order, each piece with the element right around it."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        # Per element: tag, path as a hash, parent, first and last piece, and what its name is worth.
        self.tags, self.paths, self.parents, self.first, self.last, self.worth = [""], [""], [-1], [0], [0], [1.0]
        # Elements beside the article by their tag, and by words of their class.
        self.not_text: set[int] = set()
        self.marked: dict[int, frozenset[str]] = {}
        self.links: set[int] = set()
        self.open, self.articles = [0], 0
        self.pieces: list[tuple[str | None, int]] = []
        self.words: dict[str, tuple[frozenset[str], str]] = {}
        self.feed(html)
        self.close()
        while len(self.open) > 1:
            self._end()
        self.last[0] = len(self.pieces)
        self._weigh()

    def _marks(self, tag: str, values: dict[str, str | None]) -> tuple[frozenset[str], str]:
        """The words that mark an element, and its name in a path: tag and class words."""
        own = [values.get(name) or "" for name in ("class", "id", "role")]
        known = "\n".join([tag, *own])
        if known not in self.words:
            marks = _BESIDE.sub("", " ".join(own))
            without = marking_words(_PROPERTY.sub("", marks))
            words = without if tag in ("article", "main", "body") or without & BODY_WORDS else marking_words(marks)
            self.words[known] = words, ".".join([tag, *sorted(marking_words(own[0]))])
        return self.words[known]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        for closed in CLOSES.get(tag, ()) + (("p",) if tag not in INLINE and (tag not in VOID or tag == "hr") else ()):
            self._close(closed, SCOPES)
        if tag not in INLINE:
            self.pieces.append((None, 0))
        elif tag == "br":
            self.pieces.append((" ", self.open[-1]))
        if tag in VOID:
            return
        values = dict(attrs)
        words, name = self._marks(tag, values)
        parent, at = self.open[-1], len(self.tags)
        self.tags.append(tag)
        self.paths.append(xxhash.xxh64_hexdigest(f"{self.paths[parent]}>{name}"))
        self.parents.append(parent)
        self.first.append(len(self.pieces))
        self.last.append(0)
        self.worth.append(1.5 if tag in ("article", "main") else 1.2 if words & BODY_WORDS else 1.0)
        self.open.append(at)
        hidden = ("hidden" in values or values.get("aria-hidden") == "true"
                  or "display:none" in (values.get("style") or "").replace(" ", ""))
        if tag in NOT_TEXT and not (tag == "header" and self.articles) or hidden and tag not in ("html", "body", "main"):
            self.not_text.add(at)
        elif tag not in ("html", "body", "main", "header") and (words & SIDE_WORDS or "header" in words and words <= HEADER_WORDS):
            self.marked[at] = words
        if tag == "a" and values.get("href") is not None:
            self.links.add(at)
        self.articles += tag == "article"

    def handle_endtag(self, tag: str) -> None:
        self._close(tag, frozenset())

    def handle_data(self, data: str) -> None:
        self.pieces.append((data, self.open[-1]))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Read `<![...>` as a comment, as browsers do; the base class refuses unknown ones."""
        return self.parse_bogus_comment(i)

    def _close(self, tag: str, scopes: frozenset[str]) -> None:
        for place in range(len(self.open) - 1, 0, -1):
            name = self.tags[self.open[place]]
            if name == tag:
                while len(self.open) > place:
                    self._end()
                return
            if name in scopes:
                return

    def _end(self) -> None:
        at = self.open.pop()
        self.articles -= self.tags[at] == "article"
        if self.tags[at] not in INLINE:
            self.pieces.append((None, 0))
        self.last[at] = len(self.pieces)

    def _within(self, chosen: set[int]) -> list[bool]:
        """For each element whether it is or lies in a chosen one; parents come before their children."""
        within = [False] * len(self.tags)
        for at in range(1, len(within)):
            within[at] = within[self.parents[at]] or at in chosen
        return within

    def _held(self, own: list[int]) -> list[int]:
        """Each element's own figure and those of all elements in it."""
        held = own[:]
        for at in range(len(held) - 1, 0, -1):
            held[self.parents[at]] += held[at]
        return held

    def _weigh(self) -> None:
        """Find what stands beside the article, and score each container by its running text."""
        size = [0] * len(self.tags)
        links = self._within(self.links)
        for piece, at in self.pieces:
            if piece and not links[at]:
                size[at] += len(piece.strip())
        beside = self.not_text | self.marked.keys()
        if self.marked:
            # A word does not exclude an element that holds the article: one with more text than all that is left without it.
            articles = self._held([int(tag in ("article", "main")) for tag in self.tags])
            for at in sorted(self.marked):
                if articles[at] and not self.marked[at] & READER_WORDS:
                    there = self._within(beside - {at})
                    held = self._held([0 if out else n for n, out in zip(size, there)])
                    if held[at] > held[0] - held[at]:
                        beside.discard(at)
        self.side = self._within(beside)
        container = list(range(len(self.tags)))
        for at in range(1, len(container)):
            if self.tags[at] in INLINE or self.tags[at] in PARAGRAPHS:
                container[at] = container[self.parents[at]]
        # Links are no running text, unless there is nothing else.
        for skipped in (links, [False] * len(links)):
            self.running = [0] * len(self.tags)
            for piece, at in self.pieces:
                if piece and not self.side[at] and not skipped[at]:
                    self.running[container[at]] += len(piece.strip())
            if any(self.running):
                break
        # A paragraph counts for its container, half for the next one up, and so on.
        score = [0.0] * len(self.tags)
        for at in range(len(score) - 1, -1, -1):
            score[at] += self.running[at]
            if at:
                score[self.parents[at]] += score[at] / 2
        self.score = score

    def best(self, path: str | None = None) -> int | None:
        """The element around all parts of the text whose main part scores best, of those at a path if given.

        The outer one of two containers wins a tie.
        """
        scored = [(self.worth[at] * score, -at) for at, score in enumerate(self.score)
                  if score and not self.side[at] and path in (None, self.paths[at])]
        return self._whole(-max(scored)[1], path is None) if scored else None

    def _whole(self, part: int, widen: bool) -> int:
        """The element that holds the article of which a container is part.

        That is the article element around it. Without one, it is the outermost
        parent of parts that are built alike. If `widen`, a parent with any
        other running text counts too, but not the page's body, which also
        holds what the site adds.
        """
        at = part
        while at > 0 and self.tags[at] != "article":
            at = self.parents[at]
        if at > 0:
            return at
        held = self._held(self.running)
        alike = Counter((parent, tag if tag == "section" else path)
                        for parent, tag, path, n in zip(self.parents, self.tags, self.paths, held) if n)
        at = whole = part
        while at > 0:
            tag, path, parent = self.tags[at], self.paths[at], self.parents[at]
            more = widen and at == whole and held[parent] > held[at] and self.tags[parent] not in ("", "html", "body")
            if more or alike[parent, tag if tag == "section" else path] > 1:
                whole = parent
            at = parent
        return whole

    def text(self, container: int | None) -> str:
        """The container's blocks, each with single spaces, joined by an empty line."""
        if container is None:
            return ""
        blocks, block = [], []
        for piece, at in self.pieces[self.first[container]:self.last[container]] + [(None, 0)]:
            if piece is None:
                blocks.append(" ".join("".join(block).split()))
                block = []
            elif not self.side[at]:
                block.append(piece)
        return "\n\n".join(b for b in blocks if b)


def extract_pages(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Key, url, text and n_chars (code points) of every page.

    A page without the host's winning container is read from its own best
    one. Null and empty pages, and pages without running text, give an empty
    text. Pages without a host vote together. Ties go the same way in every run.
    The text of a page's own best container is kept from the first reading, so
    only pages that voted for another path than their host are read again.
    """

    @F.pandas_udf("path string, text string")
    def own_best(bodies: pd.Series) -> pd.DataFrame:
        found = []
        for body in bodies:
            page = Page(body or "")
            best = page.best()
            found.append((None if best is None else page.paths[best], page.text(best)))
        return pd.DataFrame(found, columns=["path", "text"], dtype="object")

    @F.pandas_udf("string")
    def text_at(bodies: pd.Series, paths: pd.Series) -> pd.Series:
        texts = []
        for body, path in zip(bodies, paths):
            page = Page(body or "")
            there = page.best(path) if path else None
            texts.append(page.text(page.best() if there is None else there))
        return pd.Series(texts, dtype="object")

    host = url_parts(url)[0].alias("page_host")
    first = stored(pages.select(F.col(key).alias("page"), F.col(url).alias("address"), host, own_best(html).alias("own"))
                   .select("page", "address", "page_host", "own.*"), "page-texts")
    votes = first.where("path IS NOT NULL").groupBy("page_host", "path").count()
    winners = sized(stored(votes.groupBy("page_host").agg(F.max_by("path", F.struct("count", "path")).alias("winner")), "host-paths"))
    # Rows that share a key are read again together.
    again = sized(stored(first.join(winners, "page_host").where("path != winner").select(F.col("page").alias("other")).distinct(),
                         "pages-to-read-again"))
    reread = (pages.select(F.col(key).alias("page"), F.col(url).alias("address"), host, F.col(html).alias("body"))
              .join(again, F.col("page").eqNullSafe(F.col("other")), "left_semi").join(winners, "page_host", "left")
              .select("page", "address", text_at("body", "winner").alias("text")))
    kept = first.join(again, F.col("page").eqNullSafe(F.col("other")), "left_anti").select("page", "address", "text")
    return kept.union(reread).select(F.col("page").alias(key), F.col("address").alias(url), "text",
                                     F.length("text").cast("bigint").alias("n_chars"))
