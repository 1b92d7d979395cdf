"""The main text of web pages."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements within a line of text; every other tag ends the line.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby
s samp small span strike strong sub sup td th time tt u var wbr""".split())
#: Elements that hold no article text.
ASIDE = frozenset("""aside button datalist dialog footer form head iframe menu nav noscript object script select style svg
template textarea title""".split())
#: Words in a class, id or role that mark other parts of a page.
MARKS = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent
contentinfo cookie cookies discussion disqus footer menu modal nav navbar navigation newsletter notice popup promo related
replies respond search share sidebar signup social sponsor sponsored subscribe widget""".split())
#: Of these, parts that can hold an `article` of their own, such as a comment or a teaser.
PARTS = frozenset("""breadcrumb breadcrumbs comment comments complementary discussion disqus nav navbar navigation related
replies respond sidebar widget""".split())
#: Words that say where or how such a part is set, as in site-footer or comment-list. A name with any other word
#: doesn't mark a part: has-sidebar, ad-free, search-results-explained.
FRAMES = frozenset("""area bar block bottom box container global group inner item left links list main outer page panel primary right secondary section
site top wrap wrapper""".split())
#: How far an element is left out: not, unless an article or main is in it, unless a main is in it, with all it holds.
KEPT, MARKED, PART, OUT = range(4)
#: Site headers; inside an article a header holds its title.
HEADERS = frozenset(("header", "masthead"))
ARTICLES = frozenset(("article", "main"))
SPREAD = 1.0


class PageLines(HTMLParser):
    """Lines of text of a page from parser events: text, tags since the last line, and the
    open elements around it. Parts that hold no article text give no lines."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, int]] = []  # name, number, how far it or one around it is left out
        self.lines: list[tuple[str, int, tuple[int, ...]]] = []
        self.articles: set[int] = set()
        self.parts: list[str] = []
        self.around: tuple[int, ...] = ()
        self.tags = self.seen = 0

    def end_line(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            self.lines.append((text, self.tags, self.around))
            self.tags = 0
        self.parts = []

    def left_out(self, tag: str, attrs: list[tuple[str, str | None]]) -> int:
        around = self.open[-1][2] if self.open else KEPT
        if tag in ASIDE or around == OUT:
            return OUT
        if tag in ("html", "body"):
            return around
        named = {tag} if tag in HEADERS else set()
        for name, value in attrs:
            if name in ("class", "id", "role"):
                for whole in (value or "").lower().split():
                    words = set(re.findall(r"[a-z]+", whole))
                    if words <= MARKS | HEADERS | FRAMES:
                        named |= words
            elif name == "hidden" or name == "aria-hidden" and value == "true":
                return OUT
        if tag == "main" or tag == "article" and not named & PARTS:
            return KEPT if around <= (PART if tag == "main" else MARKED) else around
        if named & PARTS:
            return max(around, PART)
        marked = named & MARKS or named & HEADERS and not any(n in self.articles for _, n, _ in self.open)
        return max(around, MARKED if marked else KEPT)

    def handle_starttag(self, tag, attrs):
        self.tags += 1
        if tag not in INLINE:
            self.end_line()
        elif tag in ("br", "td", "th"):
            self.parts.append(" ")
        if tag in VOID:
            return
        if tag in ("p", "li", "option", "tr") and self.open and self.open[-1][0] == tag:
            self.open.pop()
        self.seen += 1
        if tag in ARTICLES:
            self.articles.add(self.seen)
        self.open.append((tag, self.seen, self.left_out(tag, attrs)))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self.tags += 1
        if tag not in INLINE:
            self.end_line()
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                del self.open[k:]
                break

    def handle_data(self, data):
        if self.open and self.open[-1][2]:
            return
        if not self.parts:
            self.around = tuple(number for name, number, _ in self.open if name not in INLINE and name != "p")
        self.parts.append(data)

    def close(self):
        super().close()
        self.end_line()


def content_lines(lengths: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """Which lines have a high ratio of text to tags, after Gaussian smoothing over their
    neighbours. The threshold lies midway between the means of the two clusters."""
    ratio = lengths / np.maximum(tags, 1)
    reach = np.arange(-3, 4)
    weights = np.exp(-(reach**2) / (2 * SPREAD**2))
    full = np.convolve(ratio, weights / weights.sum(), "full")
    smooth = full[3 : 3 + len(ratio)]
    threshold = smooth.mean()
    for _ in range(20):
        high = smooth >= threshold
        if high.all():
            break
        moved = (smooth[high].mean() + smooth[~high].mean()) / 2
        if abs(moved - threshold) < 1e-9:
            break
        threshold = moved
    return smooth >= min(threshold, smooth.max())


def main_text(html: str | None) -> str:
    """The article of a page, one line for each block.

    Lines in the cluster with much text per tag vote for the element that holds the
    article: the innermost one with nine tenths of their text, widened to the
    `article` or `main` around it. All its lines are kept. Without such an element, the
    region from the first to the last line of the cluster is kept."""
    if not html:
        return ""
    page = PageLines()
    page.feed(html)
    page.close()
    if not page.lines:
        return ""
    lengths = np.array([len(text) for text, _, _ in page.lines], float)
    chosen = content_lines(lengths, np.array([tags for _, tags, _ in page.lines], float))
    votes: dict[int, float] = {}
    for k in np.flatnonzero(chosen):
        for number in page.lines[k][2]:
            votes[number] = votes.get(number, 0.0) + lengths[k]
    most = 0.9 * lengths[chosen].sum()
    home = max((n for n, v in votes.items() if v >= most), default=0)
    around = next((a for _, _, a in page.lines if home in a), ())
    home = next((n for n in around if n in page.articles and n <= home), home)
    if home:
        return "\n".join(text for text, _, a in page.lines if home in a)
    first, last = np.flatnonzero(chosen)[[0, -1]]
    return "\n".join(text for text, _, _ in page.lines[first : last + 1])


def page_texts(pages: DataFrame) -> DataFrame:
    """The main text of each page: page_id, url, text (empty if there is none) and n_chars.
    Other columns are ignored; a null html is an empty page; repeated rows stay."""

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), 1000):
                part = batch.iloc[first : first + 1000]
                texts = [main_text(h) for h in part["html"]]
                yield pd.DataFrame({"page_id": part["page_id"].array, "url": part["url"].array, "text": texts,
                                    "n_chars": [len(t) for t in texts]})

    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInPandas(
        run, "page_id long, url string, text string, n_chars long")
