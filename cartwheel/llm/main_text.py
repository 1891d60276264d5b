"""Main text of web pages by tree scoring.

A page is read into a tree of its elements. Parts that are never article text
(menus, forms, adverts and so on, by element, role or class name) are cut off.
Every block of text then gives points for its length and commas to the elements
around it, fewer the further away they are, and an element loses points by the
share of its text that lies in links. The best element holds the article, along
with those siblings that are text as well.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_WORDS = lambda text: frozenset(text.split())
#: Elements that start a new block of text, that have no content, and whose content is no markup.
BLOCKS = _WORDS(
    "address article aside blockquote body br caption center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " head header hgroup hr html legend li main menu nav ol option p pre search section select summary table tbody td tfoot th thead tr ul"
)
EMPTY = _WORDS("area base br col embed hr img input link meta param source track wbr")
RAW = _WORDS("iframe noembed noframes noscript script style textarea title xmp")
#: Elements, roles and words in class names or ids that mark parts beside the article.
ASIDE = _WORDS("aside button dialog fieldset footer form head header menu nav search select template svg")
ROLES = _WORDS("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar")
NAMES = _WORDS(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer gdpr header login masthead menu"
    " modal nav navbar navigation newsletter notice notices pager pagination popup promo promotion related replies respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget"
)
#: Elements that hold the article whatever their class names say.
TRUNK = _WORDS("html body main article")
#: Elements that end where the next of their kind begins, up to the list or table around them.
SIBLINGS = {"li": (_WORDS("li"), _WORDS("ol ul menu dir")), "tr": (_WORDS("tr td th"), _WORDS("table")), "option": (_WORDS("option"), _WORDS("select"))}
SIBLINGS |= dict.fromkeys(("dt", "dd"), (_WORDS("dt dd"), _WORDS("dl"))) | dict.fromkeys(("td", "th"), (_WORDS("td th"), _WORDS("tr table")))

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<rest>(?:[^>=]|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>""", re.S)
_NAMED = re.compile(r"""(?<![^\s"'/])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: How many elements around a block get points, and the least share of the best one's points for a sibling.
REACH, SIBLING_SHARE = 5, 0.2
#: Elements that pages use for their article, and how many times their points count.
NAMED, NAMED_WORTH = _WORDS("article main"), 3


def _beside(tag: str, rest: str, around: set[str]) -> bool:
    """Whether an element lies beside the article."""
    if tag in ASIDE:
        return not (tag == "header" and "article" in around)
    for kind, *values in _NAMED.findall(rest) if "=" in rest and tag not in TRUNK else ():
        value = "".join(values)
        if value.lower() in ROLES if kind.lower() == "role" else any(w.lower() in NAMES for w in _PART.findall(value)):
            return True
    return False


class _Page:
    """Elements of a page in order (``tags``, ``parents``) and its runs of text: element, text, whether a block begins."""

    def __init__(self, page: str):
        self.tags, self.parents, self.runs = ["html"], [-1], []
        self._open, self._names = [0], Counter({"html": 1})
        cut, at, breaks = 0, 0, True  # ``cut``: open elements when the part beside the article began
        last = max(page.rfind(">") + 1, page.rfind("<!--") + 4)  # no markup begins or ends after this
        while at < len(page):
            found = _MARKUP.search(page, at, last) if at < last else None
            text = page[at : found.start() if found else len(page)]
            if text and not cut:
                self.runs.append((self._open[-1], html.unescape(text), breaks))
                breaks = False
            if not found:
                break
            at, tag = found.end(), (found["tag"] or "").lower()
            if found[0].startswith("<!--") and not found[0].endswith("-->"):
                break
            breaks |= tag in BLOCKS
            if found["end"]:
                self._close(tag)
            elif tag in RAW:
                end = re.compile(f"</{tag}[^>]*>", re.I).search(page, at)
                at = end.end() if end else len(page)
            elif tag and tag not in EMPTY and tag not in ("html", "body"):
                self._make_room(tag)
                if cut and len(self._open) < cut:
                    cut = 0
                self._push(tag)
                if not cut and _beside(tag, found["rest"], self._names.keys()):
                    cut = len(self._open)
            if cut and len(self._open) < cut:
                cut = 0

    def _push(self, tag: str) -> None:
        self.parents.append(self._open[-1])
        self._open.append(len(self.tags))
        self.tags.append(tag)
        self._names[tag] += 1

    def _pop(self, to: int) -> None:
        for element in self._open[to:]:
            self._names[self.tags[element]] -= 1
            if not self._names[self.tags[element]]:
                del self._names[self.tags[element]]
        del self._open[to:]

    def _close(self, tag: str) -> None:
        """End the innermost ``tag``; a phrase can't end the block around it."""
        if tag not in self._names or tag == "html":
            return
        for k in range(len(self._open) - 1, 0, -1):
            if self.tags[self._open[k]] == tag:
                return self._pop(k)
            if tag not in BLOCKS and self.tags[self._open[k]] in BLOCKS:
                return None

    def _make_room(self, tag: str) -> None:
        """End what can't contain ``tag``: a paragraph any block, an item the next item."""
        ends, around = SIBLINGS.get(tag, (frozenset(), frozenset()))
        if tag not in BLOCKS or not (self._names.keys() & (ends | {"p"})):
            return
        for k in range(len(self._open) - 1, 0, -1):
            name = self.tags[self._open[k]]
            if name == "p" or name in ends:
                self._pop(k)
            elif name in around or (name in BLOCKS and not ends):
                break


def main_text(page: str) -> str:
    """The article's text: white space in one space each, blocks joined by one."""
    tree = _Page(page)
    n = len(tree.tags)
    size, linked, points = [0] * n, [0] * n, [0.0] * n
    blocks: dict[int, list[str]] = {}
    for element, text, _ in tree.runs:
        link = False
        while tree.tags[element] not in BLOCKS:
            link |= tree.tags[element] == "a"
            element = tree.parents[element]
        length = len(text) - text.count(" ")
        size[element] += length
        linked[element] += length * link
        blocks.setdefault(element, []).append(text)
    for element, texts in blocks.items():
        text = " ".join("".join(texts).split())
        if text:
            worth = 1 + text.count(",") + len(text) / 100
            around = element if tree.tags[element] not in ("p", "pre", "li", "td") and tree.tags[element][:1] != "h" else tree.parents[element]
            for distance in range(1, REACH + 1):
                if around < 0:
                    break
                points[around] += worth / distance
                around = tree.parents[around]
    for k in range(n - 1, 0, -1):  # an element comes before all those inside it
        size[tree.parents[k]] += size[k]
        linked[tree.parents[k]] += linked[k]
    prose = [1 - linked[k] / size[k] if size[k] else 0.0 for k in range(n)]
    score = [p * share * (NAMED_WORTH if tag in NAMED else 1) for p, share, tag in zip(points, prose, tree.tags, strict=True)]
    best = max(range(n), key=lambda k: (score[k], -k))
    inside = best
    while inside > 0:
        inside = tree.parents[inside]
        if tree.tags[inside] in NAMED:
            best = inside
    kept = [False] * n
    for k in range(n):
        beside = k and tree.parents[k] == tree.parents[best] and tree.tags[best] not in NAMED and prose[k] > 0.5
        text_like = tree.tags[k] in ("p", "pre", "blockquote", "table", "ul", "ol", "dl", "figure") or tree.tags[k][:1] == "h"
        kept[k] = k == best or (k > 0 and kept[tree.parents[k]]) or bool(beside and (text_like or score[k] >= SIBLING_SHARE * score[best]))
    out, gap = [], False
    for element, text, breaks in tree.runs:
        gap |= breaks
        if kept[element]:
            out.append(" " + text if gap else text)
            gap = False
    return " ".join("".join(out).split())


@F.arrow_udf(StringType())
def _extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        yield pa.array([main_text(page.as_py() or "") for page in batch], pa.string())


def extract(pages: DataFrame) -> DataFrame:
    """Main text of every page: ``page_id, url, text, n_chars`` (code points).

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored. A
    null or empty page, or one without an article, has an empty text. Repeated rows
    give repeated results. A page is handled whole, in memory of about ten times
    its size.
    """
    return pages.select("page_id", "url", _extract("html").alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))
