"""Main text of web pages by the best-scoring run of their words and tags.

A page is read as one row of tokens: texts, and opening and closing tags. Words score above zero
and tags below, so the contiguous run with the highest sum is where running text is densest. A
linear scan finds it. Words of links score nothing: lists of links cost only.

The scores come from labelled pages: pages whose own markup says where the main part lies
(`article`, `main` or an `articleBody` property). The rarer a tag is in main parts, the more it
costs; the rarer words are elsewhere, the more they earn. Words in class names are scored like tags.
An element inside the run whose tag or class name scores very low (menus, adverts, reader comments), or a list
of links, is left out of the result. Well-known names start with a low score, others are learned.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equiscope.llm.samples import distinct_texts

#: Labelled pages that the scores are learned from, at most.
TRAINING_PAGES = 400

#: Elements whose content is not markup.
RAW = "script|style|textarea|title|noscript|iframe|template"
#: Elements that score low wherever they stand. A `header` does unless it is the main part's own.
ASIDE = frozenset("head header nav footer aside form menu dialog object svg math canvas select button".split())
#: Elements that begin and end a block of text.
BLOCK = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in an element's class, id or role that score low from the start.
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent gdpr notice popup modal "
    "nav navbar navigation menu breadcrumb breadcrumbs sidebar related recommended share social newsletter subscribe "
    "comment comments reply replies disqus footer masthead pagination toolbar complementary contentinfo".split())
#: Those that may also be what a section of the main text is about ("related-work").
TOPICS = frozenset("banner consent menu navigation notice promo related share social".split())
#: Elements whose names don't count: they say how the page looks ("has-sidebar", "comments-open").
PARTS = frozenset("html body main article".split())
#: Names of an article that is a reader's comment.
COMMENT = re.compile(r"(?i)(?<![a-z0-9-])comment(?:-body)?(?![a-z0-9-])")
#: What marks the main part in labelled pages.
MAIN_MARKUP = r"(?i)<(article|main)[\s>]|\barticlebody\b"

_ATTRIBUTES = r"""(?:[^>"']|"[^"]*"|'[^']*')*+"""
_TOKEN = re.compile(
    r"(?is)<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    rf"|<(?P<raw>{RAW})(?![^\s/>]){_ATTRIBUTES}>.*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>{_ATTRIBUTES})(?:>|[\"'].*\Z|\Z)"
    r"|(?P<text>[^<]+|<)")
_NAMES = re.compile(r"""(?i)\b(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""")
_WORD = re.compile("[a-z0-9]+")


#: What an opening tag ends if it is still open, and the elements beyond which it ends nothing.
_ENDED = {
    "li": (("li",), ("ul", "ol", "menu")),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("tr", "table"))),
    "tr": (("tr",), ("table",)),
    "option": (("option",), ("select",)),
}
_CLOSED_BY_BLOCKS = (("p",), ("table", "td", "th", "button", "object"))

#: Examples that every score starts from, half of them in main parts; well-known asides start with more outside.
PRIOR, ASIDE_PRIOR = 10, 100
#: Score below which an element is left out: fewer than one of 20 such elements are in main parts.
LEFT_OUT = math.log(0.05) / 2


class Token(NamedTuple):
    """A text (no name), or a tag by its name, an end tag with a slash before it."""

    name: str
    text: str
    aside: bool  # in an element that is left out
    main: bool  # in markup that names itself the main part
    linked: bool  # in a link


class _Element(NamedTuple):
    """An open element, and what had been read of the page when it began."""

    name: str
    aside: bool
    main: bool
    linked: bool
    doubt: int | None  # the doubtful element that its text belongs to, if no sure aside is between
    names: frozenset[str] = frozenset()
    token: int = 0
    plain: int = 0
    links: int = 0
    cost: float = 0.0
    main_text: int = 0


class _Doubt:
    """An element that is left out unless it turns out to hold the main part, or to be a section of it."""

    def __init__(self, outer: int | None, is_form: bool, is_topic: bool):
        self.outer, self.is_form, self.is_topic = outer, is_form, is_topic
        self.has_main = self.has_article = False
        self.size = self.linked = 0


def _share_score(inside: float, outside: float) -> float:
    """Each of an element's two tags takes half of the logarithm of its share in main parts."""
    return math.log((inside + PRIOR / 2) / (inside + outside + PRIOR)) / 2


#: Scores before anything is learned. Names begin with a dot.
FIRST_SCORES = dict.fromkeys([*sorted(ASIDE), *(f".{name}" for name in sorted(ASIDE_NAMES))], _share_score(0, ASIDE_PRIOR))


def tokens(page: str, scores: dict[str, float] = FIRST_SCORES) -> list[Token]:
    """The page's texts and tags in order, in time that grows with the page's length only.

    A form, or an element with an aside's name, is none if it stands around the main part of the page.
    """
    return _read(page, scores)[0]


def _read(page: str, scores: dict[str, float]) -> tuple[list[Token], Counter, Counter]:
    """Tokens, and how many elements with each name hold or are in the main part, and how many neither."""
    found = _read_once(page, scores, frozenset())
    return (_read_once(page, scores, found[3]) if found[3] else found)[:3]


def _read_once(page: str, scores: dict[str, float], kept: frozenset[int]) -> tuple[list[Token], Counter, Counter, frozenset[int]]:
    """As `_read`, with elements that begin at `kept` not left out, and where the others begin that shouldn't be."""
    out: list[Token] = []
    doubtful: dict[int, _Doubt] = {}
    inside, elsewhere = Counter(), Counter()
    lists: list[tuple[int, int]] = []  # lists of links, by their first and last token
    outside = plain = links = main_text = 0
    cost = 0.0
    open_elements = [_Element("", False, False, False, None)]
    places: dict[str, list[int]] = defaultdict(list)  # where each name stands among the open elements

    def close(depth: int) -> None:
        while len(open_elements) > depth:
            ended = open_elements.pop()
            places[ended.name].pop()
            if ended.name in ("ul", "ol") and plain == ended.plain and links - ended.links > 2 and cost < ended.cost:
                lists.append((ended.token, len(out)))
            (inside if ended.main or main_text > ended.main_text else elsewhere).update(ended.names)

    def last(names: tuple[str, ...]) -> int:
        return max((places[name][-1] for name in names if places[name]), default=0)

    low = lambda feature: scores.get(feature, 0.0) < LEFT_OUT
    for found in _TOKEN.finditer(page):
        if (text := found["text"]) is not None:
            _, aside, main, linked, doubt, *_ = open_elements[-1]
            out.append(Token("", text, aside, main, linked))
            size = len(text.strip())
            if not aside:
                outside += size
                main_text += size if main else 0
            elif doubt is not None:
                doubtful[doubt].size += size
                doubtful[doubt].linked += size if linked else 0
            if not linked and any(map(str.isalnum, text)):
                plain += 1
        elif (name := found["tag"]) is None:
            continue
        elif found["close"]:
            name = name.lower()
            _, aside, main, linked, *_ = open_elements[-1]
            out.append(Token(f"/{name}", "", aside, main, linked))
            if places[name]:
                close(places[name][-1])
        else:
            name, attributes = name.lower(), found["attributes"]
            for ended, beyond in filter(None, (_ENDED.get(name), _CLOSED_BY_BLOCKS if name in BLOCK else None)):
                if (depth := last(ended)) > last(beyond):
                    close(depth)
            _, aside, main, linked, doubt, *_ = open_elements[-1]
            spelled = " ".join(_NAMES.findall(attributes)).lower() if "=" in attributes else ""
            names = frozenset(f".{word}" for word in _WORD.findall(spelled)) if name not in PARTS else frozenset()
            comment = name == "article" and bool(spelled and COMMENT.search(spelled)) and low(".comment")
            telling = {word for word in names if low(word)}
            if name in ASIDE and name != "form" and low(name) and not (name == "header" and main):
                aside, doubt = True, None
            elif found.start() not in kept and (name == "form" and low(name) or comment or telling):
                if not aside or doubt is not None:
                    is_topic = name == "section" and main and all(word[1:] in TOPICS for word in telling)
                    doubtful[found.start()] = _Doubt(doubt, name == "form", is_topic)
                    doubt = found.start()
                aside = True
            elif doubt is not None and name == "main":
                doubtful[doubt].has_main = True
            elif doubt is not None and name == "article":
                doubtful[doubt].has_article = True
            main = main or name in ("article", "main") or "articlebody" in spelled
            linked = linked or name == "a"
            out.append(Token(name, "", aside, main, linked))
            has_no_end = attributes.endswith("/") and not attributes[-2:-1].strip("\"'\t\r\n ")  # not the end of a bare address
            if name not in VOID and not has_no_end:
                places[name].append(len(open_elements))
                open_elements.append(_Element(name, aside, main, linked, doubt, names, len(out) - 1, plain, links, cost, main_text))
            links += name == "a"
            cost += scores.get(name, 0.0)
    close(1)
    end = 0
    for begin, stop in sorted(lists):
        for at in range(max(begin, end), stop):
            out[at] = out[at]._replace(aside=True)
        end = max(end, stop)
    for doubt in reversed(doubtful.values()):
        if doubt.outer is not None:
            outer = doubtful[doubt.outer]
            outer.has_main |= doubt.has_main
            outer.has_article |= doubt.has_article
            outer.size += doubt.size
            outer.linked += doubt.linked
    return out, inside, elsewhere, frozenset(
        at for at, doubt in doubtful.items()
        if doubt.has_main or (doubt.has_article or doubt.is_form) and doubt.size > outside
        or doubt.is_topic and not doubt.has_article and 2 * doubt.linked < doubt.size)


def learned_scores(pages: Iterable[str]) -> dict[str, float]:
    """The score of each tag, class name and word, from pages that mark their main part."""
    inside, outside = Counter(), Counter(dict.fromkeys(FIRST_SCORES, ASIDE_PRIOR))
    for page in pages:
        found, names_inside, names_outside = _read(page, FIRST_SCORES)
        # An advert in an article is still none of its text, so well-known asides only count elsewhere.
        inside.update({name: n for name, n in names_inside.items() if name not in FIRST_SCORES})
        outside.update(names_outside)
        for token in found:
            counts = inside if token.main and not token.aside else outside
            if not token.name:
                counts["word"] += len(token.text.split())
            elif token.name[0] != "/" and (counts is outside or token.name not in FIRST_SCORES):
                counts[token.name] += 1
    scores = {what: _share_score(inside[what], outside[what]) for what in {*inside, *outside}}
    return scores | {"word": -math.log((outside["word"] + PRIOR / 2) / (inside["word"] + outside["word"] + PRIOR))}


def best_run(values: Iterable[float]) -> tuple[int, int]:
    """Begin and end of the contiguous run with the highest sum; an empty one if no value is above zero."""
    best, best_from, best_to, total, begin = 0.0, 0, 0, 0.0, 0
    for at, value in enumerate(values):
        total += value
        if total <= 0:
            total, begin = 0.0, at + 1
        elif total > best:
            best, best_from, best_to = total, begin, at + 1
    return best_from, best_to


def _values(found: list[Token], scores: dict[str, float]) -> Iterator[float]:
    """What each token adds to a run: nothing inside an element that is left out.

    Where most of a page's running text is in marked main parts, words elsewhere add nothing either.
    """
    sizes = Counter()
    for token in found:
        if not token.name and not token.aside and not token.linked:
            sizes[token.main] += len(token.text.split())
    marked = sizes[True] > sizes[False]
    for token in found:
        if token.aside:
            yield 0.0
        elif token.name:
            yield 0.0 if token.name.strip("/") in ("article", "main") else scores.get(token.name.strip("/"), 0.0)
        else:
            yield 0.0 if token.linked or marked and not token.main else scores["word"] * len(token.text.split())


def main_text(page: str, scores: dict[str, float]) -> str:
    """The blocks of the page's best-scoring run, one a line."""
    found = tokens(page, scores)
    begin, end = best_run(_values(found, scores))
    if begin < end:  # a block is never cut, and short blocks at the edges of a marked main part belong to it
        belongs = lambda token: token.main or token.name.strip("/") not in BLOCK
        while begin > 0 and belongs(found[begin - 1]):
            begin -= 1
        while end < len(found) and belongs(found[end]):
            end += 1
    blocks, block = [], []
    for token in found[begin:end]:
        if token.name.strip("/") in BLOCK:
            blocks.append("".join(block))
            block = []
        elif token.name == "br":
            block.append(" ")
        elif not token.name and not token.aside:
            block.append(html.unescape(token.text))
    lines = (" ".join(text.split()) for text in [*blocks, "".join(block)])
    return "\n".join(line for line in lines if line)


def with_main_text(pages: DataFrame, page: str = "html", text: str = "text",
                   training_pages: int = TRAINING_PAGES) -> DataFrame:
    """`pages` with a column `text`: the main text of the whole `page`.

    The scores are learned from at most `training_pages` pages that mark their main part, picked by
    a hash of the page, so reruns agree. A null or empty page, or one without main text, has an
    empty text. An existing column named `text` is replaced, all other columns and repeated rows
    stay as they are.
    """
    labelled = distinct_texts(pages.filter(F.col(page).rlike(MAIN_MARKUP)).select(F.col(page).alias("page")), "page", training_pages)
    scores = learned_scores(row.page for row in labelled.toLocalIterator())

    @F.arrow_udf("string")
    def extracted(batch: pa.Array) -> pa.Array:
        return pa.array([main_text(x.as_py() or "", scores) for x in batch], pa.string())

    return pages.withColumn(text, extracted(F.col(page)))
