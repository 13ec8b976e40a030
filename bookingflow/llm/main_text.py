"""Main text of web pages from flat text blocks.

A page becomes a flat row of text blocks. Each block is judged by its own number of words
and link density, those of its neighbours, what kind of element it stands in, and how much
text stands outside of side elements. A decision tree trained on a small table of labelled
blocks does so; it runs as a Spark expression.

Class names hint at side text but don't prove it: themes and page builders name whole
articles ``widget`` or ``has-sidebar``. So they count as a degree, and a page whose text is
all under such names keeps it.
"""

from __future__ import annotations

import html
import re
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookingflow.llm.labelled_pages import LABELLED_PAGES

# Elements that stand in a line of text; all others end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that hold blocks and say what kind of blocks.
HOLDERS = frozenset("address article aside body div dl figure footer form header main menu nav ol section table ul".split())
UNSEEN = "script|style|noscript|template|iframe|textarea|select|title"
# Elements left out with what they hold, if they are closed. Left open, only their tag is.
LEFT_OUT = "svg|math|object|button"
SIDE_ELEMENTS = frozenset("nav footer aside menu".split())
# How surely an element holds side text: by its own kind, by a name that says so, by a name
# that articles have as well.
BY_KIND, BY_NAME, MAYBE = 3, 2, 1
SIDE_NAMES = {
    BY_NAME: r"ads?|advert\w*|aside|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|popup|promo\w*"
    r"|related|repl(?:y|ies)|sidebar|signup|sponsor\w*|subscri\w*",
    MAYBE: r"share|sharing|social|tags|toolbar|widgets?",
}
_SIDE_NAMES = {degree: re.compile(rf"(?:^|[^a-z])(?:{names})(?:[^a-z]|$)") for degree, names in SIDE_NAMES.items()}

_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<unseen>{UNSEEN})(?=[\s/>])(?:[^>]*>).*?(?:</(?P=unseen)\s*>|(?=<body\b)|\Z)"
    rf"|<(?P<end>/?)(?P<left_out>{LEFT_OUT})(?=[\s/>])(?P<attributes>(?:[^>=]++|=\s*(?:\"[^\"]*\"|'[^']*')|=)*+)>"
    r"|<(?P<close>/?)(?P<name>[a-zA-Z][a-zA-Z0-9:-]*)(?P<rest>(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)/?>|<[!?/][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)

BLOCK_FIELDS = ("text", "words", "linked", "side", "article", "elsewhere")
BLOCK = "struct<text: string, words: int, linked: int, side: int, article: int, elsewhere: int>"
# In training: blocks of so many words are sentences, and lengths that they are given.
SENTENCE, LENGTHS = 12, (1, 3, 12)
FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "elsewhere", "side", "article")


def _kind(name: str, attributes: str, within: tuple[int, int]) -> tuple[int, int]:
    """How surely blocks in an element stand aside, and whether they stand in an article."""
    side, article = within
    named = " ".join(_NAMES.findall(attributes)).lower() if attributes else ""
    if name in SIDE_ELEMENTS or name == "header" and not article:
        return BY_KIND, article
    own = 0 if name == "body" else next((degree for degree, names in _SIDE_NAMES.items() if names.search(named)), 0)
    if name == "form":  # some pages stand in a form as a whole
        own = BY_NAME
    if name == "main" and side < BY_KIND or name == "article" and side < BY_NAME:
        return own, 1
    return max(side, own), article


def _ends(tags: list[re.Match]) -> dict[int, int]:
    """The number of the end tag of each closed ``LEFT_OUT`` element, by that of its tag."""
    ends: dict[int, int] = {}
    started: dict[str, list[int]] = {name: [] for name in LEFT_OUT.split("|")}
    for i, m in enumerate(tags):
        if not m["left_out"]:
            continue
        name = m["left_out"].lower()
        if m["end"]:
            if started[name]:
                ends[started[name].pop()] = i
        elif name in ("svg", "math") and m["attributes"].endswith("/"):
            ends[i] = i
        else:
            if name == "button":  # buttons hold no buttons: the one before was left open
                started[name].clear()
            started[name].append(i)
    return ends


def text_blocks(page: str | None) -> list[tuple[str, int, int, int, int, int]]:
    """``(text, words, linked words, side, article, elsewhere)`` of each block in page order;
    ``elsewhere`` are the words without links that nothing marks as side text on the page.
    White space inside a block is one space, character references are decoded."""
    page = page or ""
    blocks, parts, linked, in_link = [], [], 0, False
    holders: list[tuple[str, tuple[int, int]]] = [("", (0, 0))]

    def text(raw: str) -> None:
        nonlocal linked
        if raw:
            parts.append(raw)
            linked += len(raw.split()) if in_link else 0

    def end() -> None:
        nonlocal linked
        whole = " ".join(html.unescape("".join(parts)).split())
        if whole:
            words = whole.count(" ") + 1
            blocks.append((whole, words, min(linked, words), *holders[-1][1]))
        parts.clear()
        linked = 0

    tags = list(_MARKUP.finditer(page))
    ends, at = _ends(tags), 0
    for i, m in enumerate(tags):
        if m.start() < at:  # in an element that is left out
            continue
        text(page[at : m.start()])
        at = tags[ends.get(i, i)].end()
        name = (m["name"] or "").lower()
        if not name:
            if m["unseen"] or m["left_out"]:
                end()
            continue
        if name == "a":
            in_link = not m["close"]
        elif name in ("br", "wbr"):
            parts.append(" " if name == "br" else "")
        if name in INLINE:
            continue
        end()
        in_link = False
        if name in HOLDERS:
            if not m["close"]:
                holders.append((name, _kind(name, m["rest"], holders[-1][1])))
            elif any(h == name for h, _ in holders):
                while holders.pop()[0] != name:
                    pass
    text(page[at:])
    end()
    elsewhere = sum(words - n for _, words, n, side, _ in blocks if side <= MAYBE)
    return [(*b, elsewhere) for b in blocks]


def _features(blocks: list[tuple]) -> list[tuple[float, ...]]:
    own = [(w, n / w, elsewhere, side, article) for _, w, n, side, article, elsewhere in blocks]
    padded = [(0, 0.0), *(b[:2] for b in own), (0, 0.0)]
    return [(*b[:2], *padded[i], *padded[i + 2], *b[2:]) for i, b in enumerate(own)]


def fit_tree(rows: list[tuple[float, ...]], labels: list[bool], depth: int = 5, least: int = 1):
    """A decision tree: a share of true labels, or ``(feature, threshold, low, high)``.

    Each split is the one with the least Gini impurity that leaves ``least`` rows or more on
    both sides; ties go to the later feature, which says more of a block's place."""
    share = sum(labels) / len(labels)
    if depth == 0 or share in (0.0, 1.0):
        return share
    best = None
    for feature in range(len(rows[0])):
        values = sorted({r[feature] for r in rows})
        for a, b in zip(values, values[1:]):
            middle, impurity = (a + b) / 2, 0.0
            parts = [k for r, k in zip(rows, labels) if r[feature] <= middle], [k for r, k in zip(rows, labels) if r[feature] > middle]
            if min(map(len, parts)) < least:
                continue
            for part in parts:
                impurity += sum(part) * (1 - sum(part) / len(part))
            if best is None or impurity <= best[0]:
                best = impurity, feature, middle
    if best is None:
        return share
    _, feature, middle = best
    sides = [[(r, k) for r, k in zip(rows, labels) if (r[feature] > middle) == high] for high in (False, True)]
    return feature, middle, *(fit_tree([r for r, _ in s], [k for _, k in s], depth - 1, least) for s in sides)


def labelled_blocks(pages: tuple[str, ...]) -> tuple[list[tuple[float, ...]], list[bool]]:
    """Features and labels of the blocks of labelled pages, where the text of a main block
    starts with ``+``. Every page counts again with its sentences several times as long, as
    a small table can't hold articles of the usual length."""
    rows, labels = [], []
    for page in pages:
        blocks = text_blocks(page)
        for times in LENGTHS:
            longer = [(text, words * (times if words >= SENTENCE else 1), *rest) for text, words, *rest in blocks]
            elsewhere = sum(words - linked for _, words, linked, side, *_ in longer if side <= MAYBE)
            rows += _features([(*b[:-1], elsewhere) for b in longer])
            labels += [b[0].startswith("+") for b in blocks]
    return rows, labels


@lru_cache
def trained_tree(pages: tuple[str, ...] = LABELLED_PAGES):
    return fit_tree(*labelled_blocks(pages), depth=7, least=3)


def _is_main(tree, features: dict[str, Column]) -> Column:
    """The tree as a Spark expression."""
    if not isinstance(tree, tuple):
        return F.lit(tree >= 0.5)
    feature, middle, low, high = tree
    return F.when(features[FEATURES[feature]] <= middle, _is_main(low, features)).otherwise(_is_main(high, features))


def main_text(docs: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html", tree=None) -> DataFrame:
    """``id``, ``url`` and ``text`` of every page: its main blocks in page order, one a
    line. Null, empty and text-free pages give an empty text; repeated rows stay."""
    tree = tree or trained_tree()

    def blocks(pages):
        import pandas as pd

        return pd.Series([[dict(zip(BLOCK_FIELDS, b)) for b in text_blocks(p)] for p in pages], dtype="object")

    def chosen(all_: Column) -> Column:
        def density(b: Column) -> Column:
            return F.coalesce(b["linked"] / b["words"], F.lit(0.0))

        def keep(b: Column, i: Column) -> Column:
            before, after = F.when(i > 0, F.get(all_, i - 1)), F.get(all_, i + 1)
            values = [b["words"], density(b), F.coalesce(before["words"], F.lit(0)), density(before), F.coalesce(after["words"], F.lit(0)), density(after), b["elsewhere"], b["side"], b["article"]]
            return _is_main(tree, dict(zip(FEATURES, values)))

        return F.array_join(F.transform(F.filter(all_, keep), lambda b: b["text"]), "\n")

    found = F.pandas_udf(blocks, f"array<{BLOCK}>")(F.col(html_column))
    with_blocks = docs.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), found.alias("blocks"))
    return with_blocks.select("id", "url", F.get(F.transform(F.array("blocks"), chosen), 0).alias("text"))
