"""Main text of web pages: flat text blocks, kept or dropped by a decision tree.

A page is cut into blocks of text at its block-level tags. Each block is described by its
word count and link density, by those of the blocks before and after it, and by the kind of
region it stands in. A tree grown on the small labelled table below decides which blocks
belong to the article.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<rest>(?:[^>"']|"[^"]*+"|'[^']*+')*+)>
      | <[/!?][^>]*+(?:>|\Z)
      | <(?=[a-zA-Z])[^>]*+(?:>|\Z)""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""(class|id|role|hidden|style)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.IGNORECASE)

# Elements whose content is never read as text.
_UNREAD = {"script", "style", "head", "noscript", "template", "iframe", "svg", "select", "textarea", "button", "math", "object", "canvas", "audio", "video", "title"}
_INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
    "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
# Elements that give the region of what they hold.
_REGIONS = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "figcaption", "fieldset", "article", "main", "section", "div", "ul", "ol", "table"}
_OUTSIDE = {"nav", "header", "footer", "aside", "menu", "dialog"}
# Names of a region outside the article, such as "site-header" or "comments-list". A name that only
# tells what a page has or does, such as "has-sidebar" or "header-fixed", is none.
_OUTSIDE_NAME = re.compile(
    r"""(?:^|\s)(?!(?:has|with|no|is|without)[-_])(?:[\w-]*[-_])?(?:ad|ads|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|header|footer|side-?bar|aside|cookies?|consent|notice|gdpr
    |popup|modal|overlay|comments?|disqus|repl(?:y|ies)|respond|share|sharing|social|related|recommend\w*|newsletter|subscribe|signup|login
    |breadcrumbs?|pagination|pager|widget|copyright|hidden|search|toolbar|navigation|complementary|contentinfo)
    (?:[-_](?:area|bar|block|box|container|inner|links?|list|section|wrap(?:per)?|\d+))*(?=\s|$)|display:\s*none""",
    re.IGNORECASE | re.VERBOSE,
)
_PLAIN, _ARTICLE, _OUT, _FORM = 0, 1, 2, 3

# Made-up pages as runs of blocks: words, words inside links, region, belongs to the article.
_LABELLED_PAGES = [
    [(1, 1, 2, 0), (1, 1, 2, 0), (9, 0, 2, 0), (8, 0, 1, 1), (120, 0, 1, 1), (60, 2, 1, 1), (2, 0, 1, 1), (12, 0, 2, 0)],
    [(4, 4, 2, 0), (6, 0, 1, 1), (1, 0, 1, 1), (35, 0, 1, 1), (3, 3, 1, 1), (20, 0, 2, 0), (40, 3, 2, 0)],
    [(3, 3, 0, 0), (2, 2, 0, 0), (4, 4, 0, 0), (7, 0, 0, 1), (90, 1, 0, 1), (45, 0, 0, 1), (70, 4, 0, 1), (3, 3, 0, 0), (2, 2, 0, 0)],
    [(2, 2, 0, 0), (5, 5, 0, 0), (30, 0, 0, 1), (6, 0, 0, 1), (25, 0, 0, 1), (4, 4, 0, 0), (8, 7, 0, 0)],
    [(3, 3, 0, 0), (20, 2, 0, 1), (10, 5, 0, 1), (110, 11, 0, 1), (6, 3, 0, 1), (40, 18, 0, 1), (4, 4, 0, 0)],
    [(2, 2, 0, 0), (5, 5, 0, 0), (14, 4, 0, 1), (60, 30, 0, 1), (8, 1, 0, 1), (25, 8, 0, 1), (12, 12, 0, 0), (9, 8, 0, 0)],
    [(80, 0, 2, 0), (10, 0, 1, 1), (200, 5, 1, 1), (55, 0, 2, 0), (150, 0, 1, 1), (65, 1, 2, 0), (30, 0, 2, 0)],
    [(5, 0, 1, 1)],
    [(12, 0, 0, 1)],
    [(2, 0, 0, 1), (3, 0, 0, 1)],
    [(6, 6, 0, 0), (5, 5, 0, 0), (7, 7, 0, 0)],
    [(300, 0, 2, 0), (2, 2, 2, 0)],
    # Forms: some hold a few fields, some the whole page.
    [(6, 0, 1, 1), (70, 2, 1, 1), (3, 0, 3, 0), (12, 0, 3, 0), (2, 0, 3, 0), (1, 0, 3, 0)],
    [(80, 3, 0, 1), (2, 0, 3, 0), (9, 1, 3, 0), (2, 0, 3, 0)],
    [(2, 2, 3, 0), (3, 3, 3, 0), (5, 0, 3, 1), (60, 2, 3, 1), (2, 0, 3, 1), (45, 5, 3, 1), (30, 0, 3, 1), (4, 4, 3, 0), (3, 3, 3, 0)],
    [(3, 3, 3, 0), (8, 0, 3, 1), (150, 9, 3, 1), (25, 0, 3, 1), (90, 0, 3, 1), (7, 7, 3, 0)],
    [(4, 0, 3, 0), (3, 0, 3, 0), (14, 0, 3, 0), (2, 0, 3, 0)],
]


def text_blocks(page: str) -> list[tuple[str, float, int]]:
    """(text, share of words inside links, region) of a page's blocks in page order."""
    blocks: list[tuple[str, float, int]] = []
    parts: list[tuple[str, bool]] = []
    open_regions: list[tuple[str, int]] = []
    region, in_link, at = _PLAIN, False, 0

    def end_block() -> None:
        text = " ".join(html.unescape("".join(part for part, _ in parts)).split())
        if text:
            linked = sum(len(part.split()) for part, link in parts if link)
            blocks.append((text, min(1.0, linked / len(text.split())), region))
        parts.clear()

    while True:
        match = _TOKEN.search(page, at)
        text = page[at : match.start() if match else len(page)]
        if text:
            parts.append((text, in_link))
        if not match:
            break
        at, tag, closes = match.end(), (match["tag"] or "").lower(), bool(match["close"])
        if not tag:
            continue
        if tag in _UNREAD:
            if not closes and not match["rest"].endswith("/"):
                # An unclosed head ends where the body begins, other elements with the page.
                ends = r"</head\s*>|(?=<body[\s>])" if tag == "head" else rf"</{re.escape(tag)}\s*>"
                end = re.compile(ends, re.IGNORECASE).search(page, at)
                at = end.end() if end else len(page)
            continue
        if tag == "a":
            in_link = not closes
        if tag == "br":
            parts.append((" ", in_link))
        if tag in _INLINE:
            continue
        end_block()
        in_link = False
        if tag not in _REGIONS:
            continue
        if not closes:
            named = " ".join((a[2] or a[1]).strip("\"'") for a in _ATTRIBUTE.finditer(match["rest"]))
            if tag in _OUTSIDE or _OUTSIDE_NAME.search(named):
                region = _OUT
            elif tag == "main" or (tag == "article" and region != _OUT):
                region = _ARTICLE
            elif tag in ("form", "fieldset") and region != _OUT:
                region = _FORM
            open_regions.append((tag, region))
        elif any(name == tag for name, _ in open_regions):
            while open_regions.pop()[0] != tag:
                pass
            region = open_regions[-1][1] if open_regions else _PLAIN
    end_block()
    return blocks


def block_features(words: np.ndarray, links: np.ndarray, regions: np.ndarray) -> np.ndarray:
    """Word count and link density of each block, the one before and the one after; region flags."""
    own = np.stack([words, links], axis=1).astype(float)
    edge = np.zeros((1, 2))
    flags = np.stack([regions == _ARTICLE, regions == _OUT, regions == _FORM], axis=1)
    return np.concatenate([np.concatenate([edge, own[:-1]]), own, np.concatenate([own[1:], edge]), flags], axis=1)


def grow_tree(features: np.ndarray, labels: np.ndarray, depth: int = 5):
    """A decision tree by Gini impurity: (feature, threshold, at most, above), or a leaf's label."""
    if depth == 0 or labels.min() == labels.max():
        return bool(labels.mean() >= 0.5)
    best = (np.inf, 0, 0.0)
    for feature in range(features.shape[1]):
        values = np.unique(features[:, feature])
        for threshold in (values[1:] + values[:-1]) / 2:
            low = features[:, feature] <= threshold
            impurity = sum(s.sum() * (1 - s.mean()) for s in (labels[low], labels[~low]) if len(s))
            best = min(best, (impurity, feature, threshold))
    if best[0] == np.inf:
        return bool(labels.mean() >= 0.5)
    _, feature, threshold = best
    low = features[:, feature] <= threshold
    return feature, threshold, grow_tree(features[low], labels[low], depth - 1), grow_tree(features[~low], labels[~low], depth - 1)


def labelled_tree():
    """The tree grown on the labelled pages above."""
    features, labels = [], []
    for page in _LABELLED_PAGES:
        words, linked, regions, keep = map(np.array, zip(*page))
        features.append(block_features(words, linked / words, regions))
        labels.append(keep)
    return grow_tree(np.concatenate(features), np.concatenate(labels))


def _decide(tree, features: np.ndarray) -> bool:
    while isinstance(tree, tuple):
        feature, threshold, low, high = tree
        tree = low if features[feature] <= threshold else high
    return tree


def main_text(page: str | None, tree) -> str:
    """The article of one page: its kept blocks, joined by spaces."""
    blocks = text_blocks(page or "")
    if not blocks:
        return ""
    texts, links, regions = zip(*blocks)
    words = np.array([len(t.split()) for t in texts])
    features = block_features(words, np.array(links), np.array(regions))
    return " ".join(t for t, f in zip(texts, features) if _decide(tree, f))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every row of ``pages`` (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``url``, ``text`` and ``n_chars``. Character references are decoded and
    white space within a block becomes one space. Null, empty or text-free pages give an
    empty text. Broken markup is read as far as it goes: an unclosed region lasts until an
    outer one closes.
    """
    tree = labelled_tree()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["text"] = [main_text(page, tree) for page in batch.pop("html")]
            batch["n_chars"] = batch["text"].str.len().astype("int64")
            yield batch

    # As text, an id survives pandas even where others are null.
    rows = pages.select(F.col("page_id").cast("string"), F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInPandas(run, "page_id string, url string, text string, n_chars long").withColumn(
        "page_id", F.col("page_id").cast("long")
    )
