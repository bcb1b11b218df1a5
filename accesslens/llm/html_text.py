"""Main text of web pages by a recurrent block labeller.

A page is cut into blocks, the runs of text between block-level tags. Each
block becomes a vector of its tag path (with class, id and role words) and of
its own words, both hashed. A bidirectional LSTM reads the blocks in page
order and decides for each, in the context of all others, whether it belongs
to the article.

Pages carry no labels, so training pages are composed: texts from a bounded
sample of pages are laid out anew under markup of known purpose.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.llm import recurrent
from accesslens.llm.staging import first_by_hash

#: Elements that begin and end a block.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html label legend li main menu nav ol option p pre section select summary table tbody td "
    "tfoot th thead tr ul".split()
)
#: Elements without an end tag.
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never shown as text.
HIDDEN_TAGS = "script|style|noscript|template|svg|textarea|title|iframe|object|canvas"
#: Elements that an open element of the same group ends: a new p ends an open p.
SELF_CLOSING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

PATH_BUCKETS = 512
WORD_BUCKETS = 32
FEATURES = PATH_BUCKETS + WORD_BUCKETS + 5
HIDDEN = 16
#: Pages sampled for training texts, pages composed from them, and training steps.
SAMPLE_PAGES = 400
COMPOSED_PAGES = 1000
TRAINING_STEPS = 400

#: Class and id words for each purpose, as sites commonly use them.
ARTICLE_NAMES = "article content main post entry story body text page-content post-body entry-content article-body".split()
OTHER_NAMES = {
    "menu": "menu nav navbar navigation breadcrumb tabs toolbar topbar links".split(),
    "header": "header masthead site-header branding logo top".split(),
    "footer": "footer site-footer copyright legal bottom colophon".split(),
    "sidebar": "sidebar aside widget related recommended trending popular more-stories tags share social".split(),
    "notice": "notice cookie cookies consent banner alert gdpr popup modal newsletter subscribe paywall".split(),
    "advert": "ad ads advert advertisement sponsored promo sponsor adsense".split(),
    "form": "form search login signup contact-form search-box".split(),
    "comments": "comment comments discussion replies disqus respond comment-list".split(),
}
#: Elements that sites use for each purpose.
OTHER_TAGS = {
    "menu": ["nav", "div", "ul", "menu"], "header": ["header", "div"], "footer": ["footer", "div"], "sidebar": ["aside", "div", "section"],
    "notice": ["div", "aside", "section", "dialog"], "advert": ["div", "aside", "section"], "form": ["form"], "comments": ["section", "div", "ol"],
}

#: Quotes only matter after an equals sign; elsewhere in a tag they are stray. No part is tried twice, so broken tags cost no more than others.
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg(?=[\s/])(?:[^>\"'/]|/(?!>)|\"[^\"]*\"|'[^']*')*+/>|<({HIDDEN_TAGS})(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:\"[^\"]*\"|'[^']*')|[^>])*+)>|<[!?/][^>]*>|<[a-zA-Z/!?][^>]*\Z",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_NOT_DISPLAYED = re.compile(r"(?:^|;)\s*display\s*:\s*none\b")


@dataclass
class Block:
    """A run of text, the hash buckets of the words of its whole tag path, and the share of it inside links."""

    text: str
    path: frozenset[int]
    linked: float


def _bucket(word: str, buckets: int) -> int:
    return zlib.crc32(word.encode("utf-8", "surrogatepass")) % buckets


@lru_cache(1 << 14)
def _path_buckets(words: tuple[str, ...]) -> frozenset[int]:
    """The buckets of path words and of their parts."""
    return frozenset(_bucket(part, PATH_BUCKETS) for w in words for part in {w, *re.split(r"[-_\d]+", w)} - {""})


@lru_cache(1 << 12)
def _path_vector(path: frozenset[int]) -> np.ndarray:
    out = np.zeros(PATH_BUCKETS, np.float32)
    out[list(path)] = 1
    return out


def blocks(html: str) -> list[Block]:
    """The page's text blocks in order, character references decoded and white space collapsed."""
    found: list[Block] = []
    stack: list[tuple[str, frozenset[int], bool]] = []  # (tag, buckets of its path words, whether it is hidden)
    places: dict[str, list[int]] = {}  # where the open elements of each name are in the stack
    around: dict[int, int] = {}  # how many open elements have each bucket
    parts: list[str] = []
    links = linked = hidden = at = 0

    def flush() -> None:
        nonlocal linked
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                found.append(Block(text, frozenset(around), min(1.0, linked / len(text))))
            parts.clear()
        linked = 0

    def take(text: str) -> None:
        nonlocal linked
        if text and not hidden:
            parts.append(text)
            linked += len(text) if links else 0

    for m in _TOKEN.finditer(html):
        take(html[at : m.start()])
        at = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        if tag in BLOCK_TAGS:
            flush()
        elif tag == "br":
            take(" ")
        if tag in VOID_TAGS or m[4].endswith("/") and tag not in BLOCK_TAGS:
            continue
        if m[2]:
            # An end tag ends the nearest open element of that name, and what is open inside it.
            end = places[tag][-1] if places.get(tag) else len(stack)
        else:
            end = len(stack) - bool(stack and stack[-1][0] in SELF_CLOSING.get(tag, ()))
        while len(stack) > end:
            name, buckets, concealed = stack.pop()
            places[name].pop()
            links -= name == "a"
            hidden -= concealed
            for k in buckets:
                around[k] -= 1
                if not around[k]:
                    del around[k]
        if not m[2]:
            given = {name.lower(): (a or b or c).lower() for name, a, b, c in _ATTRIBUTE.findall(m[4])} if m[4] else {}
            names = " ".join(given.get(k, "") for k in ("class", "id", "role")).split() if given else []
            concealed = "hidden" in given or bool(_NOT_DISPLAYED.search(given.get("style", "")))
            buckets = _path_buckets((tag, *names))
            places.setdefault(tag, []).append(len(stack))
            stack.append((tag, buckets, concealed))
            links += tag == "a"
            hidden += concealed
            for k in buckets:
                around[k] = around.get(k, 0) + 1
    take(html[at:])
    flush()
    return found


def _vectors(page: list[Block], known: dict[str, int]) -> np.ndarray:
    """One row per block; ``known`` remembers the buckets of words."""
    out = np.zeros((len(page), FEATURES), np.float32)
    for row, b in zip(out, page):
        row[:PATH_BUCKETS] = _path_vector(b.path)
        words = b.text.lower().split()
        for w in words:
            if w not in known:
                known[w] = _bucket(w, WORD_BUCKETS)
        counts = np.bincount([known[w] for w in words], minlength=WORD_BUCKETS)
        row[PATH_BUCKETS:-5] = counts / np.sqrt((counts**2).sum())
        row[-5:] = (np.log1p(len(words)) / 4, b.linked, b.text[-1] in ".!?:\"'”»", len(words) < 6, 1)
    return out


def _batch(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    steps = max(map(len, pages))
    x, mask = np.zeros((steps, len(pages), FEATURES), np.float32), np.zeros((steps, len(pages)), np.float32)
    for i, p in enumerate(pages):
        x[: len(p), i], mask[: len(p), i] = p, 1
    return x, mask


def _scores(p: recurrent.Params, x: np.ndarray, mask: np.ndarray, keep: bool = False) -> tuple[np.ndarray, dict]:
    return recurrent.forward(p, {d: x @ p[f"W{d}"] for d in "fb"}, mask, keep)


def _compose(texts: list[str], rng: np.random.Generator) -> tuple[list[Block], list[int]]:
    """A page of known purpose: an article between other parts, in varying markup."""
    page: list[tuple[str, tuple[str, ...], float]] = []  # text, path words and share inside links
    labels: list[int] = []
    outer = ("html", "body", *(("div", str(rng.choice(["wrapper", "container", "page", "site"]))) if rng.random() < 0.5 else ()))
    pick = lambda options: str(options[rng.integers(len(options))])
    words = lambda n: " ".join(pick(texts).split()[:n]) or "x"
    # Some sites have generated names that tell nothing, and some lay everything out in a table.
    telling, table = rng.random() < 0.65, rng.random() < 0.2
    letters = list("abcdefghijklmnopqrstuvwxyz0123456789")
    name = lambda options: pick(options) if telling else pick(["css-", "sc-", "_", "x"]) + "".join(rng.choice(letters, 4))
    if table:
        outer = (*outer, "table", "tr", "td")

    def other(kind: str, around: tuple[str, ...]) -> None:
        tag = pick(OTHER_TAGS[kind]) if telling else OTHER_TAGS[kind][0]
        named = tag in ("div", "section", "ul", "ol", "dialog") or rng.random() < 0.4
        path = (*around, tag, *((name(OTHER_NAMES[kind]),) if named else ()))
        many = kind in ("menu", "comments", "sidebar")
        for _ in range(int(rng.integers(2, 8)) if many else int(rng.integers(1, 3))):
            long = kind in ("comments", "notice", "advert") and rng.random() < 0.7
            inner = pick(["ul li a", "li a", "a"] if kind == "menu" else ["p", "div", "", "li", "h3", "label"]).split()
            page.append((words(60 if long else int(rng.integers(1, 9))), (*path, *inner), float(kind == "menu" or kind == "sidebar" and rng.random() < 0.7)))
            labels.append(0)

    known = lambda *kinds: [k for k in kinds if rng.random() < 0.5 and (telling or k not in ("notice", "advert", "comments"))]
    before, after = known("notice", "header", "menu", "advert", "form"), known("sidebar", "comments", "form", "advert", "notice", "menu", "footer")
    for kind in before:
        other(kind, outer)
    tag = pick(["article", "main", "div", "section", "div"])
    named = tag in ("div", "section") or rng.random() < 0.3
    inside = (*outer, *(("main",) if rng.random() < 0.3 else ()), tag, *((name(ARTICLE_NAMES),) if named else ()))
    page.append((words(12), (*inside, *(("header",) if rng.random() < 0.15 else ()), pick(["h1", "h2"])), 0.0))
    labels.append(1)
    for _ in range(int(rng.integers(1, 14))):
        if telling and rng.random() < 0.12:
            other(pick(["advert", "sidebar", "notice"]), inside)
        leaf = pick(["p", "p", "p", "p", "p", "h2", "h3", "li", "blockquote", "pre", "td", "div"])
        page.append((words(int(rng.integers(1, 9)) if leaf[0] == "h" or rng.random() < 0.2 else 400), (*inside, leaf), 0.0))
        labels.append(1)
    for kind in after:
        other(kind, outer)
    # Inline elements and names of no meaning occur anywhere.
    found = []
    for text, path, linked in page:
        if rng.random() < 0.4:
            path = (*path, pick(["b", "i", "span", "strong", "em", "p", "div", "font", words(1).lower()]))
        found.append(Block(text, _path_buckets(path), linked))
    return found, labels


def train(pages: list[str]) -> recurrent.Params | None:
    """Fit the labeller on pages composed from the texts of ``pages``; None without any text."""
    texts = [b.text for html in pages for b in blocks(html)]
    if not texts:
        return None
    rng = np.random.default_rng(11)
    composed = [_compose(texts, rng) for _ in range(COMPOSED_PAGES)]
    known: dict[str, int] = {}
    data = [(_vectors(page, known), np.array(labels)) for page, labels in composed]
    p, steps = recurrent.initial(FEATURES, HIDDEN, 1), recurrent.Adam(0.02)
    for _ in range(TRAINING_STEPS):
        some = [data[i] for i in rng.choice(len(data), 32, replace=False)]
        x, mask = _batch([v for v, _ in some])
        x[..., PATH_BUCKETS:-5] *= rng.random((*mask.shape, 1)) < 0.5  # so that odd wording alone decides nothing
        wanted = np.zeros(mask.shape, np.float32)
        for i, (_, labels) in enumerate(some):
            wanted[: len(labels), i] = labels
        scores, kept = _scores(p, x, mask, keep=True)
        error = ((1 / (1 + np.exp(-scores[..., 0])) - wanted) * mask / mask.sum())[..., None].astype(np.float32)
        grads, inputs = recurrent.backward(p, kept, error)
        for d in "fb":
            grads[f"W{d}"] = np.tensordot(x, inputs[d], ((0, 1), (0, 1)))
        steps.step(p, grads)
    return p


def main_texts(p: recurrent.Params | None, pages: list[str]) -> list[str]:
    """The article text of each page: its blocks joined by an empty line."""
    cut = [blocks(html) for html in pages]
    out, known = [""] * len(pages), {}
    order = sorted((i for i, page in enumerate(cut) if page and p), key=lambda i: len(cut[i]))
    while order:  # pages of like length together, and a long one by itself
        size = max(1, min(128, 20_000 // len(cut[order[-1]])))
        some, order = order[-size:], order[:-size]
        scores, _ = _scores(p, *_batch([_vectors(cut[i], known) for i in some]))
        for k, i in enumerate(some):
            out[i] = "\n\n".join(b.text for b, s in zip(cut[i], scores[:, k, 0]) if s > 0)
    return out


def fit_pages(pages: DataFrame) -> recurrent.Params | None:
    """Train on the texts of ``SAMPLE_PAGES`` different pages, the first ones in the order of a hash of the page."""
    return train(first_by_hash(pages, "html", SAMPLE_PAGES))


def main_text(html: Column, model: recurrent.Params | None) -> Column:
    """The article text of a column of pages, without menus, headers, footers,
    sidebars, notices, adverts, forms and comments.

    Blocks keep their order and are joined by an empty line; white space in a
    block is a single space. A null or empty page, or one without an article,
    gives an empty text. Cut-off markup at the end of a page is ignored.
    """
    context = {"model": model}

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        found: list[str] = []
        for k in range(0, len(pages), 256):
            found += main_texts(context["model"], [h or "" for h in pages.slice(k, 256).to_pylist()])
        return pa.array(found, pa.string())

    return extract(html)
