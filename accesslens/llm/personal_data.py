"""Personal data in texts: patterns, and a character model that adds to them.

The patterns find e-mail and IP addresses, card and phone numbers in their
usual forms. A bidirectional LSTM with CRF transitions reads characters and
adds what is written in other forms: e-mail addresses with letters beyond
ASCII, IPv6 addresses, phone numbers without a plus, and card numbers with
other marks between their digits. It learns from a bounded sample of texts,
labelled by the patterns, and from made-up data of these forms set into them,
next to dates, prices and other numbers that are not personal.
"""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.llm import recurrent
from accesslens.llm.staging import first_by_hash

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, str]

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_ADDRESS = re.compile(r"[^\s@]+@[^\s@]+\.[^\W\d_]{2,}")
_CLUE = re.compile(r"[\d@]")

#: Texts of the sample in which spans are labelled and their characters, and windows and steps of the training.
SAMPLE_TEXTS = 3000
SAMPLE_CHARACTERS = 20_000
TRAINING_WINDOWS = 1500
TRAINING_STEPS = 240
#: Made-up spans and other numbers that are set into texts of the sample, with this many characters around each.
COMPOSED_TEXTS = 3000
AROUND = 80
#: Characters of a window, and how many at each end only give context.
WINDOW = 96
CONTEXT = 24
HIDDEN = 16
WINDOWS_AT_ONCE = 2048


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """(start, end, kind) of what the patterns find, by start and kind; the end is exclusive."""
    found: list[Span] = []
    last = 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            found.append((start, m.end(), "email"))
            last = m.end()
    found += [(*m.span(), "ip") for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := re.sub("[ -]", "", m[0])) <= 19 and _luhn(digits):
            found.append((*m.span(), "card"))
    found += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _digits(draw: np.random.Generator, pattern: str) -> str:
    """``pattern`` with a random digit for every #."""
    return re.sub("#", lambda _: str(draw.integers(10)), pattern)


def _made_up(draw: np.random.Generator, kind: str, words: list[str]) -> str:
    """Personal data of a kind in a form that the patterns miss."""
    pick = lambda options: options[draw.integers(len(options))]
    if kind == "email":
        name, host = [w.lower() for w in (pick(words), pick(words))]
        at = draw.integers(len(name))
        name = name[:at] + pick("äöüßéèñçøåłž") + name[at + 1 :]
        if draw.random() < 0.5:
            name, host = host, name
        return f"{name}{pick(['', '.' + pick(words).lower(), _digits(draw, '##')])}@{host}{pick(['', '-' + pick(words).lower()])}.{pick(['com', 'org', 'net', 'de', 'fr', 'es', 'info'])}"
    if kind == "ip":
        groups = [f"{draw.integers(1 << 16):x}" for _ in range(8)]
        if draw.random() < 0.7:
            a, b = sorted(draw.integers(1, 8, 2))
            return ":".join(groups[:a]) + "::" + ":".join(groups[b + 1 :])
        return ":".join(groups)
    if kind == "card":
        number = _digits(draw, pick("3456") + "#" * 14)
        number += next(str(d) for d in range(10) if _luhn(number + str(d)))
        return pick([".", "/", "_", " - ", "  "]).join(number[i : i + 4] for i in range(0, 16, 4))
    return _digits(draw, pick(["(0##) ###-####", "(###) ###-####", "###-###-####", "###.###.####", "0### #######", "0## ### ## ##", "0###/######", "00## ## ### ####", "0##-########"]))


def _impersonal(draw: np.random.Generator, words: list[str]) -> str:
    """A number or an @ that is no personal data."""
    forms = ["20##-0#-1#", "1#.0#.20##", "1#:2#:3#", "20##-0#-1# 1#:2#:3#", "#,###.##", "#.#.##", "1#.2#.3#.3##", "19##-20##", "########", "#" * 12, "# @ #.##", "###/###", "#.######", "@"]
    form = forms[draw.integers(len(forms))]
    return "@" + words[draw.integers(len(words))] if form == "@" else _digits(draw, form)


def compose(texts: list[str], count: int, seed: int) -> list[tuple[str, list[Span]]]:
    """``count`` excerpts of ``texts``, each with made-up personal data or another number set between two words, and its spans."""
    draw = np.random.default_rng(seed)
    words = sorted({w for t in texts for w in re.findall("[A-Za-z]{3,12}", t[:2000])}) or ["name"]
    out = []
    for _ in range(count):
        text = texts[draw.integers(len(texts))]
        at = text.find(" ", draw.integers(len(text) + 1)) + 1
        before, after = text[max(0, at - AROUND) : at], text[at : at + AROUND]
        kind = [*KINDS, ""][draw.integers(len(KINDS) + 1)]
        item = _made_up(draw, kind, words) if kind else _impersonal(draw, words)
        whole = before + item + ["", ".", ","][draw.integers(3)] + " " + after
        own = [(len(before), len(before) + len(item), kind)] if kind else []
        out.append((whole, [s for s in pattern_spans(whole) if not own or s[1] <= own[0][0] or s[0] >= own[0][1]] + own))
    return out


def _char_table() -> np.ndarray:
    """A class for each UTF-16 unit: printable ASCII by itself with letters in one case, the rest by kind."""
    table = np.full(1 << 16, 1, np.uint8)
    for i in range(1 << 16):
        c = chr(i)
        if 32 <= i < 127:
            table[i] = ord(c.lower()) - 32 + 4
        elif c.isalpha():
            table[i] = 2
        elif c.isspace():
            table[i] = 3
    return table


CHARS = _char_table()
CLASSES = 100


def _classes(text: str) -> np.ndarray:
    # One unit per code point: anything beyond the first plane counts as a symbol.
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    return CHARS[np.where(points < 1 << 16, points, 0)]


def _tiles(text: str) -> list[int]:
    """Starts of the overlapping windows whose middle holds a digit or an @.

    Every kind of personal data contains one of them, so each span has a part
    in such a middle. It may go on into the windows beside it.
    """
    step, starts, at = WINDOW - 2 * CONTEXT, [], 0
    while m := _CLUE.search(text, at):
        tile = m.start() // step
        starts.append(tile * step - CONTEXT)
        at = (tile + 1) * step
    return starts


def _window_classes(codes: np.ndarray, starts: list[int]) -> np.ndarray:
    padded = np.concatenate([np.zeros(CONTEXT, np.uint8), codes, np.zeros(WINDOW, np.uint8)])
    return np.stack([padded[s + CONTEXT : s + CONTEXT + WINDOW] for s in starts])


def _scores(p: recurrent.Params, windows: np.ndarray, keep: bool = False) -> tuple[np.ndarray, dict]:
    x = windows.T
    return recurrent.forward(p, {d: p[f"W{d}"][x] for d in "fb"}, (x > 0).astype(np.float32), keep)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis))


def _crf_gradient(scores: np.ndarray, links: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradient of the mean negative log-likelihood, by scores and by transitions."""
    steps, batch, n = scores.shape
    ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
    ahead[0] = scores[0]
    for t in range(1, steps):
        ahead[t] = scores[t] + _log_sum(ahead[t - 1][:, :, None] + links, 1)
    for t in range(steps - 2, -1, -1):
        behind[t] = _log_sum(links + (scores[t + 1] + behind[t + 1])[:, None, :], 2)
    total = _log_sum(ahead[-1], 1)[:, None]
    by_score = np.exp(ahead + behind - total)
    pairs = np.exp(ahead[:-1][..., None] + links + (scores[1:] + behind[1:])[:, :, None, :] - total[None, :, :, None])
    by_link = pairs.sum((0, 1))
    np.subtract.at(by_link, (labels[:-1].ravel(), labels[1:].ravel()), 1)
    by_score[np.arange(steps)[:, None], np.arange(batch), labels] -= 1
    return by_score.astype(np.float32) / batch, by_link.astype(np.float32) / batch


def _labelled_windows(texts: Iterable[tuple[str, list[Span]]], most: int) -> tuple[np.ndarray, np.ndarray]:
    """Characters and labels of up to ``most`` windows."""
    windows, labels, count = [], [], 0
    for text, spans in texts:
        marks = np.zeros(len(text) + CONTEXT + WINDOW, np.int64)
        for a, b, kind in spans:
            marks[a + CONTEXT : b + CONTEXT] = 1 + KINDS.index(kind)
        starts = _tiles(text)
        windows.append(_window_classes(_classes(text), starts))
        labels.append(np.stack([marks[s + CONTEXT : s + CONTEXT + WINDOW] for s in starts]))
        if (count := count + len(starts)) >= most:
            break
    return np.concatenate(windows)[:most], np.concatenate(labels)[:most]


def train(texts: list[str]) -> recurrent.Params | None:
    """Fit the character model to ``texts`` with their pattern spans and made-up ones; None if no text has a digit or an @."""
    texts = [t for t in texts if _CLUE.search(t)]
    if not texts:
        return None
    found = [_labelled_windows(((t, pattern_spans(t)) for t in texts), TRAINING_WINDOWS)]
    found.append(_labelled_windows(compose(texts, COMPOSED_TEXTS, seed=5), 4 * COMPOSED_TEXTS))
    x, y = (np.concatenate(part) for part in zip(*found))
    p = recurrent.initial(CLASSES, HIDDEN, len(KINDS) + 1)
    p["links"] = np.zeros((len(KINDS) + 1,) * 2, np.float32)
    steps, rng = recurrent.Adam(0.02), np.random.default_rng(3)
    for _ in range(TRAINING_STEPS):
        some = rng.choice(len(x), min(64, len(x)), replace=False)
        scores, kept = _scores(p, x[some], keep=True)
        by_score, by_link = _crf_gradient(scores, p["links"], y[some].T)
        grads, inputs = recurrent.backward(p, kept, by_score)
        for d in "fb":
            grads[f"W{d}"] = np.zeros_like(p[f"W{d}"])
            np.add.at(grads[f"W{d}"], x[some].T, inputs[d])
        steps.step(p, grads | {"links": by_link})
    return p


def _decode(scores: np.ndarray, links: np.ndarray) -> np.ndarray:
    """The best label sequence of each window (batch, time)."""
    steps, batch, _ = scores.shape
    best, back = scores[0], []
    for t in range(1, steps):
        paths = best[:, :, None] + links
        back.append(paths.argmax(1))
        best = paths.max(1) + scores[t]
    out = np.empty((batch, steps), np.int64)
    out[:, -1] = best.argmax(1)
    for t in range(steps - 2, -1, -1):
        out[:, t] = back[t][np.arange(batch), out[:, t + 1]]
    return out


def _model_spans(p: recurrent.Params, texts: list[str]) -> Iterator[list[Span]]:
    """Spans of each text from the windows' middles, which do not overlap.

    While a span reaches the edge of a middle, the windows beyond it are read
    as well, twice as many each time.
    """
    step, ahead = WINDOW - 2 * CONTEXT, 1
    codes = [_classes(t) for t in texts]
    middles: list[dict[int, np.ndarray]] = [{} for _ in texts]
    wanted = {i: s for i, t in enumerate(texts) if (s := _tiles(t))}
    while wanted:
        x = np.concatenate([_window_classes(codes[i], s) for i, s in wanted.items()])
        labels = np.concatenate([_decode(_scores(p, x[k : k + WINDOWS_AT_ONCE])[0], p["links"]) for k in range(0, len(x), WINDOWS_AT_ONCE)])
        for (i, s), marks in zip([(i, s) for i, starts in wanted.items() for s in starts], labels):
            middles[i][s] = marks[CONTEXT : WINDOW - CONTEXT]
        beyond = {}
        for i, starts in wanted.items():
            more = set()
            for s in starts:
                for edge, way in ((0, -step), (-1, step)):
                    if middles[i][s][edge] and s + way not in middles[i]:
                        more |= {s + way * k for k in range(1, ahead + 1)}
            if more := sorted(s for s in more - middles[i].keys() if -CONTEXT <= s < len(texts[i]) - CONTEXT):
                beyond[i] = more
        wanted, ahead = beyond, 2 * ahead
    for text, found in zip(texts, middles):
        spans: list[Span] = []
        for s, middle in sorted(found.items(), key=lambda x: x[0]):
            edges = np.flatnonzero(np.diff(middle, prepend=0, append=0))
            for a, b in zip(edges, edges[1:]):
                if not middle[a]:
                    continue
                start, end, kind = s + CONTEXT + int(a), min(len(text), s + CONTEXT + int(b)), KINDS[middle[a] - 1]
                if spans and spans[-1][1] == start and spans[-1][2] == kind:
                    start = spans.pop()[0]  # continues across windows
                spans.append((start, end, kind))
        whole = {(*_whole_address(text, a, b), kind) if kind == "email" else (a, b, kind) for a, b, kind in spans}
        yield sorted(s for s in whole if _plausible(text, *s))


def _whole_address(text: str, start: int, end: int) -> tuple[int, int]:
    """An e-mail address up to the ends of its name and host, if the model saw only a part of it."""
    while start and (text[start - 1].isalnum() or text[start - 1] in "._%+-"):
        start -= 1
    while end < len(text) and (text[end].isalnum() or text[end] in ".-" and text[end + 1 : end + 2].isalnum()):
        end += 1
    return start, end


def _plausible(text: str, start: int, end: int, kind: str) -> bool:
    """Whether a span that only the model sees has the substance of its kind and is no part of something longer."""
    found = text[start:end]
    if kind == "email":
        return _ADDRESS.fullmatch(found) is not None
    if text[max(0, start - 1) : start].isalnum() or text[end : end + 1].isalnum():
        return False
    if kind == "ip":
        try:
            ipaddress.ip_address(found)
            return True
        except ValueError:
            return False
    number = "".join(c for c in found if c in "0123456789")
    if kind == "card":
        return 12 <= len(number) <= 19 and _luhn(number)
    return 9 <= len(number) <= 15


def _adds(text: str, span: Span, base: list[Span]) -> bool:
    """Whether a span has a letter or digit that no base span covers."""
    at = span[0]
    for start, end, _ in [*(b for b in base if span[0] < b[1] and b[0] < span[1]), (span[1], span[1], "")]:
        if any(map(str.isalnum, text[at:start])):
            return True
        at = max(at, end)
    return False


def find_spans(p: recurrent.Params | None, texts: list[str]) -> Iterator[tuple[list[Span], list[Span]]]:
    """For each text the pattern spans, and those with the model's additions.
    An addition that overlaps pattern spans stays if it has letters or digits beyond them."""
    added = _model_spans(p, texts) if p else ([] for _ in texts)
    for text, more in zip(texts, added):
        base = pattern_spans(text) if _CLUE.search(text) else []
        new = [s for s in more if _adds(text, s, base)]
        yield base, sorted(base + new, key=lambda s: (s[0], KINDS.index(s[2])))


def fit_personal_data(docs: DataFrame) -> recurrent.Params | None:
    """Train on the first ``SAMPLE_TEXTS`` texts with a digit or an @, in the order of a hash.

    Of each text, the sample has at most ``SAMPLE_CHARACTERS``.
    """
    starts = docs.select(F.substring("text", 1, SAMPLE_CHARACTERS).alias("text")).filter(F.col("text").rlike("[0-9@]"))
    return train(first_by_hash(starts, "text", SAMPLE_TEXTS))


def personal_data(text: Column, model: recurrent.Params | None) -> Column:
    """struct(base, spans) of a text column: arrays of struct(start, end, kind).

    ``base`` has what the patterns find, ``spans`` also what the model adds.
    Positions count code points, and the whole text is searched. A null or
    empty text has none.
    """
    span = "array<struct<start: int, end: int, kind: string>>"
    arrow = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
    context = {"model": model}

    @F.arrow_udf(f"base {span}, spans {span}")
    def search(texts: pa.Array) -> pa.Array:
        found = []
        for k in range(0, len(texts), 256):
            found += find_spans(context["model"], [t or "" for t in texts.slice(k, 256).to_pylist()])
        rows = [[[dict(zip(("start", "end", "kind"), s)) for s in side] for side in pair] for pair in found]
        return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], arrow) for i in (0, 1)], ["base", "spans"])

    return search(text)
