"""Stretches of text that repeat themselves: the same words over and over.

A run is a stretch of consecutive words with a period: words that far apart are
equal. Runs are found through suffix trees. Every run holds a Lyndon word as
long as its period, and the longest Lyndon word that starts at a place follows
from the order of the suffixes. Each of these is extended to both sides as far
as the period holds. How far that is, is the depth at which two suffixes part in
the tree of the words or, to the left, of the reversed words.

A word of a run repeats in it as often as the period does. So a text is first
cut at words that are too rare, and trees are built of what is left.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.llm.word_coder import even_slices

LEAST_WORDS = 6
LEAST_REPEATS = 4


class _SuffixTree:
    """Ukkonen's suffix tree of a list of symbols above 0, with an end symbol 0 added."""

    def __init__(self, symbols: list[int]) -> None:
        text = [*symbols, 0]
        open_end = len(text)
        self.children: list[dict[int, int] | None] = [{}]  # of inner nodes, by the first symbol of their edges
        self.begin, self.end, self.suffix = [0], [0], [-1]
        children, begin, end, suffix, link = self.children, self.begin, self.end, self.suffix, [0]
        node = edge = length = waiting = 0
        for at, symbol in enumerate(text):
            waiting += 1
            unlinked = 0
            while waiting:
                if not length:
                    edge = at
                first = text[edge]
                child = children[node].get(first)
                if child is None:
                    children[node][first] = len(begin)
                    parent = node
                else:
                    size = end[child] - begin[child]
                    if length >= size:
                        node, edge, length = child, edge + size, length - size
                        continue
                    middle = begin[child] + length
                    if text[middle] == symbol:
                        if unlinked:
                            link[unlinked] = node
                        length += 1
                        break
                    parent = len(begin)
                    children[node][first] = parent
                    children.append({text[middle]: child, symbol: parent + 1})
                    begin.append(begin[child])
                    end.append(middle)
                    suffix.append(-1)
                    link.append(0)
                    begin[child] = middle
                children.append(None)
                begin.append(at)
                end.append(open_end)
                suffix.append(at - waiting + 1)
                link.append(0)
                if unlinked:
                    link[unlinked] = parent
                unlinked = parent
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = at - waiting + 1

    def tour(self, descending: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes in the order of an Euler tour, and the depth of the node between each and the one before.

        Children come in the order of their symbols, or the other way round; the end symbol is always first.
        """
        order = (lambda symbol: symbol and -symbol) if not descending else (lambda symbol: symbol or len(self.begin) ** 2)
        waiting, suffixes, depths, turn = [(0, 0, True)], [], [], 0
        while waiting:
            node, depth, first = waiting.pop()
            if not first:
                turn = depth
            children = self.children[node]
            if children is None:
                suffixes.append(self.suffix[node])
                depths.append(turn)
                continue
            depth += self.end[node] - self.begin[node]
            # The last one pushed is visited first.
            ranked = sorted(children, key=order)
            waiting += [(children[symbol], depth, False) for symbol in ranked[:-1]]
            waiting.append((children[ranked[-1]], depth, True))
        return np.array(suffixes), np.array(depths)


class _Extensions:
    """How many symbols two suffixes share, in constant time: the least depth between them on a tour."""

    def __init__(self, suffixes: np.ndarray, depths: np.ndarray) -> None:
        self.rank = np.empty(len(suffixes), np.int64)
        self.rank[suffixes] = np.arange(len(suffixes))
        self.least = [depths.astype(np.int32)]
        while (1 << len(self.least)) <= len(depths):
            half, row = 1 << (len(self.least) - 1), self.least[-1]
            self.least.append(np.minimum(row[:-half], row[half:]))

    def shared(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        low, high = np.sort([self.rank[a], self.rank[b]], axis=0)
        level = np.frexp(high - low)[1] - 1
        found = np.empty(len(a), np.int64)
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self.least[k][low[at] + 1], self.least[k][high[at] - (1 << k) + 1])
        return found


def _next_smaller(rank: np.ndarray) -> np.ndarray:
    """For each place, the next one with a smaller rank."""
    found, open_places, ranks = [0] * len(rank), [], rank.tolist()
    for at, value in enumerate(ranks):
        while open_places and ranks[open_places[-1]] > value:
            found[open_places.pop()] = at
        open_places.append(at)
    return np.array(found)


def find_runs(symbols: np.ndarray, least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS) -> np.ndarray:
    """(start, length, period) of every run in ``symbols`` (all above 0), by start and period.

    A run has its smallest period, repeats it ``least_repeats`` times (two at
    least), has ``least_words`` symbols and cannot be extended.
    """
    n = len(symbols)
    tree = _SuffixTree(symbols.tolist())
    ascending, descending = tree.tour(), tree.tour(descending=True)
    after = _Extensions(*ascending)
    starts, periods = [], []
    for suffixes in (ascending[0], descending[0]):
        rank = np.empty(n + 1, np.int64)
        rank[suffixes] = np.arange(n + 1)
        place = np.arange(n)
        period = _next_smaller(rank)[:n] - place
        kept = least_repeats * period <= n
        starts.append(place[kept])
        periods.append(period[kept])
    start, period = np.concatenate(starts), np.concatenate(periods)
    right = after.shared(start, start + period)
    # The first Lyndon word of a run leaves less than one period to its left.
    kept = right >= (least_repeats - 2) * period
    start, period, right = start[kept], period[kept], right[kept]
    if len(start) == 0:
        return np.zeros((0, 3), np.int64)
    before = _Extensions(*_SuffixTree(symbols[::-1].tolist()).tour())
    left = before.shared(n - start, n - start - period)
    length = left + period + right
    kept = length >= np.maximum(least_words, least_repeats * period)
    runs = np.stack([start - left, period, length], axis=1)[kept]
    return np.unique(runs, axis=0)[:, [0, 2, 1]]


def _stretches(words: np.ndarray, texts: np.ndarray, least_words: int, least_repeats: int) -> list[np.ndarray]:
    """The places of each stretch of words that may hold a run: each of its words is frequent enough in it."""
    place, stretch = np.arange(len(words)), texts
    while len(place):
        key = stretch * (int(words.max()) + 1) + words[place]
        _, which, counts = np.unique(key, return_inverse=True, return_counts=True)
        frequent = counts[which] >= least_repeats
        place, old = place[frequent], stretch[frequent]
        apart = np.ones(len(place), bool)
        apart[1:] = (np.diff(place) > 1) | (np.diff(old) != 0)
        stretch = np.cumsum(apart) - 1
        long = np.bincount(stretch, minlength=1)[stretch] >= least_words if len(place) else apart
        place, stretch = place[long], stretch[long]
        if frequent.all() and long.all():
            break
    return np.split(place, np.flatnonzero(np.diff(stretch)) + 1) if len(place) else []


def periodic_runs(docs: DataFrame, least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS) -> DataFrame:
    """(doc_id, runs, collapsed) for every document.

    ``runs`` lists the start, length and period of each run, counted in words
    between ASCII white space, by start and period. ``collapsed`` is the text's
    words, joined by one space, without those that a run only repeats: all but
    its first period. A null, empty or blank text has no runs and collapses to
    nothing. Other columns are not read, and repeated rows stay. A text must
    fit into a task's memory, as do the trees of its repetitive stretches.
    """
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in even_slices(batch):
                split = pc.ascii_split_whitespace(pc.fill_null(part["text"], ""))
                words, text = split.flatten(), np.repeat(np.arange(len(split)), pc.list_value_length(split).to_numpy())
                filled = pc.not_equal(words, "")
                words, text = words.filter(filled), text[filled.to_numpy(zero_copy_only=False)]
                codes = words.dictionary_encode().indices.to_numpy().astype(np.int64)
                first = np.searchsorted(text, np.arange(len(split) + 1))
                kept, owners, runs = np.ones(len(words), bool), [], []
                for places in _stretches(codes, text, least_words, least_repeats):
                    symbols = np.unique(codes[places], return_inverse=True)[1] + 1
                    for start, length, period in find_runs(symbols, least_words, least_repeats).tolist():
                        at, owner = places[0] + start, text[places[0]]
                        kept[at + period : at + length] = False
                        owners.append(owner)
                        runs.append({"start": at - first[owner], "length": length, "period": period})
                bounds = np.searchsorted(np.array(owners, np.int64), np.arange(len(split) + 1)).astype(np.int32)
                left = np.concatenate([[0], np.cumsum(kept)])[first].astype(np.int32)
                collapsed = pc.binary_join(pa.ListArray.from_arrays(left, words.filter(pa.array(kept))), " ")
                columns = [part["doc_id"], pa.ListArray.from_arrays(bounds, pa.array(runs, run)), collapsed]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed"])

    schema = "doc_id long, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(found, schema)
