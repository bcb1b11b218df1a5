"""Lossless coding of token ids: an adaptive mix of predictions drives a range coder.

Ids are coded in blocks. Each starts with an untrained model and carries a
checksum, so it can be read, and found damaged, on its own. For every id the
model mixes four predictions:

* order 2: the id that last followed the same two ids
* order 1: the id that last followed the same one id
* order 0: the ids of the block so far, by how often they occurred
* all ids of the vocabulary, equally likely

Their shares follow which prediction came true before, kept apart by how well
the first two have done lately. All blocks of a call advance together, one id
each a step, so that numpy works on one row of blocks at a time. Shares always
sum to 2^15, and the ids so far are equally many in all blocks: a step divides
by the same number everywhere, which is several times faster.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from zlib import crc32

import numpy as np

BLOCK_IDS = 2048
#: Contexts that each of the two tables of a block can tell apart: small tables stay in the processor's cache.
CONTEXTS = 1024
#: Shares move by 1 / 2^RATE of the way towards the prediction that came true.
RATE = 5
#: The ids so far are counted anew whenever there are this many times as many.
RECOUNT = 1.4

_FULL, _HALF = np.uint64(2**64 - 1), np.uint64(2**32)
_MIXES = 32
# Three limits between the four shares, packed 16 bits apart; the fourth field is their sum.
_SHARES = 15
_EACH, _TOPS = np.uint64(0x0001_0001_0001), np.uint64(0x8000_8000_8000)
_MOVED = np.uint64(((1 << _SHARES - RATE) - 1) * 0x0001_0001_0001)


def _packed(limits: Sequence[int]) -> int:
    return sum(limit << 16 * k for k, limit in enumerate(limits))


#: What each prediction adds to the limits when it comes true. The 2s keep every share above zero.
_STEPS = np.array([_packed([(1 << _SHARES - RATE) - 2 * (3 - k) if k >= true else 2 * (k + 1) for k in range(3)]) for true in range(4)], np.uint64)


def _first_shares() -> np.ndarray:
    """The limits of every mix before any id: order 2, order 1, order 0 and any id."""
    mixes = []
    for mix in range(_MIXES):
        agree, trust2, trust1 = mix >> 4, mix >> 2 & 3, mix & 3
        weights = [36 * trust2 + 1, 1 if agree else 24 * trust1 + 1, 48, 96]
        mixes.append(_packed([(w << _SHARES) // sum(weights) for w in accumulate(weights)]))
    return np.array(mixes, np.uint64)


class _Model:
    """What the blocks have shown so far. Coding and decoding take the same steps."""

    def __init__(self, blocks: int) -> None:
        self.tables = [np.zeros(blocks * CONTEXTS, np.uint32) for _ in range(2)]  # 4 * (id + 1) + trust
        self.limits = np.tile(_first_shares(), blocks)
        self.last = np.zeros(blocks, np.uint32)
        self.before = np.zeros(blocks, np.uint32)
        self.row = np.arange(blocks, dtype=np.int64)
        self.context, self.mixes = ((self.row * each).astype(np.uint32) for each in (CONTEXTS, _MIXES))

    def predict(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What orders 1 and 2 expect (see ``_expected``), and the limits of the shares."""
        one = self.last[:n] * np.uint32(2654435761)
        two = (one ^ self.before[:n]) * np.uint32(2246822519)
        self.at = [((key >> np.uint32(22)) + self.context[:n]).astype(np.int64) for key in (one, two)]
        self.entry = entry1, entry2 = [table.take(at) for table, at in zip(self.tables, self.at)]
        agree = (entry1 ^ entry2) < 4
        trust = (entry2 & np.uint32(3)) * np.uint32(4) + (entry1 & np.uint32(3))
        self.mix = (self.mixes[:n] + trust + agree * np.uint32(16)).astype(np.int64)
        return entry1, entry2, self.limits.take(self.mix)

    def learn(self, n: int, ids: np.ndarray, fresh: np.ndarray, source: np.ndarray, limits: np.ndarray) -> None:
        self.limits[self.mix] = limits - (limits >> np.uint64(RATE) & _MOVED) + _STEPS.take(source)
        most = fresh | np.uint32(3)
        for table, at, entry in zip(self.tables, self.at, self.entry):
            table[at] = np.where((entry ^ fresh) < 4, np.minimum(entry + np.uint32(1), most), fresh)
        self.before[:n] = self.last[:n]
        self.last[:n] = ids


def _expected(ids: np.ndarray) -> np.ndarray:
    """The table entries that expect ``ids`` for the first time; later ones differ in the last two bits."""
    return ids * np.uint32(4) + np.uint32(5)


def _recounts(steps: int) -> set[int]:
    """The steps before which the ids so far are counted."""
    at, found = 16.0, set()
    while at < steps:
        found.add(int(at))
        at *= RECOUNT
    return found


def _counted(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``ids`` (steps, blocks) sorted within each block, and where the run of equal ids around each begins and ends."""
    ordered = np.sort(np.ascontiguousarray(ids.T), axis=1, kind="stable")
    blocks, steps = ordered.shape
    place = np.arange(steps, dtype=np.uint16)
    new = np.ones((blocks, steps), bool)
    new[:, 1:] = ordered[:, 1:] != ordered[:, :-1]
    begins = np.maximum.accumulate(np.where(new, place, np.uint16(0)), axis=1)
    last = np.ones((blocks, steps), bool)
    last[:, :-1] = new[:, 1:]
    ends = np.minimum.accumulate(np.where(last, place + np.uint16(1), np.uint16(steps))[:, ::-1], axis=1)[:, ::-1]
    return ordered, begins, np.ascontiguousarray(ends)


def _looked_up(ordered: np.ndarray, begins: np.ndarray, ends: np.ndarray, ids: np.ndarray, vocabulary: int) -> np.ndarray:
    """For ``ids`` (steps, blocks), where the run of that id begins, times 2^16, plus its length; 0 if there is none."""
    table, found = np.zeros(vocabulary, np.uint32), np.empty(ids.shape[::-1], np.uint32)
    first = begins == np.arange(begins.shape[1], dtype=np.uint16)
    begin = begins[first]
    runs, names = begin * np.uint32(1 << 16) + (ends[first] - begin), ordered[first].astype(np.int64)
    until = np.cumsum(first.sum(axis=1)).tolist()
    for a, b, wanted, row in zip([0, *until], until, np.ascontiguousarray(ids.T), found):
        table[names[a:b]] = runs[a:b]
        table.take(wanted, out=row, mode="clip")
        table[names[a:b]] = 0
    return found.T


def _share(limits: np.ndarray, source: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the share of each ``source`` starts, and its size."""
    field, low = source << 4, np.uint64(0xFFFF)
    start = (limits << np.uint64(16)) >> field.view(np.uint64) & low
    return start, (limits >> field.view(np.uint64) & low) - start


def _short(blocks: slice | np.ndarray, span: np.ndarray) -> np.ndarray:
    """Those of ``blocks`` whose range has room for another digit."""
    short = np.flatnonzero(span < _HALF)
    return short if isinstance(blocks, slice) else blocks[short]


class _Writer:
    """One range coder per block, with 32-bit digits. The digits of all blocks lie side by side: they are written at about the same time."""

    def __init__(self, blocks: int, steps: int) -> None:
        self.low, self.range = np.zeros(blocks, np.uint64), np.full(blocks, _FULL)
        self.digits = np.zeros((2 * steps + 8) * blocks, np.uint32)
        self.end = np.arange(blocks)

    def put(self, blocks: slice | np.ndarray, start: np.ndarray, size: np.ndarray | np.uint64, total: int) -> None:
        """Write one symbol in each of ``blocks``: the part of 0 to ``total`` from ``start`` on."""
        span = self.range[blocks] // np.uint64(total)
        add = span * start
        low = self.low[blocks] + add
        span *= size
        self.low[blocks], self.range[blocks] = low, span
        at = self.end[blocks][np.flatnonzero(low < add)]
        while len(at):  # the sum ran over: carry into the digits already written
            at -= len(self.low)
            digit = self.digits[at] + np.uint32(1)
            self.digits[at] = digit
            at = at[digit == 0]
        short = _short(blocks, span)
        self._emit(short)
        self.range[short] <<= np.uint64(32)

    def _emit(self, blocks: np.ndarray) -> None:
        low, end = self.low[blocks], self.end[blocks]
        self.digits[end] = low >> np.uint64(32)
        self.end[blocks] = end + len(self.low)
        self.low[blocks] = low << np.uint64(32)

    def finish(self) -> list[bytes]:
        every = np.arange(len(self.low))
        self._emit(every)
        self._emit(every)
        used = self.end // len(self.low)
        digits = np.ascontiguousarray(self.digits.reshape(-1, len(self.low))[: used.max()].T)
        return [d[:n].astype("<u4").tobytes() for d, n in zip(digits, used)]


class _Reader:
    """The counterpart of ``_Writer``."""

    def __init__(self, payloads: Sequence[bytes]) -> None:
        longest = max(map(len, payloads)) // 4
        digits = np.zeros((len(payloads), longest + 4), np.uint32)
        for row, payload in zip(digits, payloads):
            row[: len(payload) // 4] = np.frombuffer(payload[: len(payload) // 4 * 4], "<u4")
        self.digits = digits.T.ravel()
        self.value = (digits[:, 0].astype(np.uint64) << np.uint64(32)) | digits[:, 1]
        self.range = np.full(len(payloads), _FULL)
        self.next = np.arange(len(payloads)) + 2 * len(payloads)

    def get(self, blocks: slice | np.ndarray, total: int) -> np.ndarray:
        """Where in 0 to ``total`` the next symbol of each of ``blocks`` lies."""
        span = self.range[blocks] // np.uint64(total)
        self.range[blocks] = span
        return np.minimum(self.value[blocks] // span, np.uint64(total - 1))

    def take(self, blocks: slice | np.ndarray, start: np.ndarray, size: np.ndarray | np.uint64) -> None:
        span = self.range[blocks]
        self.value[blocks] -= span * start
        span = span * size
        self.range[blocks] = span
        short = _short(blocks, span)
        self.range[short] <<= np.uint64(32)
        at = self.next[short]
        # Damaged blocks may ask for more than there is; their checksum tells.
        self.value[short] = (self.value[short] << np.uint64(32)) | self.digits.take(at, mode="clip")
        self.next[short] = at + len(self.next)


def encode_ids(ids: np.ndarray, vocabulary: int, block_ids: int = BLOCK_IDS) -> list[bytes]:
    """Blocks that hold ``ids`` (all below ``vocabulary``) in order, ``block_ids`` each, the last one fewer."""
    if not 0 < block_ids <= BLOCK_IDS:
        raise ValueError(f"a block holds 1 to {BLOCK_IDS} ids")
    if len(ids) == 0:
        return []
    if int(ids.max()) >= vocabulary:
        raise ValueError("an id lies outside the vocabulary")
    blocks, steps = -(-len(ids) // block_ids), min(len(ids), block_ids)
    last = len(ids) - (blocks - 1) * block_ids
    padded = np.zeros(blocks * steps, np.uint32)
    padded[: len(ids)] = ids
    by_step = np.ascontiguousarray(padded.reshape(blocks, steps).T)
    small = by_step.astype(np.uint16) if vocabulary <= 1 << 16 else by_step
    model, writer = _Model(blocks), _Writer(blocks, steps)
    counted, recounts = 1, _recounts(steps)
    runs = np.zeros((steps, blocks), np.uint32)
    for step in range(steps):
        n = blocks if step < last else blocks - 1
        if step in recounts:
            until = min((r for r in recounts if r > step), default=steps)
            runs[step:until] = _looked_up(*_counted(small[:step]), small[step:until], vocabulary)
            counted = step
        now, run = by_step[step, :n], runs[step, :n]
        entry1, entry2, limits = model.predict(n)
        fresh = _expected(now)
        source = np.where((entry2 ^ fresh) < 4, 0, np.where((entry1 ^ fresh) < 4, 1, np.where(run > 0, 2, 3)))
        start, size = _share(limits, source)
        # An id of order 0 takes its run's part of the share, any other symbol the whole share.
        run = np.where(source == 2, run, np.uint32(counted)).astype(np.uint64)
        writer.put(slice(n), start * np.uint64(counted) + size * (run >> np.uint64(16)), size * (run & np.uint64(0xFFFF)), counted << _SHARES)
        new = np.flatnonzero(source == 3)
        writer.put(new, now[new].astype(np.uint64), np.uint64(1), vocabulary)
        model.learn(n, now, fresh, source, limits)
    sizes = [steps] * (blocks - 1) + [last]
    heads = (np.array([size, crc32(ids[k * steps : k * steps + size].astype("<u4"))], "<u4") for k, size in enumerate(sizes))
    return [head.tobytes() + payload for head, payload in zip(heads, writer.finish())]


def decode_ids(blocks: Sequence[bytes], vocabulary: int) -> np.ndarray:
    """The ids of ``blocks``, one after another. Raises ValueError if a block is damaged."""
    with np.errstate(divide="ignore"):  # only damaged blocks divide by zero, and their checksum tells
        return _decoded(blocks, vocabulary)


def _decoded(blocks: Sequence[bytes], vocabulary: int) -> np.ndarray:
    if not blocks:
        return np.zeros(0, np.uint32)
    heads = [np.frombuffer(b[:8], "<u4") for b in blocks]
    sizes = np.array([int(h[0]) if len(h) == 2 else 0 for h in heads])
    if sizes.min() < 1 or sizes.max() > BLOCK_IDS:
        raise ValueError("damaged block of token ids")
    # Longest first, so that the blocks still running are always the first ones.
    order = np.argsort(-sizes, kind="stable")
    model, reader = _Model(len(blocks)), _Reader([blocks[k][8:] for k in order])
    steps = int(sizes.max())
    running = np.searchsorted(-sizes[order], -np.arange(steps), side="left")
    found = np.zeros((steps, len(blocks)), np.uint16 if vocabulary <= 1 << 16 else np.uint32)
    counted, recounts = 1, _recounts(steps)
    runs = np.zeros(len(blocks), np.uint64)  # for each counted id: the id, where its run begins and the run's length
    for step in range(steps):
        n = int(running[step])
        if step in recounts:
            ordered, begins, ends = (a.ravel() for a in _counted(found[:step]))
            runs = ordered * np.uint64(1 << 32) + (begins * np.uint32(1 << 16) + (ends - begins))
            counted = step
        entry1, entry2, limits = model.predict(n)
        at = reader.get(slice(n), counted << _SHARES)
        # A field's top bit stays where the place is not below the limit.
        passed = ((at // np.uint64(counted)) * _EACH | _TOPS) - limits & _TOPS
        source = ((passed >> np.uint64(15)) * _EACH >> np.uint64(32) & np.uint64(3)).view(np.int64)
        start, size = _share(limits, source)
        start *= np.uint64(counted)
        run = runs.take(model.row[:n] * counted + ((at - start) / size).astype(np.int64))
        old = source == 2
        part = np.where(old, run & np.uint64(0xFFFFFFFF), np.uint64(counted))
        reader.take(slice(n), start + size * (part >> np.uint64(16)), size * (part & np.uint64(0xFFFF)))
        ids = np.where(old, (run >> np.uint64(32)).astype(np.uint32), (np.where(source == 0, entry2, entry1) >> np.uint32(2)) - np.uint32(1))
        new = np.flatnonzero(source == 3)
        at = reader.get(new, vocabulary)
        reader.take(new, at, np.uint64(1))
        ids[new] = at
        found[step, :n] = ids
        model.learn(n, ids, _expected(ids), source, limits)
    parts: list[np.ndarray] = [np.zeros(0, np.uint32)] * len(blocks)
    for k, column in zip(order, found.T):
        parts[k] = column[: sizes[k]].astype("<u4")
        if crc32(parts[k]) != heads[k][1]:
            raise ValueError("damaged block of token ids")
    return np.concatenate(parts)
