"""Token ids of many texts at once, each distinct word encoded a single time.

For tokenizers that never join text across white space. Arrow splits the texts,
finds the distinct words and looks them up, so Python only sees words it has not
met before, and of those mostly a thousand at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from string import punctuation
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Words whose ids a task remembers before it starts anew.
REMEMBERED_WORDS = 500_000


def _stretches(ids: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The stretches of ``ids`` with these begins and sizes, one after another."""
    through = np.cumsum(sizes)
    at = np.repeat(begins - through + sizes, sizes)
    at += np.arange(len(at))
    return ids.take(at)


def _strings(texts: pa.Array) -> list[str]:
    return texts.to_numpy(zero_copy_only=False).tolist()  # several times faster than to_pylist


def _or_python(true: pa.Array, texts: pa.Array, test: Callable[[str], bool]) -> pa.Array:
    """``true``, or else what ``test`` says of the text."""
    false = pc.invert(true)
    return pc.replace_with_mask(true, false, pa.array(map(test, _strings(texts.filter(false))), pa.bool_()))


def _after(words: pa.Array, stems: pa.Array) -> pa.Array:
    """What follows in each word after its stem."""
    _, ends, text = words.buffers()
    ends = np.frombuffer(ends, np.int32)[words.offset + 1 :][: len(words)]
    sizes = pc.subtract(pc.binary_length(words), pc.binary_length(stems)).to_numpy()
    found = _stretches(np.frombuffer(text, np.uint8), ends - sizes, sizes)
    through = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.StringArray.from_buffers(len(words), pa.py_buffer(through), pa.py_buffer(found))


class WordCoder:
    """Ids by the tokenizer of a ``tokenizer.json`` text; it remembers the words it has seen."""

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.lower_case = '"Lowercase"' in json.dumps(json.loads(tokenizer_json)["normalizer"])
        ends = [i for t, i in self.tokenizer.get_vocab().items() if t.endswith("</w>")]
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_word[ends] = True
        self._forget()

    def _forget(self) -> None:
        self.known = pa.array([], pa.string())
        self.known_ids, self.known_sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of ``texts`` in one array, and how many each has."""
        found = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.concatenate([np.zeros(0, np.uint32), *found]), np.array([len(i) for i in found], np.int64)

    def _learn(self, words: pa.Array) -> None:
        """Add ``words``, none of them known, with as few calls of the tokenizer as possible."""
        plain = _or_python(pc.ascii_is_alpha(words), words, str.isalpha)
        letters, other = words.filter(plain), words.filter(pc.invert(plain))
        coded = [self._encode(_strings(other))]
        for k in range(0, len(letters), 1000):
            group = letters.slice(k, 1000)
            # Together is faster than one by one; as many word ends as words show that each word has one.
            joined = pc.binary_join(pa.ListArray.from_arrays([0, len(group)], group), " ")
            ids, _ = self._encode(joined.to_pylist())
            sizes = np.diff(np.flatnonzero(self.ends_word[ids]), prepend=-1)
            coded.append((ids, sizes) if len(sizes) == len(group) else self._encode(_strings(group)))
        self.known = pa.concat_arrays([self.known, other, letters])
        self.known_ids = np.concatenate([self.known_ids, *(ids for ids, _ in coded)])
        self.known_sizes = np.concatenate([self.known_sizes, *(sizes for _, sizes in coded)])

    def _parts(self, words: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Each word as two texts that the tokenizer never joins: letters and the marks after them, or the word and nothing."""
        stems = pc.ascii_rtrim(words, characters=punctuation)
        plain = pc.ascii_is_alpha(stems)
        apart = _or_python(plain, stems, lambda stem: normalize("NFC", stem).lower().isalpha())
        # Only letters: the text of a special token has its own id in one case and none in another.
        lowered = pc.if_else(plain, pc.ascii_lower(stems), stems) if self.lower_case else stems
        return pc.if_else(apart, lowered, words), pc.if_else(apart, _after(words, stems), "")

    def _word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of ``words`` in one array, and how many each has."""
        if len(self.known) > REMEMBERED_WORDS:
            self._forget()
        parts = pa.concat_arrays(self._parts(words)).dictionary_encode()
        unknown = pc.invert(pc.is_in(parts.dictionary, value_set=self.known))
        self._learn(parts.dictionary.filter(unknown))
        place = pc.index_in(parts.dictionary, value_set=self.known).to_numpy().take(parts.indices.to_numpy())
        place = place.reshape(2, -1).T.ravel()  # the two parts of a word side by side
        begins, sizes = np.cumsum(self.known_sizes) - self.known_sizes, self.known_sizes.take(place)
        return _stretches(self.known_ids, begins.take(place), sizes), sizes.reshape(-1, 2).sum(axis=1)

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts`` in one array, and how many each text has. A null text has none."""
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        words = split.flatten().dictionary_encode()
        word_ids, word_sizes = self._word_ids(words.dictionary.cast(pa.string()))
        place = words.indices.to_numpy()
        sizes = word_sizes.take(place)
        ids = _stretches(word_ids, (np.cumsum(word_sizes) - word_sizes).take(place), sizes)
        through = np.concatenate([[0], np.cumsum(sizes)])
        return ids, np.diff(through[split.offsets.to_numpy() - split.offsets[0].as_py()])

    def documents(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Like ``ids``, with ``end_id`` after each text."""
        ids, sizes = self.ids(texts)
        return np.insert(ids, np.cumsum(sizes), np.uint32(end_id)), sizes + 1


def even_slices(batch: pa.RecordBatch, most_bytes: int = 1 << 24) -> Iterator[pa.RecordBatch]:
    """``batch`` cut into stretches of rows with about equal bytes of ``text``, each about ``most_bytes`` at most."""
    through = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    if len(through) == 0:
        return
    parts = -(-int(through[-1]) // most_bytes) or 1
    part = np.minimum(through * parts // max(1, int(through[-1])), parts - 1)
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)


def binary_pieces(ids: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """``ids`` as binary values of ``sizes`` ids each: little-endian unsigned 32-bit integers."""
    ends = np.concatenate([[0], np.cumsum(sizes) * 4]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(ids.astype("<u4"))])
