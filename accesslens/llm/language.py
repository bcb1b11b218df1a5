"""Language identification with a string kernel.

The kernel counts the n-grams of one to three characters that two texts both
contain, relative to the number each contains. Kernel values with a set of
landmark texts (the Nyström method) feed one ridge regression per language.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.llm.staging import bounded_sample

ORDERS = (1, 2, 3)
#: At least so many slots, as a power of two, for the hashes of n-grams, and for each known n-gram.
SLOT_BITS = 18
SLOTS_PER_GRAM = 16
#: Training texts and landmarks per language.
TEXTS_PER_LANGUAGE = 300
LANDMARKS_PER_LANGUAGE = 12
RIDGE = 1e-2
UNKNOWN = "und"
CHARS_AT_ONCE = 1 << 20


@dataclass
class KernelModel:
    """Which code points are letters, column of each n-gram by its hash, landmarks, weights and languages."""

    letters: np.ndarray
    columns: np.ndarray
    landmarks: np.ndarray
    weights: np.ndarray
    languages: list[str]


def _symbols(text: str, letters: np.ndarray) -> np.ndarray:
    """The code point of each letter, and 0 for anything that is no letter."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
    return points * letters[points]


def _grams(s: np.ndarray, n: int, bits: int) -> np.ndarray:
    """Hashes of ``bits`` bits of the n-grams, whatever their letters."""
    code = s[: len(s) - n + 1] + np.uint32(n << 21)
    for k in range(1, n):
        code = code * np.uint32(0x9E3779B1) + s[k : len(s) - n + 1 + k]
    code = (code ^ (code >> np.uint32(15))) * np.uint32(0x85EBCA6B)
    return code >> np.uint32(32 - bits)


def _presence(texts: list[str], letters: np.ndarray, columns: np.ndarray, width: int) -> np.ndarray:
    """Unit rows that mark the known n-grams of each text; column 0 takes the unknown ones."""
    found, bits = np.zeros((len(texts), width), np.float32), len(columns).bit_length() - 1
    for row, text in zip(found, texts):
        for at in range(0, max(1, len(text)), CHARS_AT_ONCE):
            s = _symbols(text[at : at + CHARS_AT_ONCE + max(ORDERS) - 1], letters)
            for n in ORDERS:
                row[columns[_grams(s, n, bits)]] = 1
    found[:, 0] = 0
    return found / np.maximum(1, np.sqrt(found.sum(1, keepdims=True)))


def train(texts: list[str], languages: list[str]) -> KernelModel:
    """Fit landmarks and one-versus-rest ridge weights on labelled texts."""
    names = sorted(set(languages))
    letters = np.array([chr(i).isalpha() for i in range(sys.maxunicode + 1)])
    labels = np.array([names.index(x) for x in languages], int)
    chosen = [i for k in range(len(names)) for i in np.flatnonzero(labels == k)[:LANDMARKS_PER_LANGUAGE]]
    hashes = [np.unique(_grams(_symbols(texts[i], letters), n, 32)) for i in chosen for n in ORDERS]
    known = np.unique(np.concatenate([np.zeros(0, np.uint32), *hashes]))
    bits = min(32, max(SLOT_BITS, (SLOTS_PER_GRAM * len(known)).bit_length()))
    slots = np.unique(known >> np.uint32(32 - bits))
    columns, width = np.zeros(1 << bits, np.int32), 1 + len(slots)
    columns[slots] = np.arange(1, width)
    if not names:
        return KernelModel(letters, columns, np.zeros((0, width), np.float32), np.zeros((1, 0), np.float32), names)
    landmarks = _presence([texts[i] for i in chosen], letters, columns, width)
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    strong = values > 1e-6
    whiten = vectors[:, strong] / np.sqrt(values[strong])
    features = np.concatenate(
        [_presence(texts[k : k + 64], letters, columns, width) @ landmarks.T for k in range(0, len(texts), 64)]
    ) @ whiten
    features = np.hstack([features, np.ones((len(features), 1))])
    targets = np.where(labels[:, None] == np.arange(len(names)), 1.0, -1.0)
    balance = (len(labels) / (len(names) * np.bincount(labels, minlength=len(names))))[labels][:, None]
    solved = np.linalg.solve(features.T @ (balance * features) + RIDGE * len(texts) / 100 * np.eye(features.shape[1]), features.T @ (balance * targets))
    weights = np.vstack([whiten @ solved[:-1], solved[-1:]])
    return KernelModel(letters, columns, landmarks, weights.astype(np.float32), names)


def predict(model: KernelModel, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    """The best language of each text and a score from 0 to 1."""
    names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
    usable = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))] if model.languages else []
    for k in range(0, len(usable), 64):
        part = usable[k : k + 64]
        marked = _presence([texts[i] for i in part], model.letters, model.columns, model.landmarks.shape[1])
        margins = marked @ model.landmarks.T @ model.weights[:-1] + model.weights[-1]
        best = margins.argmax(1)
        for i, b, m in zip(part, best, margins.max(1)):
            names[i], scores[i] = model.languages[b], min(1.0, max(0.0, (1 + m) / 2))
    return names, scores


def fit_languages(docs: DataFrame, usable: Column | None = None) -> KernelModel:
    """Train on at most about ``TEXTS_PER_LANGUAGE`` labelled rows of each ``lang``."""
    labelled = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    if usable is not None:
        labelled = labelled.filter(usable)
    sample = bounded_sample(labelled.select("doc_id", "text", "lang"), F.col("doc_id"), TEXTS_PER_LANGUAGE, "lang")
    rows = sorted((r["lang"], r["text"]) for r in sample.select("lang", "text").collect())
    return train([t for _, t in rows], [lang for lang, _ in rows])


def language(text: Column, model: KernelModel) -> Column:
    """struct(lang, score) of a text column: a learned language, or ``und`` with
    score 0 for a null text or one without a letter. The whole text counts."""
    context = {"model": model}

    @F.arrow_udf("lang string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for k in range(0, len(texts), 256):
            some = predict(context["model"], texts.slice(k, 256).to_pylist())
            names += some[0]
            scores.append(some[1])
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate(scores or [np.zeros(0)]))], ["lang", "score"])

    return identify(text)
