"""Mixing of documents to target weights of soft domains.

A classifier trained on labelled documents gives every document a probability
for each domain. Non-negative least squares then finds a rate per document
such that the expected tokens of each domain, summed over all documents, match
their targets. Newton steps on a matrix of domains by domains solve it.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.llm.staging import bounded_sample, stored

#: Labelled texts per domain, words the classifier knows, and its training steps.
TEXTS_PER_DOMAIN = 1500
KNOWN_WORDS = 3000
TRAINING_STEPS = 300
#: Rates are refined until no domain misses its target by more than this share of all tokens,
#: or the gradient of the least squares problem is below this share of them.
TOLERANCE = 1e-3
LEAST_GRADIENT = 1e-5
#: Weight of keeping rates near 1, against that of the targets.
RIDGE = 1e-4
MARKS = "|!#%&*$"


@dataclass
class DomainModel:
    words: dict[str, int]
    weights: np.ndarray
    domains: list[str]


def _features(text: str, words: dict[str, int]) -> tuple[list[int], list[float], int]:
    """Columns of the known words in a text, its shape, and its number of words."""
    split = text.split()
    n, chars = max(1, len(split)), max(1, len(text))
    distinct = set(split)
    upper = text.upper()
    shape = [1.0, len(distinct) / n, float(upper == text), min(3.0, np.log1p(n) / 3), min(1.0, 5 * text.count("\n") / n)]
    shape += [min(1.0, 10 * text.count(c) / chars) for c in MARKS]
    found = {words[k] for w in distinct if (k := w.strip(".,!?;:").lower()) in words}
    return sorted(found), shape, len(split)


SHAPE = 5 + len(MARKS)


def _matrix(texts: list[str | None], words: dict[str, int]) -> tuple[np.ndarray, list[int]]:
    x, counts = np.zeros((len(texts), SHAPE + len(words)), np.float32), []
    for row, text in zip(x, texts):
        columns, shape, n = _features(text or "", words)
        row[:SHAPE] = shape
        row[SHAPE + np.array(columns, int)] = 1
        counts.append(n)
    return x, counts


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def train(texts: list[str], domains: list[str]) -> DomainModel:
    """Multinomial logistic regression on word presence and text shape.

    The words are those whose share of documents differs most between a domain and the rest.
    """
    names = sorted(set(domains))
    labels = np.array([names.index(d) for d in domains])
    sizes = np.bincount(labels, minlength=len(names))
    seen: dict[str, np.ndarray] = {}
    for text, k in zip(texts, labels):
        for w in {w.strip(".,!?;:").lower() for w in text.split()} - {""}:
            seen.setdefault(w, np.zeros(len(names)))[k] += 1
    spread = Counter({w: float(np.ptp(np.sqrt(n / sizes))) for w, n in seen.items() if n.sum() >= 5})
    words = {w: i for i, (w, _) in enumerate(sorted(spread.items(), key=lambda x: (-x[1], x[0]))[:KNOWN_WORDS])}
    x, _ = _matrix(texts, words)
    y = (labels[:, None] == np.arange(len(names))).astype(np.float32)
    w = np.zeros((x.shape[1], len(names)), np.float32)
    mean = square = np.zeros_like(w)
    for step in range(1, TRAINING_STEPS + 1):
        g = x.T @ (_softmax(x @ w) - y) / len(x) + 1e-5 * w
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        w -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return DomainModel(words, w, names)


def membership(text: Column, model: DomainModel) -> Column:
    """struct(tokens, shares): the words of a text and its probability of each domain."""
    context = {"model": model}

    @F.arrow_udf("tokens long, shares array<double>")
    def classify(texts: pa.Array) -> pa.Array:
        m, shares, tokens = context["model"], [], []
        for k in range(0, len(texts), 256):
            x, counts = _matrix(texts.slice(k, 256).to_pylist(), m.words)
            shares += _softmax((x @ m.weights).astype(np.float64)).tolist()
            tokens += counts
        return pa.StructArray.from_arrays([pa.array(tokens, pa.int64()), pa.array(shares, pa.list_(pa.float64()))], ["tokens", "shares"])

    return classify(text)


def _rate(shares: Column, slope: list[float]) -> Column:
    """The rate of a document: 1 plus the slope along its shares, never below 0."""
    return F.greatest(F.lit(0.0), sum((F.get(shares, F.lit(k)) * F.lit(x) for k, x in enumerate(slope)), F.lit(1.0)))


def _sums(members: DataFrame, slope: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Domain totals at the rates of ``slope``, their derivatives by it, and half the tokens times squared rates."""
    n = len(slope)
    share = lambda k: F.get("shares", F.lit(k))
    rated = members.withColumn("rate", _rate(F.col("shares"), slope.tolist()))
    above = F.when(F.col("rate") > 0, F.col("tokens")).otherwise(0)
    pairs = [(k, m) for k in range(n) for m in range(k + 1)]
    sums = [F.sum(F.col("tokens") * share(k) * F.col("rate")) for k in range(n)]
    sums += [F.sum(above * share(k) * share(m)) for k, m in pairs]
    found = [x or 0.0 for x in rated.agg(*sums, F.sum(F.col("tokens") * F.col("rate") * F.col("rate") / 2)).first()]
    matrix = np.zeros((n, n))
    for (k, m), x in zip(pairs, found[n:]):
        matrix[k, m] = matrix[m, k] = x
    return np.array(found[:n]), matrix, found[-1]


def fit_rates(members: DataFrame, weights: list[float]) -> list[float]:
    """The slope of rates at which expected domain totals are in proportion to ``weights``.

    The overall total is the smallest at which no domain of positive weight has to shrink.
    Targets can be out of reach, since a document that surely belongs to one domain
    still has a little of the others; the result is then the least squares solution.
    Of all rates that miss the targets equally, those nearest to 1 have this form.
    Each step sums the domains over all documents; only those sums reach the driver.
    """
    slope = np.zeros(len(weights))
    now, matrix, spent = _sums(members, slope)
    have, wanted = now, np.array(weights, float) / (sum(weights) or 1)
    present = (have > 0) & (wanted > 0)
    if not present.any():
        return slope.tolist()
    target = np.where(have > 0, wanted * (have[present] / wanted[present]).max(), 0)
    ridge = np.where(have > 0, RIDGE * have, 1)
    # The slope minimises this convex function, whose gradient is what the targets miss.
    cost = lambda spent, slope: spent - slope @ target + slope @ (ridge * slope) / 2
    while np.abs(now - target).max() > TOLERANCE * have.sum():
        gradient = now - target + ridge * slope
        if np.abs(gradient).max() <= LEAST_GRADIENT * have.sum():
            break
        step, before = np.linalg.solve(matrix + np.diag(ridge), -gradient), cost(spent, slope)
        while True:
            now, matrix, spent = _sums(members, slope + step)
            if cost(spent, slope + step) <= before + 1e-4 * (gradient @ step) + 1e-12 * abs(before):
                break
            step /= 2
        slope = slope + step
    return slope.tolist()


def mixing_rates(docs: DataFrame, labelled: DataFrame, weights: dict[str, float]) -> DataFrame:
    """``docs`` with ``tokens``, ``shares`` (a map of domain probabilities), ``rate``
    and ``copies``, in place of columns of those names.

    ``labelled`` has (doc_id, domain) for some documents; ``weights`` names the
    wanted share of tokens of each domain (0 if not named). ``copies`` is the
    rate rounded up or down by a hash of the document, so that the average is
    the rate. Null and empty texts have no tokens and get the rate of their
    probabilities all the same. Without any labelled text every rate is 1. Of
    the labels, at most about ``TEXTS_PER_DOMAIN`` of each domain are used.
    """
    known = labelled.filter("doc_id is not null and domain is not null").select("doc_id", "domain").distinct()
    sample = F.broadcast(bounded_sample(known, F.col("doc_id"), TEXTS_PER_DOMAIN, "domain"))
    rows = sorted((r["domain"], r["text"]) for r in docs.filter("text is not null").select("doc_id", "text").join(sample, "doc_id").select("domain", "text").collect())
    kept = [c for c in docs.columns if c not in ("tokens", "shares", "rate", "copies")]
    source = docs.select(*kept)
    if not rows:
        return source.select(
            "*", F.size(F.split(F.trim("text"), r"\s+")).cast("long").alias("tokens"), F.lit(None).cast("map<string,double>").alias("shares"),
            F.lit(1.0).alias("rate"), F.lit(1).alias("copies"),
        )
    model = train([t for _, t in rows], [d for d, _ in rows])
    found = membership(F.col("text"), model)
    members = stored(docs.select(found.alias("m")).select("m.*"), "domain-shares")
    slope = fit_rates(members, [weights.get(d, 0.0) for d in model.domains])
    rated = source.select(F.struct("*").alias("row"), found.alias("m")).withColumn("rate", _rate(F.col("m.shares"), slope))
    chance = F.pmod(F.xxhash64("row.doc_id", "row.text"), F.lit(1 << 20)) / float(1 << 20)
    return rated.select(
        "row.*", "m.tokens", F.map_from_arrays(F.array(*map(F.lit, model.domains)), "m.shares").alias("shares"),
        "rate", F.floor(F.col("rate") + chance).cast("int").alias("copies"),
    )


def domains_of(labels: DataFrame) -> DataFrame:
    """(doc_id, domain) from quality and toxicity labels: toxic, good or plain."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "plain")
    return labels.select("doc_id", domain.alias("domain"))
