"""Trained models: held-out accuracy, brute-force patterns and odd rows."""

from __future__ import annotations

import os
import re
from html import unescape

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from accesslens.llm import domain_mix, html_text, language, personal_data, queries, recurrent


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.01")


def test_languages_of_held_out_documents(spark, small):
    langs = {r.doc_id: r.lang for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    held = [r for r in queries.document_languages(spark, small).collect() if r.held_out]
    assert len(held) > 200 and np.mean([langs[r.doc_id] == r.lang_pred for r in held]) >= 0.97


def test_language_of_odd_texts(spark):
    model = language.train(["the cat and the dog", "der hund und die katze"] * 3, ["en", "de"] * 3)
    texts = [None, "", "123 !?", "und der hund", "the dog " * 300_000, "𝒳𝒴 the dog"]
    got = spark.createDataFrame([(t,) for t in texts], "text string").select(language.language(F.col("text"), model).alias("x")).collect()
    assert [r.x.lang for r in got] == ["und", "und", "und", "de", "en", "en"]
    assert all(0 <= r.x.score <= 1 for r in got)
    assert language.predict(language.train([], []), ["text"])[0] == ["und"]


def test_languages_of_many_scripts():
    """Made-up words of rare scripts, beside a language of more than a hundred common letters."""
    rng = np.random.default_rng(1)
    write = lambda first, n, words: " ".join("".join(chr(first + k) for k in rng.integers(0, n, 5)) for _ in range(words))
    scripts = {"many": (0x4E00, 150, 400), "ka": (0x10D0, 30, 20), "hy": (0x561, 30, 20), "ff": (0x1E922, 30, 20)}
    model = language.train([write(*s) for s in scripts.values() for _ in range(20)], [k for k in scripts for _ in range(20)])
    assert language.predict(model, [write(*s) for s in scripts.values() for _ in range(9)])[0] == [k for k in scripts for _ in range(9)]


def _patterns(text):
    digits = lambda m: re.sub(r"[^0-9]", "", m[0])
    found = [(*m.span(), "email") for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(*m.span(), "ip") for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    found += [(*m.span(), "card") for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 12 <= len(digits(m)) <= 19 and personal_data._luhn(digits(m))]
    found += [(*m.span(), "phone") for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m)) <= 15]
    return sorted(found, key=lambda s: (s[0], personal_data.KINDS.index(s[2])))


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet="ab0149@.+- ()é", max_size=60))
def test_patterns_match_plain_expressions(text):
    assert personal_data.pattern_spans(text) == _patterns(text)


def test_character_model_adds_and_never_removes(spark):
    """Addresses and numbers here are made up for the test."""
    texts = [f"call me on +1 (20{i % 10}) 555-01{i:02d} or write to name.{i}@mail{i % 7}.example.com, server 10.1.{i}.7 today" for i in range(90)]
    model = personal_data.train(texts)
    odd = [None, "", "nothing here", "a" * 200_000 + " me@example.org", "on +1 (203) 555-0142 10.9.8.7 today"]
    frame = spark.createDataFrame([(t,) for t in odd], "text string").select(personal_data.personal_data(F.col("text"), model).alias("x"))
    found = [r.x for r in frame.collect()]
    assert [x.spans for x in found[:3]] == [[], [], []]
    assert [tuple(s) for s in found[3].base] == [(200_001, 200_015, "email")]
    assert all(s in x.spans for x in found for s in x.base)
    assert personal_data.train(["no data"]) is None


def _scores_loss(p, x, mask):
    out, kept = recurrent.forward(p, {d: x @ p[f"W{d}"] for d in "fb"}, mask, keep=True)
    return (out * mask[..., None] * 0.3).sum(), out, kept


def test_recurrent_gradients_match_differences():
    rng = np.random.default_rng(0)
    p = {k: v.astype(np.float64) for k, v in recurrent.initial(5, 4, 3).items()}
    x, mask = rng.normal(size=(6, 2, 5)), np.ones((6, 2))
    mask[4:, 1] = 0
    _, out, kept = _scores_loss(p, x, mask)
    grads, inputs = recurrent.backward(p, kept, np.broadcast_to(mask[..., None] * 0.3, out.shape))
    for d in "fb":
        grads[f"W{d}"] = np.tensordot(x, inputs[d], ((0, 1), (0, 1)))
    for name, g in grads.items():
        at = tuple(n // 2 for n in g.shape)
        moved = []
        for step in (1e-2, -1e-2):
            q = {k: v.copy() for k, v in p.items()}
            q[name][at] += step
            moved.append(_scores_loss(q, x, mask)[0])
        assert abs((moved[0] - moved[1]) / 2e-2 - g[at]) < 2e-3, name


def test_article_text_of_pages(spark, small):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{small}/pages.parquet").collect()}
    got = queries.page_texts(spark, small).collect()
    right = 0
    for r in got:
        article = re.search(r"<article>(.*?)(</article>|\Z)", pages[r.page_id], re.S)[1]
        blocks = [" ".join(unescape(re.sub(r"<[^>]*>", " ", b)).split()) for b in re.split(r"</?(?:p|h1)>", article)]
        right += r.text == "\n\n".join(b for b in blocks if b)
        assert r.n_chars == len(r.text)
    assert len(got) == len(pages) and right >= 0.97 * len(got)


def test_blocks_of_odd_markup():
    text = lambda html: [b.text for b in html_text.blocks(html)]
    assert text("") == [] and text("<script>var a='<p>x'</script>") == []
    assert text("a &amp; b<p>c<br>d  e<p>f</div><!-- g --><td x='>'>h<p") == ["a & b", "c d e", "f", "h"]
    assert text("<div hidden>a<p>b</div>c" + "<div>" * 5000 + "d") == ["c", "d"]
    assert html_text.main_texts(None, ["<p>x"]) == [""] and html_text.train([""]) is None


def test_only_hidden_elements_lose_their_text():
    text = lambda html: [b.text for b in html_text.blocks(html)]
    for shown in ('data-title="The hidden life of trees"', 'class="md:flex hidden lg:block"', 'aria-hidden="true"', "title='display: none'"):
        assert text(f"<article {shown}><p>a</article><p>b") == ["a", "b"], shown
    for unseen in ("hidden", 'class="x" HIDDEN=""', 'style="color: red; display: none"'):
        assert text(f"<article {unseen}><p>a</article><p>b") == ["b"], unseen
    assert text("<p>if <math><mi>x</mi></math> is <math/> one") == ["if x is one"]
    assert text("<p>a<svg class='i' viewBox=\"0 0 1 1\"/>b<p>c<svg><text>d</text></svg>e<title-card>f</title-card>") == ["ab", "cef"]


def test_blocks_keep_all_their_ancestors():
    text = lambda html: [b.text for b in html_text.blocks(html)]
    assert text("<div hidden>" + "<b>" * 200 + "a</div><p>b") == ["b"]
    shallow, deep = (html_text.blocks("<section class='comment-list'>" + "<div>" * n + "a") for n in (1, 100))
    assert shallow == deep != html_text.blocks("<div>" * 100 + "a")


def test_mixing_of_domains_that_are_hard_to_tell_apart(spark):
    members = spark.createDataFrame([(100, [0.55, 0.45]), (100, [0.45, 0.55])] * 20, "tokens long, shares array<double>")
    slope = domain_mix.fit_rates(members, [0.52, 0.48])
    rated = members.withColumn("rate", domain_mix._rate(F.col("shares"), slope)).collect()
    totals = [sum(r.tokens * r.rate * r.shares[k] for r in rated) for k in (0, 1)]
    assert abs(totals[0] / sum(totals) - 0.52) < 1e-3


def _rates_by_projected_gradient(tokens, shares, weights, steps=30_000):
    """The same least squares problem, solved over the rates themselves by accelerated projected gradient steps."""
    have = tokens @ shares
    target = weights * (have / weights).max()
    ridge = domain_mix.RIDGE * have
    largest = np.linalg.eigvalsh((shares / ridge).T @ (shares * tokens[:, None])).max()
    rates = ahead = np.ones(len(tokens))
    momentum = 1.0
    for _ in range(steps):
        missing = target - (tokens * ahead) @ shares
        new = np.maximum(0, ahead - (ahead - 1 - shares @ (missing / ridge)) / (1 + 2 * largest))
        after = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        rates, ahead, momentum = new, new + (momentum - 1) / after * (new - rates), after
    return rates


def test_rates_equal_those_of_a_plain_solver(spark):
    draw = np.random.default_rng(4)
    tokens, shares = draw.integers(10, 200, 60).astype(float), draw.dirichlet([0.4, 0.4, 0.4], 60)
    weights = np.array([0.7, 0.2, 0.1])
    members = spark.createDataFrame([(int(t), s.tolist()) for t, s in zip(tokens, shares)], "tokens long, shares array<double>")
    found = np.maximum(0, 1 + shares @ domain_mix.fit_rates(members, weights.tolist()))
    wanted = _rates_by_projected_gradient(tokens, shares, weights)
    assert (wanted == 0).any() and np.abs(found - wanted).max() < 0.02 * wanted.max()


def test_mixing_reaches_its_targets(spark):
    """Two kinds of text with words of their own, and a third that gets no weight."""
    kinds = {"news": "report minister said", "talk": "hello lol okay", "bad": "awful rotten nasty"}
    rows = [(i, " ".join([kinds[k], "word"] * 20), k) for i, k in enumerate(["news"] * 300 + ["talk"] * 100 + ["bad"] * 50)]
    docs = spark.createDataFrame([*rows, (None, None, None), (999, "", "x"), rows[0]], "doc_id long, text string, rate string")
    labels = spark.createDataFrame([(i, k) for i, _, k in rows if i % 2], "doc_id long, domain string")
    got = domain_mix.mixing_rates(docs, labels, {"news": 0.5, "talk": 0.5}).collect()
    assert len(got) == len(rows) + 3
    total = {k: sum(r.tokens * r.rate * r.shares[k] for r in got) for k in kinds}
    assert abs(total["news"] - total["talk"]) < 0.03 * total["news"] and total["bad"] < 0.02 * total["news"]
    assert all(abs(r.copies - r.rate) <= 1 for r in got)
    assert min(r.rate for r in got if r.doc_id is not None and r.doc_id < 300) > 0.95
    alone = domain_mix.mixing_rates(docs, labels.limit(0), {"news": 1.0}).collect()
    assert {r.copies for r in alone} == {1}
