"""Personal data that only the character model can find. All addresses are made up for the test."""

from __future__ import annotations

import os

import duckdb
import pytest

from accesslens.llm import personal_data


@pytest.fixture(scope="module")
def model():
    names = ["anna.schmidt", "bob", "carla_jones", "dieter.braun"]
    texts = [f"{'please ' * (i % 9)}write to {names[i % 4]}@mail{'xyz'[i % 3]}.example.org or come by {'soon ' * 9}" for i in range(200)]
    return personal_data.train(texts)


def test_spans_do_not_end_with_the_windows_that_hold_a_digit(model, monkeypatch):
    texts = ["x" * k + " write to anna.schmidt@müller-bau.de or come by soon " + "and so on " * 20 for k in range(100)]
    texts += ["a" * 5000 + "@müller-bau.de today"]
    found = list(personal_data._model_spans(model, texts))
    step = personal_data.WINDOW - 2 * personal_data.CONTEXT
    monkeypatch.setattr(personal_data, "_tiles", lambda t: list(range(-personal_data.CONTEXT, len(t) - personal_data.CONTEXT, step)))
    assert found == list(personal_data._model_spans(model, texts))
    assert sum("anna.schmidt@müller-bau.de" in [t[a:b] for a, b, _ in s] for t, s in zip(texts, found)) > 50


def test_additions_may_extend_what_the_patterns_find(monkeypatch):
    text = "to müller@example.org, a@example.org"
    spans = [(3, 21, "email"), (22, 36, "email")]
    monkeypatch.setattr(personal_data, "_model_spans", lambda p, texts: iter([spans]))
    base, both = next(personal_data.find_spans({"any": None}, [text]))
    assert [text[a:b] for a, b, _ in base] == ["ller@example.org", "a@example.org"]
    assert both == sorted([*base, spans[0]])


def test_other_forms_are_found_in_held_out_texts(data_root):
    """Texts and made-up data differ from those of the training."""
    table = os.path.join(data_root, "sf0.01", "documents.parquet")
    texts = [t for (t,) in duckdb.sql(f"select text from '{table}' where text is not null order by hash(text)").fetchall()]
    learned = personal_data.train(texts[::2])
    held_out = personal_data.compose([t for t in texts[1::2] if t], 1000, seed=99)
    found, missed, wrong = 0, 0, 0
    for (_, spans), (base, both) in zip(held_out, personal_data.find_spans(learned, [t for t, _ in held_out])):
        new, wanted = set(both) - set(base), set(spans) - set(base)
        found, missed, wrong = found + len(new & wanted), missed + len(wanted - new), wrong + len(new - wanted)
    assert found + missed > 700 and found / (found + missed) > 0.9 and found / (found + wrong) > 0.95
    probes = {
        "write to jörg.weiß@exämple.de today": ["jörg.weiß@exämple.de"],
        "please call (212) 555-0142 now": ["(212) 555-0142"],
        "visit 2001:db8::a9e for it": ["2001:db8::a9e"],
        "server 10.0.0.300 is down": [],
        "on 2026-03-04 at 10:20:30 we met": [],
    }
    spans = [[t[a:b] for a, b, _ in both] for t, (_, both) in zip(probes, personal_data.find_spans(learned, list(probes)))]
    assert spans == list(probes.values())


def test_what_the_model_finds_must_have_the_substance_of_its_kind():
    good = [("10.0.0.30", "ip"), ("fe80::1", "ip"), ("4111.1111.1111.1111", "card"), ("030/1234567", "phone"), ("é@b.org", "email")]
    bad = [("10.0.0.300", "ip"), ("4111.1111.1111.1111", "ip"), ("4111.1111.1111.1112", "card"), ("12345678", "phone"), ("a@b", "email"), ("@b.org", "email")]
    assert all(personal_data._plausible(f"x {t} y", 2, 2 + len(t), kind) for t, kind in good)
    assert not any(personal_data._plausible(f"x {t} y", 2, 2 + len(t), kind) for t, kind in bad)
    assert not personal_data._plausible("1030/12345678", 1, 12, "phone")
    assert personal_data._whole_address("to jörg.weiß@exämple.de.", 4, 15) == (3, 23)
