import random
import re
from collections import Counter, defaultdict

from accesslens.llm import spelling


def _one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def _variants(words: dict[str, int]) -> set[tuple]:
    near = defaultdict(list)
    for a in words:
        near[a] = [b for b in words if _one_edit(a, b)]
    best = {w: min(near[w], key=lambda b: (-words[b], b)) for w in words if near[w]}
    form = {w: b for w, b in best.items() if words[b] >= 2 * words[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), words[form[w]] if w in form else None) for w, n in words.items()}


def test_variants_equal_a_comparison_of_all_words(spark):
    rng = random.Random(5)
    words = {"".join(rng.choices("abé", k=rng.randint(5, 9))): rng.choice([3, 4, 7, 16, 16, 40, 90]) for _ in range(500)}
    long = "ab" * 200
    words |= {long: 9, long[1:]: 3, long[:150] + "x" + long[151:]: 4, long + "c": 20, "aaaaa": 3, "aaaaaa": 6, "aaaaaaa": 12, "zzzzz": 5}
    found = spelling.spelling_variants(spark.createDataFrame(list(words.items()), "word string, n long"))
    assert {tuple(r) for r in found.collect()} == _variants(words)


def test_words_are_runs_of_latin_letters(spark):
    rng = random.Random(6)
    texts = [" ".join(rng.choices(["Straße", "ÀBC", "naïve", "WORDS", "x", "can't", "日本", "a×b", "Ünder9score"], k=40)) for _ in range(60)]
    texts += ["", None, "word " * 20_000]
    wanted = Counter()
    for text in texts:
        wanted.update(re.sub("[A-Z]", lambda m: m[0].lower(), run) for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    docs = spark.createDataFrame([(k, t, "w") for k, t in enumerate(texts)], "doc_id long, text string, word string")
    words = spelling.latin_words(docs)
    assert {r.word: r["count"] for r in words.groupBy("word").count().collect()} == wanted
    frequent = {w: n for w, n in wanted.items() if len(w) >= 5 and n >= 3}
    assert {r.word: r.n for r in spelling.frequent_words(words).collect()} == frequent


def test_no_words_have_no_variants(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0
    assert spelling.spelling_variants(spark.createDataFrame([("alone", 3)], "word string, n long")).collect()[0].root == "alone"
