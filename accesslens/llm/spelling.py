"""Groups of spelling variants: words one edit apart, each led by its most frequent form.

Near words are found by walking all words at once through a trie that is stored
as a table of edges. A walk is a row (word, position, node, edits). Joining the
rows with the edges takes every walk one edge further, with at most one letter
replaced or left out over its whole length. A walk that used its edit and
reaches the end of a word has found a neighbour.

An edit lies in the first or the second half of a word. So there is one trie of
the words and one of the reversed words, and a walk starts after the half that
it shares with its neighbours. Few words share so much, which keeps the walks few.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.llm.staging import stored

LEAST_LETTERS = 5
LEAST_COUNT = 3


def latin_words(docs: DataFrame) -> DataFrame:
    """(doc_id, word) for every run of Latin letters in ``text``, lower-cased within A to Z. A null text has none."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit("([A-Za-z\\u00C0-\\u00FF]+)"))).alias("run"))
    plain = F.octet_length("run") == F.length("run")
    lower = F.when(plain, F.lower("run")).otherwise(F.translate("run", ascii_uppercase, ascii_lowercase))
    return runs.select("doc_id", lower.alias("word"))


def frequent_words(words: DataFrame, letters: int = LEAST_LETTERS, count: int = LEAST_COUNT) -> DataFrame:
    """(word, n) for the words of at least ``letters`` letters that occur at least ``count`` times."""
    counts = words.filter(F.length("word") >= letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.filter(F.col("n") >= count)


def _node(depth: Column) -> Column:
    """The trie node that the first ``depth`` letters of a spelling lead to."""
    return F.xxhash64("side", F.left("spelling", depth))


def _shared(letters: Column) -> Column:
    """How many letters a spelling shares with neighbours that are not longer, if the edit comes after them."""
    half = F.floor(letters / 2)
    return F.when(F.col("side") == 0, half).otherwise(letters - half).cast("int")


def _two_rows(df: DataFrame, names: tuple[str, str], first: tuple[Column, Column], second: tuple[Column, Column]) -> DataFrame:
    """Two rows with the columns ``names`` for every row of ``df``."""
    rows = F.array(*[F.struct(*[value.alias(name) for value, name in zip(row, names)]) for row in (first, second)])
    return df.select(F.explode(rows).alias("row")).select("row.*")


def _edges(spellings: DataFrame) -> DataFrame:
    """The tries' edges: (node, label, child, found), with the spelling that ends at the child, if one does.

    Letters without a branch between them share an edge, so a long word takes no
    more steps than a short one.
    """
    letters = F.length("spelling")
    starts = F.array(_shared(letters), _shared(letters + 1))
    steps = F.transform(
        F.sequence(_shared(letters), letters),
        lambda d: F.struct(d.alias("depth"), _node(d).alias("node"), F.substring("spelling", d + 1, F.lit(1)).alias("next")),
    )
    passed = spellings.select("side", "spelling", F.explode(steps).alias("step")).select("side", "spelling", "step.*")
    forks = passed.groupBy("node").agg((F.min("next") != F.max("next")).alias("fork")).filter("fork")
    ends = (F.col("depth") == letters) | F.array_contains(starts, F.col("depth"))
    kept = passed.join(forks, "node", "left").filter(ends | F.col("fork"))
    paths = kept.groupBy("side", "spelling").agg(F.sort_array(F.collect_list("depth")).alias("depths"))
    edge = F.explode(F.arrays_zip(F.slice("depths", 1, F.size("depths") - 1).alias("a"), F.slice("depths", 2, F.size("depths")).alias("b")))
    pairs = paths.select("side", "spelling", edge.alias("edge")).select("side", "spelling", "edge.*")
    return pairs.select(
        _node(F.col("a")).alias("node"),
        F.substring("spelling", F.col("a") + 1, F.col("b") - F.col("a")).alias("label"),
        _node(F.col("b")).alias("child"),
        F.when(F.col("b") == letters, F.col("spelling")).alias("found"),
    ).groupBy("node", "label", "child").agg(F.max("found").alias("found"))


def _advanced(walks: DataFrame, edges: DataFrame) -> DataFrame:
    """Every walk after each edge that it can take."""
    size = F.length("label")
    rest = F.substring("spelling", F.col("position") + 1, size + 1)
    same = F.left(rest, size)
    unedited = F.col("edits") == 0
    step = lambda taken, letters, edits: F.when(taken, F.struct((F.col("position") + letters).alias("position"), edits.alias("edits")))
    steps = F.array(
        step(same == F.col("label"), size, F.col("edits")),
        step(unedited & (F.length(same) == size) & (F.levenshtein(same, "label", 1) == 1), size, F.lit(1)),
        step(unedited & (F.length(rest) > size) & (F.levenshtein(rest, "label", 1) == 1), size + 1, F.lit(1)),
    )
    moved = walks.join(edges, "node").select("side", "spelling", "child", "found", F.explode(steps).alias("step"))
    return moved.filter("step is not null").select("side", "spelling", F.col("child").alias("node"), "found", "step.*")


def near_words(words: DataFrame) -> DataFrame:
    """(word, near): every two of the distinct ``words`` that differ by one letter put in, left out or replaced, both ways round."""
    spellings = _two_rows(words, ("side", "spelling"), (F.lit(0), F.col("word")), (F.lit(1), F.reverse("word")))
    edges = stored(_edges(spellings), "trie-edges")
    start = _shared(F.length("spelling"))
    walks = spellings.select("side", "spelling", _node(start).alias("node"), start.alias("position"), F.lit(0).alias("edits"))
    pairs = None
    while pairs is None or not walks.isEmpty():
        moved = stored(_advanced(walks, edges), "trie-walks")
        over = F.col("position") == F.length("spelling")
        met = moved.filter(over & (F.col("edits") == 1) & F.col("found").isNotNull()).select("side", "spelling", "found")
        pairs = met if pairs is None else pairs.unionByName(met)
        walks = moved.filter(~over).drop("found")
    forward = lambda c: F.when(F.col("side") == 0, F.col(c)).otherwise(F.reverse(c))
    both = pairs.select(forward("spelling").alias("a"), forward("found").alias("b")).filter(F.levenshtein("a", "b") == 1)
    return _two_rows(both, ("word", "near"), (F.col("a"), F.col("b")), (F.col("b"), F.col("a"))).distinct()


def _with_roots(forms: DataFrame) -> DataFrame:
    """(word, root) for words with a form: where following the forms ends.

    Counts at least double with every form, so chains are short; each pass follows them twice as far.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        followed = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        roots = followed.drop("next")
        if followed.filter("next is not null").isEmpty():
            return roots


def spelling_variants(words: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every row of ``words`` (word, n).

    A word's form is its most frequent near word, the first in code-point order
    among equals, if that occurs at least twice as often. Its root is where
    following the forms ends, which is the word itself if it has none.
    """
    near = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_count")), "near")
    best = near.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_count")).alias("less"), F.col("near").alias("form"))).alias("best")
    )
    twice = -F.col("best.less") >= 2 * F.col("n")
    led = stored(
        words.join(best, "word", "left").select(
            "word",
            F.when(twice, F.col("best.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(twice, -F.col("best.less")).alias("form_n"),
        ),
        "forms",
    )
    found = led.join(_with_roots(led.filter("form is not null")), "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
