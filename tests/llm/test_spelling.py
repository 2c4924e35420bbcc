"""Spelling variants against a comparison of all pairs of words."""

import random

from namelink.llm import spelling


def one_edit(a, b):
    """Whether one inserted, deleted or replaced character turns one word into the other."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def restated(n, times=10):
    near = {a: [b for b in n if one_edit(a, b)] for a in n}
    best = {a: min(near[a], key=lambda b: (-n[b], b), default=None) for a in n}
    form = {a: b if b and n[b] >= times * n[a] else None for a, b in best.items()}
    out = {}
    for a in n:
        root = a
        while form[root]:
            root = form[root]
        out[a] = (n[a], len(near[a]), form[a], n.get(form[a]), root)
    return out


def test_words_of_few_letters_equal_brute_force(spark):
    pick = random.Random(5)
    words = {"".join(pick.choices("abcé", k=pick.randint(4, 8))) for _ in range(900)} | {"ab", "abc", "b", "", "aaaaaaa", "aaaaaaaa"}
    n = {w: 10 ** pick.randrange(6) * pick.randint(1, 3) for w in sorted(words)}
    table = spark.createDataFrame(list(n.items()), "word string, n bigint").repartition(5)
    long = {w: c for w, c in n.items() if len(w) > 1}
    got = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling.group_spellings(table.where("length(word) > 1")).collect()}
    want = restated(long)
    assert got == want and any(v[4] not in (k, v[2]) for k, v in want.items())


def test_words_come_from_whole_texts(spark):
    texts = [None, "", "Grammar, GRAMMAR;grammar " * 4, "grammer x", "ÉCRITURE écriture", "grammer" + "\n" * 3 + "Écriture Écriture", "short a b c"]
    docs = spark.createDataFrame([(t, "x", "y") for t in texts], "text string, word string, n string").repartition(3)
    want = {("grammar", 12), ("grammer", 2), ("Écriture", 3), ("écriture", 1)}  # only A-Z change case
    assert {tuple(r) for r in spelling.count_words(docs).collect()} == want
    got = {r.word: (r.form, r.root, r.n) for r in spelling.spelling_variants(docs, times=6).collect()}
    assert got == {"grammar": (None, "grammar", 12), "grammer": ("grammar", "grammar", 2), "Écriture": (None, "Écriture", 3)}


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([(None,)], "text string")).count() == 0
