"""Spelling variants against comparing every two words; the words are made up for the tests."""

import random

import pytest

from hourvault.llm import spellings


def _one_error(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _words(seed, n, letters="abé"):
    rng = random.Random(seed)
    return {"".join(rng.choice(letters) for _ in range(rng.randrange(2, 10))): rng.randrange(1, 40) for _ in range(n)}


@pytest.mark.parametrize("n", [1, 2, 50, 200])
def test_index_finds_every_word_that_shares_the_intact_part(n):
    words = list(_words(n, n))
    intact = [len(w) // 2 for w in words]
    given, found = spellings.WordIndex(words).near(words, intact)
    assert sorted(zip(given.tolist(), found.tolist(), strict=True)) == [
        (i, j) for i, a in enumerate(words) for j, b in enumerate(words)
        if _one_error(a, b) and b.startswith(a[:intact[i]])]


@pytest.mark.parametrize("index_words", [1 << 15, 20])
def test_forms_and_roots(spark, monkeypatch, index_words):
    monkeypatch.setattr(spellings, "INDEX_WORDS", index_words)
    n = _words(7, 250) | {"x" * 30_000: 9, "x" * 29_999: 3, "loné": 1}
    rows = [(w, k, 0) for w, k in n.items()] + [(None, 3, 0)]
    near = {w: sorted((o for o in n if _one_error(w, o)), key=lambda o: (-n[o], o)) for w in n if len(w) < 99}
    near |= {"x" * 30_000: ["x" * 29_999], "x" * 29_999: ["x" * 30_000]}
    form = {w: near[w][0] if near[w] and n[near[w][0]] >= 2 * n[w] else None for w in n}

    def root(w):
        return root(form[w]) if form[w] else w

    got = spellings.spelling_forms(spark.createDataFrame(rows, "word string, n long, near int")).collect()
    assert len(got) == len(n)
    assert {r["word"]: (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in got} == {
        w: (n[w], len(near[w]), form[w], n.get(form[w]), root(w)) for w in n}


def test_vocabulary_of_whole_texts(spark):
    docs = spark.createDataFrame([("Maison,maison MAISON œuvre " + "riverside " * 5000,), (None,), ("",), ("ÉTÉS étés étés étés",)],
                                 "text string")
    assert {r["word"]: r["n"] for r in spellings.count_words(docs, least_length=4).collect()} == {
        "maison": 3, "riverside": 5000, "étés": 3}
    assert spellings.spelling_forms(spellings.count_words(docs.limit(0))).count() == 0
