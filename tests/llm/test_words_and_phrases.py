"""Spelling variants and collocations against brute force, on small texts made up for the tests."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tabulon.llm import collocations, spelling
from tabulon.session import ship_package


@pytest.fixture(scope="module", autouse=True)
def package(spark):
    ship_package(spark)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def variants(texts, least_letters, least_count, ratio):
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", lower(t)))
    counts = {w: n for w, n in counts.items() if len(w) >= least_letters and n >= least_count}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= ratio * counts[w] else None
    out = []
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return Counter(out)


@pytest.mark.parametrize("block_words", [7, 100_000])
def test_spelling_variants(spark, monkeypatch, block_words):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block_words)
    random = np.random.default_rng(block_words)
    words = ["".join(random.choice(list("eaotxé"), random.integers(3, 8))) for _ in range(150)]
    words += ["straße", "strasse", "strase", "e" * 40, "e" * 41, "o" * 300, "o" * 299 + "x", "ÉCOLE", "école", "Ecole", "a÷bcdx", "naïve", "naive"]
    texts = [" ".join(random.choice(words, 60, p=(p := 1 / np.arange(1, len(words) + 1)) / p.sum())) for _ in range(60)]
    texts += [" ".join(words), " ".join(words), None, "", "日本語 12345", "eaotx-eaotx_eaotx\x00eaotx", texts[0], " ".join(words[-13:])]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(4)
    got = spelling.spelling_variants(docs, 4, 2, 2)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert Counter(map(tuple, got.collect())) == variants(texts, 4, 2, 2)
    assert spelling.spelling_variants(docs.where("false")).count() == 0


def phrases(rows, least, top):
    n, f = Counter(), Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", lower(text)):
            words = re.findall("[^ \t]+", piece)
            n[lang or "und"] += len(words)
            f.update((lang or "und", tuple(words[i : i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = {key: a for key, a in f.items() if a >= least and len(key[1]) > 1}
    inside = {(lang, p[i:j]) for (lang, p), a in found.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= f[lang, p[i:j]]}
    out = {}
    for (lang, p), a in found.items():
        if (lang, p) not in inside:
            parts = ((f[lang, p[:k]], f[lang, p[k:]], k) for k in range(1, len(p)))
            score, _, l, r = min((1000 * a * n[lang] // (l * r), k, l, r) for l, r, k in parts)
            out.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), l, r))
    return [(lang, i + 1, p.decode(), -a, l, r, n[lang], -score) for lang, all_ in out.items() for i, (score, a, p, l, r) in enumerate(sorted(all_)[:top])]


def test_collocations(spark):
    random = np.random.default_rng(2)
    words = ["New", "york", "city", "hall", "of", "the", "É", "é", "a b", "𝒳", "￮", "x\x00y"]
    texts = ["".join(w + random.choice([" ", "  ", "\t", ", ", ". ", "\n"], p=[0.7, 0.1, 0.05, 0.05, 0.05, 0.05]) for w in random.choice(words, 80)) for _ in range(40)]
    texts += ["new york city hall of", "NEW YORK CITY"] * 10 + [None, "", ",;", "the the the the the the the the"]
    rows = [(t, [None, "und", "en", "de"][i % 4]) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, lang string").repartition(4)
    got = collocations.collocations(docs, least=5, top=60)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == sorted(phrases(rows, 5, 60))
    assert collocations.collocations(docs.where("false")).count() == 0


def test_frequent_phrases_become_text_about_once(spark):
    # Made up for the test: 40 texts, each read by a task of its own, say the same and a word of their own.
    same = " ".join(f"word{i}" for i in range(50))
    docs = spark.createDataFrame([(i, f"{same} own{i}", "en") for i in range(40)], "id long, text string, lang string").repartition(40, "id")
    made = []
    found = collocations.phrase_texts

    def noted(docs, frequent):
        made.append(found(docs, frequent).count())
        return found(docs, frequent)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(collocations, "phrase_texts", noted)
        got = collocations.frequent_phrases(docs, 40).collect()
    # 50 words, then phrases of two to five words, and the number of all words.
    assert len(got) == 50 + 49 + 48 + 47 + 46 + 1 and {r.f for r in got} == {40, 40 * 51}
    assert made[0] < 2 * len(got)


def test_phrases_with_one_fingerprint_are_told_apart(monkeypatch):
    monkeypatch.setattr(collocations, "mixed", lambda x: x & np.uint64(0))
    texts = pa.RecordBatch.from_pydict({"id": [0, 0], "text": ["a b c a", "a c"], "lang": ["en", None]})
    rows = pa.Table.from_batches(collocations._count([texts], (1,), None)).group_by("check").aggregate([("n", "sum")])
    assert sorted(rows["n_sum"].to_pylist()) == [1, 2, 3]
