"""Collocations against a plain count of all phrases. The texts are made up."""

import collections
import random
import re

import pytest

from ledgerlake.llm import collocations


def plain(rows, least, top):
    f, n = collections.Counter(), collections.Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            w = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(w)
            f.update((lang, tuple(w[i:i + k])) for k in range(1, 5) for i in range(len(w) - k + 1))
    f = {key: count for key, count in f.items() if count >= least}
    covered = {(lang, w[i:i + k]) for (lang, w), a in f.items() for k in range(2, len(w)) for i in range(len(w) - k + 1) if 100 * a >= 80 * f[lang, w[i:i + k]]}
    best = collections.defaultdict(list)
    for (lang, w), a in f.items():
        if len(w) > 1 and (lang, w) not in covered:
            score, k = min((2_000_000 * a // (f[lang, w[:k]] + f[lang, w[k:]]), k) for k in range(1, len(w)))
            best[lang].append((-score, -a, " ".join(w).encode(), f[lang, w[:k]], f[lang, w[k:]]))
    return sorted((lang, i, p.decode(), -a, l, r, n[lang], -s) for lang, found in best.items() for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    words = "tuli Mena soko rami é bora☃ x".split()
    signs = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", " ; "]
    texts = [(rng.choice(["aa", "bb", None]), "".join(rng.choice(words) + rng.choice(signs) for _ in range(rng.randint(0, 60)))) for _ in range(150)]
    return texts + [texts[0]] * 9 + [("aa", None), ("aa", ""), (None, " \t.,\n"), ("cc", "tuli"), ("aa", "mena " * 3000)]


@pytest.mark.parametrize("sample", [0.0, 0.125, 1.0])
def test_collocations_equal_a_plain_count(spark, rows, monkeypatch, sample):
    """Whatever the sample proposes: nothing, a part, or all."""
    monkeypatch.setattr(collocations, "SAMPLE_SHARE", sample)
    df = spark.createDataFrame([(*r, "x") for r in rows], "lang string, text string, phrase string").repartition(3)
    got = collocations.collocations(df, least=5, top=40)
    assert sorted(map(tuple, got.collect())) == plain(rows, 5, 40)


def test_no_texts_have_no_collocations(spark, rows):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
