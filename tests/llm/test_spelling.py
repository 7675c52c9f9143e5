"""Spelling variants against brute force."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from wayledger.llm import spelling
from wayledger.llm.spelling import edited_words, spelling_variants


def near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    long, short = (a, b) if len(a) > len(b) else (b, a)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def brute_force(texts):
    lower = {c: c + 32 for c in range(65, 91)}
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    result = {}
    for w, n in counts.items():
        found = sorted((-counts[v], v) for v in counts if near(v, w))
        form = found[0][1] if found and -found[0][0] >= 10 * n else None
        result[w] = (form, n, len(found), counts.get(form))
    rows = {}
    for w, (form, n, n_near, form_n) in result.items():
        root = w
        while result[root][0]:
            root = result[root][0]
        rows[w] = (form, root, n, n_near, form_n)
    return rows


def some_texts():
    """Words of a small alphabet, some very frequent, with misspellings made up for the test."""
    rng = random.Random(8)
    words = ["".join(rng.choice("abéÉB") for _ in range(rng.choice([5, 7, 8, 9]))) for _ in range(250)]
    texts = []
    for i in range(300):
        text = [rng.choice(words[: 2 + i % 250]) for _ in range(40)]
        text.append(rng.choice(["information"] * 30 + ["informatin", "informatiom"]))
        texts.append(rng.choice([" ", "-", "1"]).join(text))
    # A way over two forms: 300, then 30, then 3 times.
    texts += ["chainword " * 300, "chainwore " * 30, "chaimwore " * 3, "x" * 3000 + " " + "x" * 2999, "x" * 3000 + " " + "x" * 2999]
    return [*texts, None, "", "Ünìcode", "ünìcode"]


@pytest.mark.parametrize("at_a_time", [12_000_000, 150])
def test_variants_equal_brute_force(spark, monkeypatch, at_a_time):
    """Also when the filters are broadcast in many rounds."""
    monkeypatch.setattr(spelling, "_FILTERED", at_a_time)
    texts = some_texts()
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    found = spelling_variants(docs).collect()
    wanted = brute_force(texts)
    assert {r.word: tuple(r)[1:] for r in found} == wanted and len(found) == len(wanted)
    assert wanted["chaimwore"][:2] == ("chainwore", "chainword")


def test_no_words(spark):
    docs = spark.createDataFrame([("short words",), (None,)], "text string")
    assert spelling_variants(docs).count() == 0
    assert spelling_variants(docs.limit(0)).count() == 0
    with pytest.raises(ValueError, match="twice as often"):
        spelling_variants(docs, times=1)


def test_each_edited_word_comes_once_with_its_hash():
    letters = np.array(sorted(map(ord, "abc")), np.uint32)
    word = "abbca"
    codes = np.array([list(map(ord, word))], np.uint32)
    found = {}
    with np.errstate(over="ignore"):
        for _, place, letter, hashes in edited_words(codes, letters):
            for p, c, h in zip(place.tolist(), letter.tolist(), hashes.tolist(), strict=True):
                edited = word[:p] + (chr(c) if c else "") + word[p + 1 :]
                assert edited not in found
                found[edited] = h
        for edited, h in found.items():
            own = np.array(list(map(ord, edited)), np.uint64)
            assert int((own * spelling._weights(len(edited))).sum(dtype=np.uint64)) == h
    assert {len(e) for e in found} == {4, 5} and len(found) == 4 + 6
