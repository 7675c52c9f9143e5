"""N-gram join and connected components against brute force."""

import random
import re

import numpy as np
import pytest

from wayledger.llm.common import HashOf
from wayledger.llm.components import component_roots
from wayledger.llm.ngram_join import (
    _sets,
    commonness,
    ngram_set,
    overlap_counts,
    similar_documents,
    slice_signatures,
    thinned,
)


#: Counts that call no n-gram more common than another.
ALIKE = np.zeros(2**20, np.uint8)


def word_sets(texts, n):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        size = min(n, len(words)) or 1
        sets.append({tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set())
    return sets


def brute_force(rows, n, percent):
    """Compare all pairs and walk the links."""
    sets = word_sets([t for _, t in rows], n)
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min(rows[i][0] for i, h in enumerate(group) if h == g) for g in group}
    return {d: (len(s), least[g]) for (d, _), s, g in zip(rows, sets, group, strict=True)}


def random_rows(seed, count=160):
    """Texts of all lengths, most of them edited copies of one another."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)] + ["The", "of"]
    texts = ["", " \n", "The", "the", "of the"]
    while len(texts) < count:
        if len(texts) > 20 and rng.random() < 0.7:
            text = rng.choice(texts).split()
            for _ in range(rng.randint(0, 3)):
                if text:
                    text[rng.randrange(len(text))] = rng.choice(words)
        else:
            text = [rng.choice(words) for _ in range(rng.choice([2, 3, 9, 30, 80, 200]))]
        texts.append(" ".join(text))
    return list(enumerate(rng.sample(texts, len(texts))))


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80)])
def test_components_equal_brute_force(spark, n, percent):
    rows = random_rows(n)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r._id: (r.n_shingles, r.component_id) for r in similar_documents(docs, n, percent).collect()}
    assert found == brute_force(rows, n, percent)


def test_odd_rows(spark):
    """Null ids and texts, repeated rows and ids, columns named like inner ones, an empty table."""
    rows = [(None, "a b c", 1), (2, "a b c", 1), (2, "a b c", 1), (2, "x y z", 1), (3, None, 1), (4, "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n long")
    found = sorted((r.n_shingles, r.component_id) for r in similar_documents(docs, 3, 90).collect())
    assert found == [(0, 3), (0, 4), (1, -(2**63)), (1, -(2**63)), (1, -(2**63)), (1, 2)]
    assert similar_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_agree_on_a_slice(percent):
    rng = np.random.default_rng(percent)
    for size in [1, 2, 5, 9, 10, 40, 300, 2000]:
        for _ in range(60):
            own = np.unique(rng.integers(0, 2**64, size, np.uint64))
            drop = rng.integers(0, len(own) * (100 - percent) // 100 + 1)
            other = own[np.sort(rng.permutation(len(own))[drop:])]
            extra = int(100 * len(other) / percent) - len(own)
            other = np.unique(np.append(other, rng.integers(0, 2**64, max(0, extra), np.uint64)))
            both = len(np.intersect1d(own, other))
            if 100 * both >= percent * (len(own) + len(other) - both):
                for common in (ALIKE, rng.integers(0, 256, len(ALIKE), np.uint8)):
                    assert np.intersect1d(slice_signatures(own, percent, common), slice_signatures(other, percent, common)).size


@pytest.mark.parametrize("percent", [80, 90])
def test_unrelated_sets_share_no_slice(percent):
    rng = np.random.default_rng(percent)
    for size in [4, 7, 10, 14, 29, 43, 64, 96, 320, 2000]:
        found = [np.unique(slice_signatures(np.unique(rng.integers(0, 2**64, size, np.uint64)), percent, ALIKE)) for _ in range(200)]
        assert len(np.unique(np.concatenate(found))) == sum(map(len, found))


@pytest.mark.parametrize("percent", [80, 90])
def test_a_common_passage_makes_no_slice(percent):
    """Sets that have a tenth of their n-grams in common, which many others hold too, share no slice."""
    rng = np.random.default_rng(percent)
    passage = rng.integers(0, 2**64, 30, np.uint64)
    common = ALIKE.copy()
    common[passage & np.uint64(len(common) - 1)] = 20
    sets = [np.unique(np.append(passage, rng.integers(0, 2**64, 270, np.uint64))) for _ in range(200)]
    found = [np.unique(slice_signatures(s, percent, common)) for s in sets]
    assert len(np.unique(np.concatenate(found))) == sum(map(len, found))


def test_common_ngrams_are_told_from_chance(spark):
    texts = [f"in every one of them {i} " + " ".join(f"w{i}x{j}" for j in range(60)) for i in range(900)]
    docs = spark.createDataFrame([(0, 0, t.encode()) for t in texts], "_id long, _th long, text binary").repartition(3)
    counts = docs.mapInArrow(_sets(5), "_id long, _th long, n long, s1 long, s2 long, piece int, counts binary")
    cells = commonness(counts.where("piece is not null").select("piece", "counts"))
    [gram] = ngram_set(b"in every one of them", 5, HashOf())
    assert cells[int(gram) % len(cells)] >= 19 and (cells > 10).sum() == 1


def test_thinned_slices_link_the_same_sets():
    """Each slice is left in one row, and near copies, which share most slices, in few."""
    rng = np.random.default_rng(5)
    slices, marks = rng.integers(-50, 50, 90), rng.integers(-(2**62), 2**62, 60)[rng.integers(0, 60, 90)]

    def groups(slices, marks):
        group = {m: m for m in marks.tolist()}
        for _ in group:
            for s in set(slices.tolist()):
                members = marks[slices == s].tolist()
                least = min(group[m] for m in members)
                group.update(dict.fromkeys(members, least))
        return group

    left = thinned(slices, marks)
    assert groups(*left) == groups(slices, marks)
    assert len(np.unique(left[0][np.abs(left[0]) <= 50])) == np.sum(np.abs(left[0]) <= 50)
    near = thinned(np.tile(np.arange(100), 500), np.repeat(np.arange(500), 100))
    assert len(near[0]) == 100 + 2 * 499


def test_overlap_counts_dense_and_sparse():
    texts = [t.encode() for _, t in random_rows(9, 120)]
    sets = [ngram_set(t, 2, HashOf()) for t in texts]
    counts = overlap_counts(np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets]), len(sets))
    for i in range(0, 120, 7):
        for j in range(120):
            if i != j:
                assert counts[i, j] == len(np.intersect1d(sets[i], sets[j]))


def test_components_of_paths_stars_and_loops(spark):
    rng = random.Random(3)
    path = list(range(100, 140))
    rng.shuffle(path)
    edges = list(zip(path, path[1:], strict=False)) + [(1, i) for i in range(2, 30)] + [(50, 50), (61, 60), (60, 61)]
    found = component_roots(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == {
        **{i: 100 for i in path}, **{i: 1 for i in range(1, 30)}, 50: 50, 60: 60, 61: 60,
    }
    assert len(found) == 40 + 29 + 3
