"""Exact duplicates by chunk recipes against plain comparison."""

import hashlib
import random

import pyarrow as pa
import pytest

from wayledger.llm.exact_dedup import MOST, chunks, exact_duplicates, verified_size


def long_text(seed, words):
    rng = random.Random(seed)
    return " ".join(f"wörd{rng.randrange(900)}" for _ in range(words))


def brute_force(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(text or "", []).append(doc_id)
    return sorted(
        (d, max(groups[t or ""]), len(groups[t or ""]), hashlib.sha256((t or "").encode()).hexdigest()) for d, t in rows
    )


@pytest.mark.parametrize("id_bytes", [1, 8])
def test_groups_equal_brute_force(spark, id_bytes):
    """Also when identifiers start so short that many chunks share one."""
    texts = [long_text(i, n) for i, n in enumerate([0, 1, 50, 900, 4000, 9000] * 8)]
    # Long texts that differ in their first, a middle or their last letter only.
    texts += ["x" + texts[4][1:], texts[5][:30000] + "x" + texts[5][30001:], texts[5][:-1] + "x", "a" * 70000, "a" * 70001]
    rng = random.Random(4)
    rows = [(i, rng.choice(texts) if i >= len(texts) else texts[i]) for i in range(160)] + [(500, None), (501, "")]
    found = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), id_bytes).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == brute_force(rows)
    assert all(r.kept == (r.doc_id == r.keep_id) for r in found)


def test_short_identifiers_grow_until_each_stands_for_one_chunk(spark):
    texts = spark.createDataFrame([(f"text {i}",) for i in range(400)], "text string").selectExpr("cast(text as binary) text")
    assert verified_size(texts, 1) > 1


def test_chunks_follow_content():
    """A letter put in front changes the chunks around it only; chunks give back their text."""
    text = long_text(1, 20000).encode()
    own, moved, none = (list(map(bytes, c)) for c in chunks(pa.array([text, b"x" + text, b""], pa.binary()).slice(0, 3)))
    assert b"".join(own) == text and b"".join(moved) == b"x" + text and none == []
    assert len(set(own) & set(moved)) > len(own) * 0.8
    assert max(map(len, own)) <= MOST
    later = list(chunks(pa.array([b"other text", text], pa.binary()).slice(1, 1)))
    assert list(map(bytes, later[0])) == own


def test_odd_rows(spark):
    """Null and repeated ids, repeated rows, columns named like inner ones, an empty table."""
    rows = [(None, "a", 1), (None, "a", 1), (3, "b", 1), (3, "b", 1), (2, "b", 1), (3, "c", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, recipe long")
    found = sorted(((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in exact_duplicates(docs).collect()))
    assert found == [(0, 0, 2, False), (0, 0, 2, True), (2, 3, 3, False), (3, 3, 1, True), (3, 3, 3, False), (3, 3, 3, True)]
    assert exact_duplicates(docs.limit(0)).count() == 0
