"""Line dedup against a brute-force search over all runs of lines."""

import random

import pytest

from wayledger.llm.line_dedup import drop_repeated_lines


def brute_force(docs: dict[int, str], least: int) -> dict[int, str]:
    """Try every run of every document against all runs that start earlier."""
    lines = {d: [(i, line.strip(" ")) for i, line in enumerate(t.split("\n")) if line.strip(" ")] for d, t in docs.items()}
    seen, gone = set(), {d: set() for d in docs}
    for d in sorted(docs):
        own = lines[d]
        for start in range(len(own)):
            for end in range(start + 1, len(own) + 1):
                run = tuple(line for _, line in own[start:end])
                if sum(len(line.split()) for line in run) >= least:
                    if run in seen:
                        gone[d].update(i for i, _ in own[start:end])
                    seen.add(run)
    return {d: "\n".join(line for i, line in enumerate(t.split("\n")) if i not in gone[d]) for d, t in docs.items()}


def cleaned(spark, docs, least):
    rows = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    return {r.doc_id: r.text for r in drop_repeated_lines(rows, least).collect()}


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_brute_force_on_random_texts(spark, seed):
    rng = random.Random(seed)
    pool = ["a", "b b", " b b", "c c c", "", "d d d d"]
    docs = {i: "\n".join(rng.choice(pool) for _ in range(rng.randint(1, 14))) for i in range(40)}
    assert cleaned(spark, docs, 7) == brute_force(docs, 7)


def test_copies_go_and_first_copy_stays(spark):
    long = "one two three four five"
    docs = {1: f"x\n{long}\ny", 2: f"{long}", 3: f"z\n\n{long}\nw", 4: "x\ny"}
    assert cleaned(spark, docs, 5) == {1: docs[1], 2: "", 3: "z\n\nw", 4: "x\ny"}


def test_odd_rows(spark):
    """Null ids, null and empty texts, repeated rows, other columns and an empty table."""
    text = "one two three"
    rows = [(None, text, 1), (5, text, 2), (5, text, 2), (5, "other", 3), (6, None, 4), (7, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start long")
    out = drop_repeated_lines(docs, 3)
    assert out.columns == ["doc_id", "text", "start", "lines_removed"]
    found = sorted(((r.doc_id, r.text, r.start, r.lines_removed) for r in out.collect()), key=str)
    assert found == sorted([(None, text, 1, 0), (5, "", 2, 1), (5, "other", 3, 0), (6, None, 4, 0), (7, "", None, 0)], key=str)
    assert drop_repeated_lines(docs.limit(0)).count() == 0
