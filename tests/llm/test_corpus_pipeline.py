"""Stages of the corpus pipeline."""

import random

from corpus_pipeline import keep_one_of_similar, reject_low_quality, reject_toxic, remove_repeated_lines, run


def test_unlike_texts_stay_under_null_and_repeated_ids(spark):
    texts = [" ".join(f"{name}{i}" for i in range(40)) for name in "abcdef"]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[2]), (7, texts[3]), (7, texts[4]), (8, texts[5])]
    copies = [(9, texts[0] + " more"), (9, texts[5]), (7, texts[3])]
    wordless = [(None, ""), (7, " "), (7, None)]
    docs = spark.createDataFrame(rows + copies + wordless, "doc_id long, text string")
    kept = [(r.doc_id, r.text or "") for r in keep_one_of_similar(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([*rows, (None, ""), (7, " "), (7, "")], key=str)


def _prose(seed, count=120):
    """Made-up text without repeats."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abdeiklmnorstu", k=7)) for _ in range(count))


def test_run_removes_what_each_stage_rejects_and_keeps_the_rest(spark, tmp_path):
    """Made-up documents: clean ones, insults, junk, a near copy, and a passage that two of them share."""
    clean = {i: _prose(i) for i in range(60)}
    insulting = {100 + i: _prose(100 + i) + " stupid worthless idiot stupid worthless idiot stupid worthless" for i in range(40)}
    passage = _prose("shared", 70)
    others = {
        200: "too short", 201: "", 202: None, 203: "\n".join(["the same line comes over and over again"] * 20),
        204: clean[3].replace(clean[3].split()[50], "changed"),
        205: _prose(205) + "\n" + passage, 206: _prose(206) + "\n" + passage + "\n" + _prose(207),
    }
    rows = [(i, text, "en", "made up", len(text or "")) for i, text in (clean | insulting | others).items()]
    folder = str(tmp_path)
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i >= 100)) for i in [*clean, *insulting]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = reject_low_quality(spark, docs, folder)
    assert {r.doc_id for r in good.collect()} == {*clean, *insulting, 204, 205, 206}
    assert {r.doc_id for r in reject_toxic(spark, good, folder).collect()} == {*clean, 204, 205, 206}
    texts = {r.doc_id: (r.text, r.n_chars) for r in remove_repeated_lines(spark, docs.where("doc_id > 204"), folder).collect()}
    left = _prose(206) + "\n" + _prose(207)
    assert texts == {205: (others[205], len(others[205])), 206: (left, len(left))}

    pieces = run(spark, folder).collect()
    assert {r.doc_id for r in pieces} == {*clean, 205, 206}
    assert sum(r.length for r in pieces) == sum({r.doc_id: r.doc_tokens for r in pieces}.values())
