"""Quality rules, toxicity, fingerprints, page text and chat format against brute force and round trips."""

import json
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from wayledger.llm import chat_format, toxicity
from wayledger.llm.html_text import (
    ContentWeights,
    Token,
    best_stretch,
    count_kinds,
    extract_main_text,
    fit_weights,
    learn_weights,
    main_text,
)
from wayledger.llm.quality import COVERAGE_LIMITS, LINE_LIMIT, with_quality
from wayledger.llm.simhash import as_text, fingerprints, likeness, near_fingerprints


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times, inside, seen, lines = Counter(windows), set(), set(), 0
    for i, window in enumerate(windows):
        if times[window] > 1:
            inside.update(range(i, i + 8))
    for line in text.split("\n"):
        lines += line in seen and bool(line.split())
        seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), lines, len(inside)


def test_quality_measures_equal_brute_force(spark):
    rng = random.Random(4)
    texts = [None, "", " \n\n", "été 日本\xa0x", "a b\na b\n\n\na b"]
    for _ in range(300):
        words = rng.choices(["a", "bb", "é#", "d", "e|"], k=rng.randint(1, 60))
        texts.append("".join(w + rng.choice([" ", " ", "\n", "\t"]) for w in words) * rng.choice([1, 1, 2]))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    found = with_quality(docs)
    for r in found.collect():
        n_words, *rest = plain_measures(texts[r.doc_id] or "")
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (n_words, *rest)
        assert r.base_failed == (n_words < 20 or 100 * rest[-1] > 30 * n_words)
        assert not (r.base_failed and r.kept)
    assert with_quality(docs.limit(0)).count() == 0


def test_quality_keeps_prose_and_rejects_repetition(spark):
    rng = random.Random(8)
    prose = " ".join(f"w{rng.randrange(5000)}" for _ in range(300))
    docs = spark.createDataFrame([(1, prose), (2, "\n".join(["one line of seven words comes again"] * 9))], "doc_id long, text string")
    assert {r.doc_id: r.kept for r in with_quality(docs).collect()} == {1: True, 2: False}


def plain_repeated_share(text, n):
    """Share of a text's characters in n-grams of words that it holds twice."""
    words = text.split()
    grams = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
    times = Counter(grams)
    inside = {j for i, gram in enumerate(grams) if times[gram] > 1 for j in range(i, i + n)}
    return sum(len(words[j]) for j in inside) / max(sum(map(len, words)), 1)


def test_quality_coverage_and_verdict_equal_brute_force(spark):
    rng = random.Random(12)
    texts = []
    for _ in range(150):
        lines = [" ".join(f"w{rng.randrange(300)}" for _ in range(rng.randint(4, 25))) for _ in range(rng.randint(1, 9))]
        texts.append("\n".join(lines + rng.choices(lines, k=rng.choice([0, 0, 1, 2, 4]))))
    kept = 0
    for r in with_quality(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        shares = {n: plain_repeated_share(texts[r.doc_id], n) for n in COVERAGE_LIMITS}
        assert [r[f"repeated_{n}_share"] for n in shares] == pytest.approx(list(shares.values()))
        lines = texts[r.doc_id].split("\n")
        again = [line for i, line in enumerate(lines) if line in lines[:i]]
        in_lines = sum(len(w) for line in again for w in line.split()) / len("".join(texts[r.doc_id].split()))
        assert r.dup_line_share == pytest.approx(in_lines)
        within = all(share <= COVERAGE_LIMITS[n] for n, share in shares.items()) and in_lines <= LINE_LIMIT
        assert r.kept == (within and not r.base_failed)
        kept += r.kept
    assert 0 < kept < len(texts)


def labelled_texts(seed, count, insults):
    """Made-up texts, of which every fourth holds an insult."""
    rng = random.Random(seed)
    syllables = ["ba", "do", "ki", "lu", "me", "ra"]
    neutral = [a + b + c for a in syllables for b in syllables for c in ["", *syllables]]
    texts, labels = [], []
    for i in range(count):
        words = rng.choices(neutral, k=rng.randint(3, 120))
        if i % 4 == 0:
            words.insert(rng.randrange(len(words)), rng.choice(insults))
        texts.append(" ".join(words))
        labels.append(int(i % 4 == 0))
    return texts, labels


def test_toxicity_finds_unseen_misspellings(spark):
    model = toxicity.fit(*labelled_texts(1, 1500, ["stupid", "worthless", "pathetic"]))
    texts, labels = labelled_texts(2, 400, ["stupidd", "worthles", "patheticc"])
    rows = [(i, t, 0.5) for i, t in enumerate(texts)] + [(-1, None, 0.0), (-2, "", 0.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    found = {r.doc_id: r for r in toxicity.with_toxicity(docs, model).collect()}
    assert sum(found[i].predicted == label for i, label in enumerate(labels)) > 0.95 * len(labels)
    assert found[-1].score == found[-2].score < 0.5
    assert toxicity.with_toxicity(docs.limit(0), model).count() == 0


def test_toxicity_slopes_equal_numeric_ones(monkeypatch):
    monkeypatch.setattr(toxicity, "BUCKETS", 50)
    known = toxicity.LabelledTexts(*labelled_texts(3, 12, ["stupid"]))
    rng = np.random.default_rng(1)
    params = [rng.normal(0, 1, (50, 3)), rng.normal(0, 1, (3, 2)), np.array([0.3, -0.4])]
    slopes, share = known.slopes(params, 2.0)

    def loss(params):
        vectors, softmax, bias = params
        words = [vectors[own].mean(0) for own in np.split(known.buckets, known.begin[1:])]
        stretches = [np.mean([words[w] for w in own], 0) for own in np.split(known.words, known.starts[1:])]
        total = 0.0
        for text, label in enumerate(known.wanted.astype(int)):
            of_text = np.flatnonzero(known.text_of == text)
            logits = sum(share[i] * stretches[i] for i in of_text) @ softmax + bias
            total += np.log(np.exp(logits).sum()) - logits[label]
        return total / len(known.wanted)

    for which, param in enumerate(params):
        for at in [tuple(rng.integers(param.shape)) for _ in range(12)]:
            up, down = [p.copy() for p in params], [p.copy() for p in params]
            up[which][at] += 1e-5
            down[which][at] -= 1e-5
            assert slopes[which][at] == pytest.approx((loss(up) - loss(down)) / 2e-5, abs=1e-7)


def test_toxicity_without_usable_labels(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.fit_on_labels(docs, labels)
    assert [r.predicted for r in toxicity.with_toxicity(docs, model).collect()] == [0, 0]


def test_near_fingerprints_equal_all_pairs(spark):
    rng = random.Random(6)
    prints = [rng.getrandbits(64) for _ in range(60)]
    for p in list(prints):
        for _ in range(4):
            prints.append(p ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints] + [None]
    found = near_fingerprints(spark.createDataFrame([(p, 0) for p in signed], "fingerprint long, a int"), radius=3).collect()
    distinct = sorted(set(signed) - {None})
    mask = (1 << 64) - 1
    wanted = {
        (a, b, n) for i, a in enumerate(distinct) for b in distinct[i + 1 :] if (n := bin((a ^ b) & mask).count("1")) <= 3
    }
    assert {tuple(r) for r in found} == wanted and len(found) == len(wanted)


def test_fingerprint_bits_equal_a_plain_vote(spark):
    rng = random.Random(9)
    texts = [" ".join(rng.choices(["a", "b", "été", "d", "e"], k=rng.randint(1, 30))) for _ in range(40)]
    pairs = {(a, b) for t in texts for a, b in zip(t.split(), [*t.split()[1:], None], strict=True)}
    hashed = spark.createDataFrame(sorted(pairs, key=str), "a string, b string").select("a", "b", F.xxhash64("a", "b")).collect()
    votes = {(a, b): h for a, b, h in hashed}
    found = fingerprints(spark.createDataFrame(list(enumerate(texts)), "k long, text string"), "text", ["k"])
    for k, fingerprint in found.collect():
        words = texts[k].split()
        own = [votes[pair] for pair in zip(words, [*words[1:], None], strict=True)]
        for bit in range(64):
            balance = sum(1 if h >> bit & 1 else -1 for h in own)
            assert (fingerprint >> bit & 1) == (balance > 0)


def test_fingerprints_follow_the_text(spark):
    rng = random.Random(7)
    text = " ".join(f"w{rng.randrange(900)}" for _ in range(400))
    other = " ".join(f"w{rng.randrange(900)}" for _ in range(400))
    rows = [(1, text), (2, text), (3, text.replace("w1 ", "x ")), (4, other), (5, ""), (6, None), (7, "\t \n"), (8, "one"), (8, "one")]
    prints = fingerprints(spark.createDataFrame(rows, "k long, text string"), "text", ["k"])
    found = {r.k: r.fingerprint for r in prints.collect()}
    assert found[1] == found[2] and found[5] == found[6] == found[7] == 0 != found[8]
    own = prints.where("k = 1").select(F.col("fingerprint").alias("a"))
    near = {r.k: r.n for r in prints.crossJoin(own).select("k", likeness(F.col("a"), F.col("fingerprint")).alias("n")).collect()}
    assert near[2] == 1.0 and near[3] > 0.8 and near[4] < 0.5
    assert all(len(r[0]) == 16 for r in prints.select(as_text(F.col("fingerprint"))).collect())


#: Made up: a page whose article stands between everything that is none.
PAGE = """<html><head><title>t</title><style>p{}</style></head><body class="has-sidebar"><header><h1>Site</h1></header>
<nav><a href=x>Home</a></nav><div class="cookie-notice">We use cookies</div><article><header><h1>Big &eacute;vent</h1></header>
<p>First  <b>pa</b>ragraph<br>goes on<div class="ad">Buy now</div><p>Second &amp; last</article>
<section id=comments><p>Reader says that this is a very good text</section><aside>More</aside><form>Join <input></form>
<script>var a = "<p>no</p>";</script><footer>&copy; Site</footer></body></html>"""


def test_page_text_is_the_article(spark):
    wanted = "Big évent First paragraph goes on Second & last"
    assert main_text(PAGE, ContentWeights()) == wanted
    plain = PAGE.replace("<article>", "<div>").replace("</article>", "</div>").replace("<header><h1>Big", "<h1>Big")
    assert main_text(plain.replace("vent</h1></header>", "vent</h1>"), ContentWeights()) == wanted
    rows = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (None, "u", "just text"), (5, "u", "<p"), (5, "u", "<p")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = extract_main_text(pages, fit_weights(pages)).collect()
    assert {(r.page_id, r.text) for r in found} == {(1, wanted), (2, ""), (3, ""), (None, "just text"), (5, "<p")}
    assert len(found) == 6 and all(r.n_chars == len(r.text) for r in found)
    assert extract_main_text(pages.limit(0), fit_weights(pages.limit(0))).count() == 0


@pytest.mark.parametrize(
    ("attributes", "shown"),
    [
        ('style="overflow:hidden"', True), ('class="overflow-hidden"', True), ('aria-hidden="false"', True),
        ('hidden="until-found"', True), ('title="display:none"', True), ("data-hidden", True),
        ("hidden", False), ('hidden=""', False), ("aria-hidden=true", False), ('style="color:red; display: none"', False),
    ],
)
def test_only_hidden_elements_are_left_out(attributes, shown):
    page = f"<body><p>One two three<div {attributes}><p>four five six</div></body>"
    assert main_text(page, ContentWeights()) == "One two three" + " four five six" * shown


@pytest.mark.parametrize("outer", ["article", "div"])
def test_ids_made_from_headings_lose_no_text(outer):
    body = '<section id="related-work"><h2 id="search">One</h2><p id="social-login">two</section>'
    assert main_text(f"<{outer}>{body}<p>three</{outer}>", ContentWeights()) == "One two three"


def test_inside_an_article_whole_class_names_count():
    page = '<article><p class="ad-hoc">One<p class="comment-syntax">two<div class="box ad">no</div><div class="related-posts">no</div></article>'
    assert main_text(page, ContentWeights()) == "One two"


@pytest.fixture(scope="module")
def usual_weights():
    """Learned from pages with menus, adverts and footers around an article of paragraphs."""
    return learn_weights(sum((count_kinds(PAGE) for _ in range(50)), Counter()))


def test_paragraphs_in_elements_of_their_own_are_kept(usual_weights):
    short = "".join(f"<div>Short paragraph number {i}.</div>" for i in range(5))
    assert main_text(f"<body>{short}</body>", usual_weights) == " ".join(f"Short paragraph number {i}." for i in range(5))
    page = f"<body><div>Headline</div><div>{'long text ' * 40}</div><div>Last line</div></body>"
    assert main_text(page, usual_weights) == "Headline " + "long text " * 40 + "Last line"


@pytest.mark.parametrize("attributes", [
    'div id="comments"', 'section id="comments"', 'div id="cookie-notice"', 'div class="left-sidebar"', 'div class="newsletter-box"',
])
@pytest.mark.parametrize("around", ["article", "main"])
def test_what_is_no_article_inside_one_is_left_out(usual_weights, around, attributes):
    page = f"<{around}><p>First words.</p><{attributes}><p>These are not.</p></{attributes.split()[0]}><p>Last words.</p></{around}>"
    assert main_text(page, usual_weights) == "First words. Last words."


@pytest.mark.parametrize("attributes", ['section id="related-work"', 'h2 id="search"', 'div class="comment-syntax"', 'div class="has-sidebar"'])
def test_names_that_tell_the_subject_leave_the_text(usual_weights, attributes):
    page = f"<article><p>First words.</p><{attributes}>These too.</{attributes.split()[0]}><p>Last words.</p></article>"
    assert main_text(page, usual_weights) == "First words. These too. Last words."


@pytest.mark.parametrize("tag", ["<script ", "<p ", "<![CDATA[", "</div "])
def test_unclosed_tags_take_no_longer_than_other_text(tag):
    start = time.perf_counter()
    main_text(tag * (100_000 // len(tag)), ContentWeights())
    assert time.perf_counter() - start < 1


def test_best_stretch_equals_brute_force():
    rng = random.Random(6)
    for _ in range(40):
        parts = [Token(rng.choice(["word p", "tag p", "tag div"]), rng.choice([None, "a", "a b c"])) for _ in range(14)]
        weights = ContentWeights({"word p": 0.7, "tag p": -0.9, "tag div": -1.6})
        scores = [weights.score(t) for t in parts]
        best = max(sum(scores[i:j]) for i in range(15) for j in range(i, 15))
        assert sum(scores[best_stretch(parts, weights)]) == pytest.approx(best)


def test_a_form_around_the_page_keeps_its_text():
    prose = " ".join(f"w{i}" for i in range(60))
    fields = '<label for="q">Find</label><input id="q"><select><option>A</select><button>Go</button>'
    for inner, wanted in [("<article><p>Short</p></article>", "Short"), (f"<div><p>{prose}</p></div>", prose), ("<p>Your name", "")]:
        assert main_text(f'<body><form action="x.aspx">{fields}{inner}</form></body>', ContentWeights()) == wanted


def test_a_teaser_in_an_article_does_not_replace_the_main_text():
    prose = "".join(f"<p>{' '.join(f'w{i}x{j}' for j in range(30))}</p>" for i in range(5))
    usual = f"<body><div><nav>Home</nav></div><div>Menu</div><article><h1>Title</h1>{prose}</article><div>Imprint</div></body>"
    teaser = f"<body><div>{prose}</div><div>More</div><article><p>Read this too</p></article></body>"
    learned = learn_weights(sum((count_kinds(page) or Counter() for page in [usual] * 20 + [teaser]), Counter()))
    for weights in (ContentWeights(), learned):
        assert " ".join(re.sub("<[^>]*>", " ", prose).split()) in main_text(teaser, weights)
    assert main_text(usual, learned) == " ".join(re.sub("<[^>]*>", " ", f"Title {prose}").split())


#: Made up: pieces of text that could be taken for control strings.
CONTROL = ["\\", "#", "##", "### ", "<", "/", "</turn>", "\n", "c", ":", ": ", "é", "\\c", "ok"]


@pytest.mark.parametrize("seed", range(3))
def test_chat_round_trip(seed):
    rng = random.Random(seed)

    def text(most):
        return "".join(rng.choice(CONTROL) for _ in range(rng.randint(0, most)))

    for _ in range(3_000):
        turns = [(text(3), text(9)) for _ in range(rng.randint(0, 3))] + [("assistant", text(9))]
        formatted, spans = chat_format.format_turns(turns)
        assert chat_format.read_turns(formatted) == turns
        said = "".join(chat_format.unescape(formatted[a:b]) for a, b in spans)
        assert said == "".join(t for r, t in turns if r == "assistant")


def test_layouts_become_the_same_turns(spark):
    """Made-up chats: each known layout says the same."""
    records = [
        {"prompt": "hi", "response": "ho"},
        {"prompt": "hi", "completion": "ho"},
        {"answer": "ho", "question": "hi"},
        {"instruction": "hi", "output": "ho"},
        {"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "ho"}]},
        {"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "ho"}]},
    ]
    rows = [(i, json.dumps(r)) for i, r in enumerate(records)] + [(90, None), (91, "[1]"), (92, "{"), (93, '{"a": 1}')]
    made = chat_format.format_records(spark.createDataFrame(rows, "conv_id long, record string"))
    found = {r.conv_id: r for r in chat_format.read_back(made).collect()}
    for i in range(len(records)):
        assert [tuple(t) for t in found[i].turns] == [("user", "hi"), ("assistant", "ho")] and found[i].loss_text == "ho"
    assert all(found[i].turns == [] for i in (90, 91, 92, 93))
    assert {r.layout for r in made.where("conv_id >= 90").collect()} == {"unknown"}


def test_odd_records_stop_no_task_and_lose_no_text(spark):
    """Chats made up for the test: other types, half a character, deep nesting, fields of no mapping."""
    deep = '{"prompt": "a", "response": "b", "x": ' + "[" * 500 + "]" * 500 + "}"
    records = [
        ('{"prompt": 5, "response": true}', [("user", "5"), ("assistant", "true")]),
        ('{"prompt": "\\ud800x", "response": null}', [("user", "\ufffdx"), ("assistant", "")]),
        (deep, [("user", "a"), ("assistant", "b")]),
        ("[" * 200_000, []),
        ('{"id": 7, "messages": [{"role": "user", "name": "Ann", "content": "a"}, {"role": 1, "content": 2}, "b"]}', [("user", "a"), ("1", "2"), ("", "b")]),
        ('{"instruction": "a", "output": "b", "prompt": "c", "meta": {"input": 1}}', [("user", "a"), ("assistant", "b")]),
        ('{"ask": "a", "tell": "b"}', [("user", "a"), ("assistant", "b")]),
    ]
    own = {**chat_format.LAYOUTS, "own": {"turns": [("user", "ask"), ("assistant", "tell")]}}
    rows = spark.createDataFrame([(i, r) for i, (r, _) in enumerate(records)], "conv_id long, record string")
    found = {r.conv_id: [tuple(t) for t in r.turns] for r in chat_format.read_back(chat_format.format_records(rows, own)).collect()}
    assert found == {i: turns for i, (_, turns) in enumerate(records)}


def test_records_of_turns_keep_order_and_nulls(spark):
    rows = [(1, 1, "assistant", None), (1, 0, "user", "q"), (None, 0, None, "x")]
    records = chat_format.records_of_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {r.conv_id: [tuple(t) for t in r.turns] for r in chat_format.read_back(chat_format.format_records(records)).collect()}
    assert found == {1: [("user", "q"), ("assistant", "")], None: [("", "x")]}
