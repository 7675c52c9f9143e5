"""Encoding, token files, packing and BPE against the tokenizers library."""

import hashlib
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from wayledger.llm.bpe import MergeTrees, coder, encoded_texts, round_trip_digests
from wayledger.llm.packing import _Rows, pack_documents
from wayledger.llm.token_files import TokenFile, read_token_files, write_token_files
from wayledger.llm.token_ids import TextEncoder, tokenizer_file

#: Made up: pieces that stress the places where a text may be cut.
PIECES = ["a", "B", " ", "  ", "\n", "\t", "é", "\xa0", "\x1c", "\x85", "é", "'s", "'", ".", "<|endoftext|>"]
PIECES += ["1", "22", "日本", "\r", "İ", "Σ", "ß", "🙂", "the", "ing", "THE", "%%%", "word."]


def odd_texts(count, seed=1):
    rng = random.Random(seed)
    return ["".join(rng.choice(PIECES) for _ in range(rng.randint(0, 12))) for _ in range(count)]


def ids_of(name, text):
    return Tokenizer.from_file(tokenizer_file(name)).encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_piecewise_ids_equal_the_library(name):
    own, library = TextEncoder(tokenizer_file(name)), Tokenizer.from_file(tokenizer_file(name))
    for text in odd_texts(5_000):
        assert own.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_many_texts_at_once_while_words_are_forgotten(name, monkeypatch):
    monkeypatch.setattr(TextEncoder, "LIMIT", 300)
    own, library = TextEncoder(tokenizer_file(name)), Tokenizer.from_file(tokenizer_file(name))
    words = ["".join(random.Random(i).choices("abcdeéT", k=6)) for i in range(3_000)]
    texts = odd_texts(3_000, 3) + [" ".join(words[i : i + 20]) + ",\nThen" for i in range(0, 3_000, 20)]
    random.Random(4).shuffle(texts)
    for at in range(0, len(texts), 100):
        part = texts[at : at + 100]
        assert [i.tolist() for i in own.encode_all(part)] == [library.encode(t, add_special_tokens=False).ids for t in part]
        assert len(own.known) < 1_500


def test_packed_ids_are_handed_on_before_they_fill_memory():
    rows = _Rows(keep_ids=True)
    handed_on = []
    for i in range(600):
        rows.add(i, 0, np.zeros(4096, np.uint32), 4096, i, 0)
        handed_on += rows.take(20_000)
    assert len(handed_on) > 1 and max(b.nbytes for b in handed_on) < 5_000_000


def test_segment_tree_merges_leftmost_lowest_rank_first():
    rng = random.Random(5)
    merges, made = [], [0, 1, 2]
    for new in range(3, 40):
        merges.append((rng.choice(made), rng.choice(made), new))
        made.append(new)
    merges = list({(a, b): (a, b, c) for a, b, c in reversed(merges)}.values())[::-1]
    ranks = {(a, b): (i, c) for i, (a, b, c) in enumerate(merges)}

    def plain(word):
        word = list(word)
        while pairs := [(ranks[p][0], i) for i, p in enumerate(zip(word, word[1:], strict=False)) if p in ranks]:
            _, i = min(pairs)
            word[i : i + 2] = [ranks[word[i], word[i + 1]][1]]
        return word

    words = [[rng.randrange(3) for _ in range(rng.choice([0, 1, 2, 5, 17, 300]))] for _ in range(300)]
    assert MergeTrees(merges).apply(words) == [plain(w) for w in words]


def test_bpe_equals_the_library_both_ways():
    own, library = coder(tokenizer_file("word_bpe_49k.json")), Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    for text in odd_texts(3_000, 2):
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text) == ids
        assert own.decode(ids) == library.decode(ids, skip_special_tokens=False)


ROWS = [(None, "no id", 1), (1, None, 2), (2, "", 3), (3, "same", 4), (3, "same", 4), (3, "other text", 5), (9, "long word " * 3000, 6)]


def test_round_trip_digests_of_odd_rows(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, ids long")
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    wanted = []
    for doc, text, _ in ROWS:
        ids = library.encode(text or "", add_special_tokens=False).ids
        digests = [" ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)]
        wanted.append((doc, len(ids), *[hashlib.sha256(d.encode()).hexdigest() for d in digests]))
    assert sorted(map(tuple, round_trip_digests(docs, path).collect()), key=str) == sorted(wanted, key=str)
    assert {tuple(r.ids) for r in encoded_texts(docs.where("doc_id = 3"), path).collect()} == {
        tuple(ids_of("word_bpe_49k.json", t)) for t in ("same", "other text")
    }
    assert round_trip_digests(docs.limit(0), path).count() == 0


def test_token_files_hold_all_ids_in_order(spark, tmp_path):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, file long").repartition(3)
    folder = str(tmp_path / "ids")
    files = write_token_files(docs, folder, tokenizer_file("byte_bpe_50k.json"), length=64)
    found = sorted(read_token_files(files, folder).collect(), key=lambda r: r.start)
    at = 0
    for row, (doc, text, _) in zip(found, sorted(ROWS, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")), strict=True):
        ids = np.array([*ids_of("byte_bpe_50k.json", text or ""), 0], "<u4")
        assert (row.doc_id, row.start, row.n_tokens, row.ids_crc32) == (doc, at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    for file in files.collect():
        with pa.memory_map(f"{folder}/{file.file}.arrow") as source:
            table = pa.ipc.open_file(source).read_all()
        assert table.schema.field("ids").type == pa.list_(pa.uint16(), 64)
        assert sum(map(sum, table["mask"].to_pylist())) == file.tokens
        assert sum(len(part) for part in TokenFile(folder, file.file).ids(3, file.tokens)) == file.tokens - 3
    assert read_token_files(write_token_files(docs.limit(0), folder, tokenizer_file("byte_bpe_50k.json")), folder).count() == 0


def test_files_of_several_record_batches_are_read_back_whole(spark, tmp_path):
    """Sequences of 2 ids: a record batch holds 512 ids, and no document ends where one does."""
    texts = ["one two three " * 37, *["a few more words"] * 500]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    folder = str(tmp_path / "ids")
    found = read_token_files(write_token_files(docs, folder, tokenizer_file("byte_bpe_50k.json"), length=2), folder)
    sums = {r.doc_id: r.ids_crc32 for r in found.collect()}
    wanted = {t: zlib.crc32(np.array([*ids_of("byte_bpe_50k.json", t), 0], "<u4").tobytes()) for t in set(texts)}
    assert sums == {i: wanted[t] for i, t in enumerate(texts)}


@pytest.mark.parametrize("windows", [1, 8])
def test_packing_places_every_id_once(spark, windows):
    rng = random.Random(windows)
    rows = ROWS + [(i, " ".join(rng.choices(["cat", "dog", "sun"], k=rng.randint(1, 90))), i) for i in range(20, 400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start long").repartition(4, "doc_id")
    pieces = pack_documents(docs, tokenizer_file("word_bpe_49k.json"), length=128, windows=windows).collect()
    sequences, texts = {}, {}
    for p in pieces:
        ids = np.frombuffer(bytes(p.ids), "<u4")
        assert len(ids) == p.length and zlib.crc32(ids.tobytes()) == p.ids_crc32
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
        texts.setdefault((p.doc_id, p.doc_tokens), []).append((p.start, ids.tolist()))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 128
    total = sum(p.length for p in pieces)
    assert total == sum(len(ids_of("word_bpe_49k.json", t or "")) + 1 for _, t, _ in rows)
    for doc, text, _ in rows:
        if doc is not None and doc >= 9:
            ids = [*ids_of("word_bpe_49k.json", text), 2]
            assert sum((part for _, part in sorted(texts[doc, len(ids)])), []) == ids
    if windows > 1:
        assert total > 0.9 * 128 * len(sequences)
    assert pack_documents(docs.limit(0), tokenizer_file("word_bpe_49k.json")).count() == 0
