"""Token ids of whole texts, for vocabulary files of the ``tokenizers`` library.

Words repeat far more often than texts, so texts are cut where no token can cross, some
megabytes at a time, and each distinct piece of them is looked up or encoded once; the ids
equal those of encoding the whole text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SAFE_BLANK = re.compile(r"(?<=\S) (?=\S)")
#: Marks that vocabularies treat as words of their own after a word.
MARKS = "!\"#$%&()*+,-./:;=?@[]^_`{|}~"
#: Words on which a vocabulary shows how it treats words and marks.
PROBES = ("a", "The", "words", "été", "Straße", "unbelievable", "niño", "Zyxwvut", "it", "ABC")
#: Bytes of text that are cut at once; a longer text is cut alone.
_CUT_BYTES = 4 << 20
#: New words that one call merges. Longer runs take longer for each word.
_MERGED_WORDS = 20


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder is TOKENIZER_DIR unless given."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _packed(ids: Sequence[int]) -> bytes:
    """Ids as 32-bit integers: a fraction of the room of a list, for the many that are remembered."""
    return pack(f"{len(ids)}I", *ids)


def byte_characters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def _is_latin(word: str) -> bool:
    return word.isalpha() and (word.isascii() or max(word) <= "\xff")


def _is_loose(piece: str) -> bool:
    """Whether white space at an end of a piece may belong to a token across the cut there."""
    if piece.isprintable():  # no white space but blanks, which are cut out
        return not piece
    if piece[-1].isspace():
        return True
    return piece[0].isspace() and (piece[0] != "\n" or (piece[1] != "\n" and piece[1].isspace()))


class TextEncoder:
    """Encodes many texts at once and remembers the ids of their words.

    A piece of text is what lies between two blanks. To vocabularies that keep white space,
    a line break begins a piece too, and every other piece has a blank before it.
    """

    LIMIT = 500_000

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.vocabulary = self.tokenizer.get_vocab_size()
        self._merge = self.tokenizer.model.tokenize
        self._bytes = byte_characters()
        self._blank = self._bytes[ord(" ")]
        whole = self._whole
        # With white space dropped before the vocabulary applies, a piece needs no leading blank.
        self.blank_free = whole("a b") == whole("a\nb") == whole("a") + whole("b") and whole("b") == whole(" b")
        self.line_break = b"" if self.blank_free else whole("\n")
        self.cuttable = self.blank_free or all(
            whole(f"a{m}\nThen b\n\nC") == whole(f"a{m}") + whole("\nThen") + whole(" b") + whole("\n\nC")
            and whole("\nThen") == self.line_break + whole("Then")
            for m in ("", *MARKS)
        )
        # ASCII words with blanks before them can be merged in a row if no token reaches across such a blank.
        tokens = self.tokenizer.get_vocab(with_added_tokens=False)
        self.begins = np.zeros(max(tokens.values()) + 1, bool)
        self.begins[[i for t, i in tokens.items() if t.startswith(self._blank)]] = True
        self.in_rows = not self.blank_free and not any(
            self._blank in t.lstrip(self._blank) and t.replace(self._blank, "").isascii() for t in tokens
        )

        self.marks = lru_cache(1 << 16)(whole)  # ids of the marks after a word
        self.known: dict[str, bytes] = {}
        self.plain_words = True
        before = "" if self.blank_free else " "
        probes = [w + m for w in PROBES for m in ("", *MARKS, "%%%", "!!")]
        self.plain_words = self._ids_of(probes) == [whole(before + p) for p in probes]
        self.known = {}

    def _whole(self, text: str) -> bytes:
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _shown(self, word: str) -> str:
        """A word in the byte alphabet, where ASCII letters stand for themselves."""
        return word if word.isascii() else word.encode().decode("latin-1").translate(self._bytes)

    def _merged(self, words: list[str]) -> dict[str, bytes]:
        """Ids of words of Latin letters, each with a blank before it if the vocabulary keeps blanks."""
        merge, blank = self._merge, "" if self.blank_free else self._blank
        rows = [w for w in words if w.isascii()] if self.in_rows else []
        ids = {w: _packed([t.id for t in merge(blank + self._shown(w))]) for w in words if not rows or not w.isascii()}
        if rows:
            joined = (blank + blank.join(rows[i : i + _MERGED_WORDS]) for i in range(0, len(rows), _MERGED_WORDS))
            stream = np.array([t.id for row in joined for t in merge(row)], np.uint32)
            starts, raw = (np.flatnonzero(self.begins[stream]) * 4).tolist(), stream.tobytes()
            ids.update(zip(rows, map(raw.__getitem__, map(slice, starts, [*starts[1:], len(raw)])), strict=True))
        return ids

    def _other(self, piece: str) -> bytes:
        """Ids of a piece that is no Latin word."""
        if not piece:
            return b""
        if self.blank_free:
            return self._whole(piece)
        if piece[0] != "\n":
            return self._whole(" " + piece)
        word = piece[1:].rstrip(MARKS)
        if self.plain_words and _is_latin(word):
            return self.line_break + _packed([t.id for t in self._merge(self._shown(word))]) + self.marks(piece[1 + len(word) :])
        return self._whole(piece)

    def _encoded(self, pieces: list[str]) -> list[bytes]:
        """Ids of distinct pieces not met before.

        Words and the marks after them are units of their own to the vocabulary, so the
        common pieces skip its general cutting rules; `plain_words` says whether the
        vocabulary at hand agrees.
        """
        if not self.plain_words:
            return [self._other(p) for p in pieces]
        words = [w if _is_latin(w) else "" for w in [p.rstrip(MARKS) for p in pieces]]
        if self.blank_free:
            words = [w.lower() for w in words]
        ids = self._merged(list(set(words) - {""}))
        marks = self.marks
        return [
            (ids[w] if len(w) == len(p) else ids[w] + marks(p[len(w) :])) if w else self._other(p)
            for p, w in zip(pieces, words, strict=True)
        ]

    def _ids_of(self, pieces: list[str]) -> list[bytes]:
        """Ids of pieces of text."""
        ids = list(map(self.known.get, pieces))
        if None in ids:
            new = list(dict.fromkeys([p for p, i in zip(pieces, ids, strict=True) if i is None]))
            self.known.update(zip(new, self._encoded(new), strict=True))
            ids = list(map(self.known.__getitem__, pieces))
        return ids

    def _loose_text(self, text: str) -> np.ndarray:
        """Ids of a text with white space beside blanks or at its ends."""
        first, *rest = _SAFE_BLANK.split(text)
        return np.frombuffer(self._whole(first) + b"".join(self._ids_of(rest)), np.uint32)

    def encode_all(self, texts: pa.Array | Sequence[str]) -> list[np.ndarray]:
        """Ids of whole texts as unsigned 32-bit integers."""
        texts = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
        if not len(texts):
            return []
        if not self.cuttable:
            return [np.frombuffer(self._whole(t), np.uint32) for t in texts.to_pylist()]
        if self.blank_free:
            cut = pc.replace_substring(texts, "\n", " ")
        else:  # each text as if after a line break, whose id is left out in the end
            cut = pc.replace_substring(pc.replace_substring(texts, "\n", " \n"), "\n \n", "\n\n")
            cut = pc.binary_join_element_wise("\n", cut, "")
        cut = pc.split_pattern(cut, " ")
        ends = cut.offsets.to_numpy()
        coded = cut.flatten().dictionary_encode()
        distinct = pa.ListArray.from_arrays([0, len(coded.dictionary)], coded.dictionary)
        pieces = pc.binary_join(distinct, " ")[0].as_py().split(" ")
        ids = self._ids_of(pieces)
        if len(self.known) > self.LIMIT:  # go on with what these texts needed
            self.known = dict(zip(pieces, ids, strict=True))
        sizes = np.fromiter(map(len, ids), np.int32, len(ids)) // 4
        lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), np.frombuffer(b"".join(ids), np.uint32))
        found = lists.take(coded.indices)
        bounds = found.offsets.to_numpy()[ends - ends[0]]
        stream, skip = found.values.to_numpy(), len(self.line_break) // 4
        out = [stream[a + skip : b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
        if not self.blank_free:
            loose = np.fromiter(map(_is_loose, pieces), bool, len(pieces))
            if loose.any():
                odd = np.logical_or.reduceat(loose[coded.indices.to_numpy()], ends[:-1] - ends[0])
                for i in np.flatnonzero(odd).tolist():
                    out[i] = self._loose_text(texts[i].as_py())
        return out

    def encode(self, text: str) -> np.ndarray:
        """Ids of one whole text."""
        return self.encode_all([text])[0]


def encoded_rows(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[tuple[int | None, np.ndarray]]:
    """The id (first column) and the token ids (second column) of every row, some rows at a time."""
    own = encoder(path)
    for batch in batches:
        if not batch.num_rows:
            continue
        turn = np.cumsum(pc.binary_length(batch.column(1)).to_numpy().astype(np.int64)) // _CUT_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(turn)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:], strict=False):
            part = batch.slice(start, end - start)
            yield from zip(part.column(0).to_pylist(), own.encode_all(part.column(1)), strict=True)


_ENCODERS: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """The process's encoder for a vocabulary file."""
    if path not in _ENCODERS:
        _ENCODERS[path] = TextEncoder(path)
    return _ENCODERS[path]
