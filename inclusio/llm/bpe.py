"""Encode and decode texts by byte-pair encoding, in time linear in their length.

Replaying merges one by one is slow on long words.  Instead, an Aho-Corasick
automaton finds the longest token at a position, and a token may follow
another only if no earlier merge would join text across their border.  Where
the longest token does not fit, a shorter one is tried, and a position that
leads nowhere is never tried again.  The result is exactly that of the merges.

Decoding looks ids up in one table of all tokens' bytes and their offsets.
"""

from __future__ import annotations

import json
import os
import re
import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from inclusio.llm.texts import keyed_texts, text_slices

WORD_END = "</w>"

#: Last characters of words stand for themselves plus the word end.  They are
#: moved to a range of their own, so that every symbol is one character.
LAST = 0xE000

#: Chunks of text whose ids a Python worker remembers before it starts afresh.
REMEMBERED_CHUNKS = 400_000

REMEMBERED_PAIRS = 300_000

#: Marks that a tokenizer keeps apart from the word before them.
ENDING_MARKS = ".,;:!?%&*$#|"

#: Letters before this code point do not change the letters beside them.
LATIN_END = 0x250

DECODED_IDS = 1 << 20


class Merges:
    """The tokens and merges of a byte-pair encoding.

    A token's rank is its place in the list of merges, after all symbols.
    Merges of lower rank happen first, and of equal ones the leftmost.
    """

    def __init__(self, vocab: dict[str, int], merges: list):
        import ahocorasick

        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in merges]
        made = {a + b for a, b in pairs}
        symbols = [t for t in vocab if t not in made]
        rank = {t: i for i, t in enumerate(symbols)}
        self.texts = [chr(LAST + ord(t[0])) if t[1:] == WORD_END else t for t in symbols]
        self.ids = [vocab[t] for t in symbols]
        self.parts = [(i, i) for i in range(len(symbols))]
        self.joined: dict[tuple[int, int], int] = {}
        for a, b in pairs:
            left, right = rank[a], rank[b]
            self.joined[left, right] = rank[a + b] = len(self.texts)
            self.texts.append(self.texts[left] + self.texts[right])
            self.ids.append(vocab[a + b])
            self.parts.append((left, right))
        self.ids = [np.array(i, "<u4").tobytes() for i in self.ids]
        self.sizes = list(map(len, self.texts))
        self.apart: dict[int, bool] = {}
        # Merges never give a token whose own parts would have been merged otherwise.
        reached = [True] * len(symbols)
        for token in range(len(symbols), len(self.texts)):
            left, right = self.parts[token]
            reached.append(reached[left] and reached[right] and self._stay_apart(left, right, token))
        self.automaton = ahocorasick.Automaton()
        by_text = {t: i for i, t in enumerate(self.texts) if reached[i]}
        for text, token in by_text.items():
            self.automaton.add_word(text, token)
        self.automaton.make_automaton()
        self.shorter = [next((by_text[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in by_text), -1) for t in self.texts]

    def _stay_apart(self, left: int, right: int, before: int) -> bool:
        """Whether no merge ranked below ``before`` joins text across the
        border of two tokens.  Their merges are undone from the last to the
        first; at each point, the symbols at the border are those that the
        encoder saw then."""
        while True:
            if self.joined.get((left, right), before) < before:
                return False
            # The later of the two merges is undone; of equal ones, the right one
            # was made last.
            if left > right:
                inner = self.parts[left][1]
                if inner != left:
                    before, left = left, inner
                    continue
                inner = self.parts[right][0]
                if inner == right:
                    return True
                before, right = right + 1, inner
            else:
                inner = self.parts[right][0]
                if inner != right:
                    before, right = right + 1, inner
                    continue
                inner = self.parts[left][1]
                if inner == left:
                    return True
                before, left = left, inner

    def fit(self, left: int, right: int) -> bool:
        """Whether the second token can follow the first.  The table of pairs
        is filled as pairs occur."""
        if len(self.apart) > REMEMBERED_PAIRS:
            self.apart.clear()
        fits = self.apart[left << 32 | right] = self._stay_apart(left, right, len(self.texts))
        return fits

    def encode(self, word: str) -> bytes:
        """Ids of one word, given as its byte symbols without a word end."""
        word = word[:-1] + chr(LAST + ord(word[-1]))
        longest, sizes, shorter, apart, end_of_word = self.automaton.iter_long, self.sizes, self.shorter, self.apart, len(word)
        found: list[int] = []
        dead: set[int] = set()
        at, last, token = 0, -1, next(longest(word))[1]
        while True:
            end = at + sizes[token]
            if end not in dead:
                fits = last < 0 or apart.get(last << 32 | token)
                if fits or fits is None and self.fit(last, token):
                    found.append(token)
                    if end == end_of_word:
                        return b"".join([self.ids[t] for t in found])
                    at, last, token = end, token, next(longest(word, end))[1]
                    continue
            token = shorter[token]
            while token < 0:
                # Nothing fits here: shorten the token before.
                dead.add(at)
                at -= sizes[last]
                token = shorter[found.pop()]
                last = found[-1] if found else -1


class Encoder:
    """Ids of texts for a tokenizer file that drops white space and marks word
    ends.  The file's own rules normalise texts and cut them into words.

    No rule looks across a space or a line end, so texts are cut there and the
    ids of chunks are remembered.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        spec, tokenizer = json.loads(tokenizer_json), Tokenizer.from_str(tokenizer_json)
        if spec["model"]["type"] != "BPE" or spec["model"].get("end_of_word_suffix") != WORD_END:
            raise ValueError(f"not a byte-pair encoding with {WORD_END} at word ends")
        self.normalize, self.cut = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str
        self.merges = Merges(spec["model"]["vocab"], spec["model"]["merges"])
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.added_pattern = re.compile("(" + "|".join(map(re.escape, self.added)) + ")") if self.added else None
        self.known: dict[str, bytes] = {"": b""}
        self.words: dict[str, bytes] = {}
        # Most words are Latin letters and perhaps marks behind them.  What the
        # tokenizer makes of each letter is looked up once.
        latin = filter(str.isalpha, map(chr, range(LATIN_END)))
        words = {c: self.cut(self.normalize(c)) for c in latin}
        self.letters = {ord(c): w[0][0] for c, w in words.items() if len(w) == 1}
        self.plain = re.compile(f"([{''.join(map(chr, self.letters))}]+)([{re.escape(ENDING_MARKS)}]*)")

    def _ids(self, chunk: str) -> bytes:
        ids = []
        for part in self.added_pattern.split(chunk) if self.added_pattern else [chunk]:
            if part in self.added:
                ids.append(np.array(self.added[part], "<u4").tobytes())
            elif part:
                ids += [self.merges.encode(word) for word, _ in self.cut(self.normalize(part))]
        return b"".join(ids)

    def _chunk(self, chunk: str) -> bytes:
        plain = self.plain.fullmatch(chunk)
        if not plain:
            return self._ids(chunk)
        stem, marks = plain.groups()
        if marks not in self.known:
            self.known[marks] = self._ids(marks)
        word = stem.translate(self.letters)
        if word not in self.words:
            self.words[word] = self.merges.encode(word)
        return self.words[word] + self.known[marks]

    def of(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        parts = [text.replace("\n", " ").split(" ") for text in texts]
        if len(self.known) > REMEMBERED_CHUNKS:
            self.known, self.words = {"": b""}, {}
        for chunk in set().union(*parts).difference(self.known):
            self.known[chunk] = self._chunk(chunk)
        return [b"".join(map(self.known.__getitem__, chunks)) for chunks in parts]


def _read(tokenizer_file: str | None) -> str:
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def encode(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit) of every text, as
    the tokenizer gives them without special tokens around the text.

    Null and empty texts have no ids.  Rows that share a ``doc_id`` are encoded
    one by one; other columns are ignored; an empty table gives no rows.
    """
    tokenizer_json = _read(tokenizer_file)

    def run(batches):
        # Python workers serve many tasks; what they know is kept between them.
        kept = sys.__dict__.setdefault("_bpe_encoders", {})
        encoder = kept.get(tokenizer_json) or kept.setdefault(tokenizer_json, Encoder(tokenizer_json))
        for batch in batches:
            column = batch.column("text")
            for i, j, _, _ in text_slices(column):
                ids = encoder.of(column.slice(i, j - i).to_pylist())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(i, j - i), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return keyed_texts(docs).mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary")


class Decoder:
    """All tokens' bytes in one buffer, each with a space before it, and where
    each id's bytes start."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        if spec["decoder"]:
            raise ValueError("only tokenizers without a decoder of their own, which put a space between tokens")
        tokens = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        texts = [b" " + tokens[i].encode() if i in tokens else b"" for i in range(max(tokens) + 1)]
        self.offsets = np.cumsum([0, *map(len, texts)])
        self.bytes = np.frombuffer(b"".join(texts), np.uint8)

    def text(self, ids: np.ndarray) -> bytes:
        out = []
        for i in range(0, len(ids), DECODED_IDS):
            part = ids[i : i + DECODED_IDS]
            start, size = self.offsets[part], self.offsets[part + 1] - self.offsets[part]
            # Every byte's place: its own number, moved to where its token starts.
            moved = np.repeat(start - np.cumsum(size) + size, size)
            out.append(self.bytes[moved + np.arange(len(moved))].tobytes())
        return b"".join(out)[1:]


def decode(encoded: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """The rows of :func:`encode` with ``text``, read back from ``ids``: the
    tokens with a space between them, special ones included.  Ids that the
    tokenizer lacks give nothing; null ids give an empty text."""
    tokenizer_json = _read(tokenizer_file)

    def run(batches):
        decoder = Decoder(tokenizer_json)
        for batch in batches:
            column = batch.column("ids")
            sizes = np.cumsum([0, *(len(x.as_buffer()) if x.is_valid else 0 for x in column)])
            i = 0
            while i < len(column):
                j = max(i + 1, int(np.searchsorted(sizes, sizes[i] + (DECODED_IDS << 1), "right")) - 1)
                texts = [decoder.text(np.frombuffer(x.as_buffer(), "<u4").astype(np.int64)) if x.is_valid else b"" for x in column.slice(i, j - i)]
                yield pa.RecordBatch.from_arrays([*(c.slice(i, j - i) for c in batch.columns), pa.array(texts, pa.binary()).cast(pa.string())], [*batch.schema.names, "text"])
                i = j

    kept = encoded.select("doc_id", "ids")
    return kept.mapInArrow(run, f"doc_id {kept.schema['doc_id'].dataType.simpleString()}, ids binary, text string")
