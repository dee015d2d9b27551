"""Encode and decode texts with a public byte-pair vocabulary, sharing work between words.

The encoding of a word's prefix ends in one token that fits the encoding of what
comes before it, so the last token of every prefix is all that has to be known.
The distinct words of a batch, sorted, are the depth-first order of their trie:
a stack holds the last tokens along the current path, and what two words have in
common is worked out once.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.text import unused

KEPT_WORDS = 300_000  # in a worker's memory, before it starts anew

#: Capitals new in Unicode 16, which Python's tables lack, and their small letters.
NEW_CAPITALS = str.maketrans(
    {0x1C89: 0x1C8A, 0xA7CB: 0x264, 0xA7CC: 0xA7CD, 0xA7DA: 0xA7DB, 0xA7DC: 0x19B} | {c: c + 32 for c in range(0x10D50, 0x10D66)})
NEW_CAPITAL = regex.compile("[" + "".join(map(chr, NEW_CAPITALS)) + "]")

WHITE_SPACE = regex.compile(r"\p{White_Space}+")

_state: dict[str, WordEncoder] = {}


def read_tokenizer(path: str) -> dict:
    """The parts of a tokenizer file (BPE with word ends, lower case) that encoding needs."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
    return {"vocab": spec["model"]["vocab"], "merges": [tuple(m) for m in spec["model"]["merges"]], "split": split,
            "end": spec["model"]["end_of_word_suffix"], "special": {t["content"]: t["id"] for t in spec["added_tokens"]}}


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte: its own, or the next free one from 256 on."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    free = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(free)) for b in range(256)]


class Decoder:
    """Texts of token ids: the tokens, word ends and special ones included, joined by spaces."""

    def __init__(self, spec: dict):
        self.tokens = {str(i): token for token, i in [*spec["vocab"].items(), *spec["special"].items()]}

    def text(self, ids: Iterable[str]) -> str:
        return " ".join([self.tokens[i] for i in ids if i in self.tokens])


class Endings:
    """Which tokens end at each letter of a word, read from left to right.

    All that counts of what was read is its longest end that some token begins
    with; that end is the state, and what follows from it is kept.
    """

    def __init__(self, tokens: Iterable[str]):
        self.tokens = set(tokens)
        self.begun = {t[:i] for t in self.tokens for i in range(1, len(t) + 1)}
        self.known: dict[str, tuple[str, tuple[str, ...]]] = {}

    def after(self, read: str) -> tuple[str, tuple[str, ...]]:
        """The state after a state and one more letter, and the tokens that end there, longest first."""
        found = self.known.get(read)
        if found is None:
            state = read
            while state and state not in self.begun:
                state = state[1:]
            found = self.known[read] = state, tuple(state[i:] for i in range(len(state)) if state[i:] in self.tokens)
        return found


class WordEncoder:
    """Token ids of words, kept for the words met so far."""

    def __init__(self, spec: dict):
        self.vocab, self.end = spec["vocab"], spec["end"]
        self.ranks = {pair: rank for rank, pair in enumerate(spec["merges"])}
        self.made = {a + b: (rank, a, b) for (a, b), rank in self.ranks.items()}
        self.letters = byte_letters()
        self.inner = Endings(t for t in self.vocab if not t.endswith(self.end))
        self.last = Endings(t.removesuffix(self.end) for t in self.vocab if t.endswith(self.end))
        self.inner.begun |= self.last.begun  # so one state serves both
        self.fits: dict[tuple[str, str], bool] = {}
        self.ids: dict[str, str] = {}
        self.chunk_ids: dict[str, str] = {}
        self.chunk_texts: dict[str, str] = {}
        self.decoder = Decoder(spec)
        self.pattern = regex.compile(spec["split"].replace(r"\s", r"\p{White_Space}"))
        self.special = spec["special"]
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")

    def _fit(self, before: str, token: str) -> bool:
        """Whether the two stay as they are side by side.

        They don't if a merge across their border comes up before the merges that
        made the parts at the border; merges of one rank go from left to right.
        """
        limit = 1 << 60
        single = (-1, "", "")
        while True:
            if self.ranks.get((before, token), 1 << 60) < limit:
                return False
            left, right = self.made.get(before, single), self.made.get(token, single)
            if left[0] < 0 and right[0] < 0:
                return True
            if left[0] > right[0]:
                limit, before = left[0], left[2]
            else:
                limit, token = right[0] + 1, right[1]

    def _choose(self, tokens: tuple[str, ...], length: int, end: str, lasts: list[str]) -> tuple[str, int]:
        """The one of the tokens that ends the encoding of the first ``length`` letters, and its start."""
        for token in tokens:
            start, token = length - len(token), token + end
            if not start:
                return token, 0
            pair = lasts[start], token
            fits = self.fits.get(pair)
            if fits is None:
                fits = self.fits[pair] = self._fit(*pair)
            if fits:
                return token, start
        raise ValueError(f"no token of {tokens} ends the word")

    def learn(self, words: set[str]) -> None:
        """Encode distinct words along their trie."""
        if len(self.ids) + len(words) > KEPT_WORDS:
            self.ids.clear()
            self.fits.clear()
        known, path = self.ids, ""
        lasts, starts, states = [""], [0], [""]
        letters = self.letters
        for word in sorted(w for w in words if w not in known):
            spelled = "".join([letters[b] for b in word.encode()])
            shared, most = 0, min(len(spelled) - 1, len(lasts) - 1)
            if path[:most] == spelled[:most]:
                shared = most
            else:
                while path[shared] == spelled[shared]:
                    shared += 1
            del lasts[shared + 1 :], starts[shared + 1 :], states[shared + 1 :]
            for length in range(shared + 1, len(spelled)):
                state, ending = self.inner.after(states[-1] + spelled[length - 1])
                token, start = self._choose(ending, length, "", lasts)
                states.append(state)
                lasts.append(token)
                starts.append(start)
            ending = self.last.after(states[-1] + spelled[-1])[1]
            token, at = self._choose(ending, len(spelled), self.end, lasts)
            tokens = [token]
            while at:
                tokens.append(lasts[at])
                at = starts[at]
            tokens.reverse()
            known[word] = " ".join([str(self.vocab[t]) for t in tokens])
            path = spelled

    def _chunks(self, text: str) -> list[str]:
        """A text in normal form, cut at white space, which no token crosses."""
        if "<|" in text and self.special_pattern.search(text):
            return [c for part in self.special_pattern.split(text)
                    for c in ([part] if part in self.special else self._chunks(part))]
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        if not text.isascii() and NEW_CAPITAL.search(text):
            text = text.translate(NEW_CAPITALS)
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):  # white space to str.split only
            return [c for c in WHITE_SPACE.split(text) if c]
        return text.split()

    def encode(self, texts: list[str]) -> Iterator[tuple[int, str, str]]:
        """Number of tokens, ids and decoded text of each text, as space-joined strings."""
        cut = [self._chunks(t) for t in texts]
        new = set().union(*cut) - self.chunk_ids.keys()
        if len(self.chunk_ids) + len(new) > KEPT_WORDS:
            self.chunk_ids.clear()
            self.chunk_texts.clear()
            new = set().union(*cut)
        words = {c: [c] if c in self.special else self.pattern.findall(c) for c in new}
        self.learn({w for found in words.values() for w in found if w not in self.special})
        self.ids |= {t: str(i) for t, i in self.special.items()}
        for c, found in words.items():
            self.chunk_ids[c] = " ".join([self.ids[w] for w in found])
            self.chunk_texts[c] = self.decoder.text(self.chunk_ids[c].split())
        for chunks in cut:
            ids = " ".join(map(self.chunk_ids.__getitem__, chunks))
            yield ids.count(" ") + 1 if chunks else 0, ids, " ".join(map(self.chunk_texts.__getitem__, chunks))


def text_groups(texts: pa.Array, limit: int = 1 << 20) -> Iterator[list[str]]:
    """Consecutive texts as Python strings, about ``limit`` characters at a time."""
    group, size = [], 0
    for text in texts:
        group.append(text.as_py())
        size += len(group[-1])
        if size >= limit:
            yield group
            group, size = [], 0
    if group:
        yield group


def encode_documents(docs: DataFrame, tokenizer_path: str, keep_ids: bool = False) -> DataFrame:
    """Add ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` to every row, from its whole ``text``.

    The digests are of the decimal ids joined by spaces and of the text that
    decoding gives back. With ``keep_ids`` the ids themselves come too, as
    ``token_ids``. A null or empty text, or one of white space, has no tokens and
    the digests of the empty string. Strings of special tokens in a text become those tokens.
    """
    added = ["n_tokens", "ids_sha256", "decoded_sha256", *(["token_ids"] if keep_ids else [])]
    fields = [f for f in docs.schema.fields if f.name not in added]
    read = unused("_read", docs.columns)
    shared = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_path not in _state:
            _state[tokenizer_path] = WordEncoder(shared.value)
        encoder = _state[tokenizer_path]
        for batch in batches:
            rows, at = [], 0
            for texts in text_groups(batch.column(read)):
                rows = [(n, hashlib.sha256(ids.encode()).hexdigest(), hashlib.sha256(back.encode()).hexdigest(),
                         *([[int(x) for x in ids.split()]] if keep_ids else [])) for n, ids, back in encoder.encode(texts)]
                part = batch.slice(at, len(rows))
                at += len(rows)
                yield pa.RecordBatch.from_arrays(
                    [*[part.column(f.name) for f in fields], *[pa.array(c, t) for c, t in zip(
                        zip(*rows), (pa.int64(), pa.string(), pa.string(), pa.list_(pa.int32())))]],
                    [*[f.name for f in fields], *added])

    types = ["long", "string", "string", "array<int>"]
    schema = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in fields], *[f"{n} {t}" for n, t in zip(added, types)]])
    return docs.select(*[f.name for f in fields]).withColumn(read, F.coalesce("text", F.lit(""))).mapInArrow(encode, schema)


def decode_documents(docs: DataFrame, tokenizer_path: str, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the text that the token ids of every row stand for; all columns stay.

    Ids that are null or not in the vocabulary are left out. Rows without ids get an empty text.
    """
    fields = [f for f in docs.schema.fields if f.name != "decoded"]
    shared = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(shared.value)
        for batch in batches:
            texts = [decoder.text(map(str, row.as_py() or ())) for row in batch.column(ids)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    schema = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in fields], "decoded string"])
    return docs.select(*[f"`{f.name}`" for f in fields]).mapInArrow(decode, schema)
