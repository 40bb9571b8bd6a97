"""Token counts of texts, by a tokenizer that is compiled into finite-state transducers.

Counting needs no tokens, only how many there are. Two deterministic transducers
read a text. The first cuts it into words; the maps from state to state of its
chunks are composed by a prefix scan, so all chunks of a text are read at once.
The second reads all words side by side, byte by byte, and each of its
transitions carries the number of tokens that it adds. Its states are compiled
when a text first needs them.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

VOCABULARY = "word_bpe_49k.json"
TOKEN_LIMIT = 2048

_SCRAMBLE = 0x9E3779B97F4A7C15
_ALL_CHARS = "".join(map(chr, range(0x110000)))
_BLOCK_CHARS = 1 << 18
_CHUNK = 64
# The only kind of tokenizer that this module can compile.
_NORMALIZERS = ["NFC", "Replace", "Lowercase"]
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_END = "</w>"

# Symbols of the first transducer; an apostrophe that a contraction can begin with knows how many letters follow.
SPACE, LETTER, NUMBER, OTHER, SHORT, LONG = range(6)
# Its states: between words, in letters, in other characters, one and two letters before the end of a contraction.
_STATES = 5
_FRESH = [0, 1, 0, 2, 3, 4]
_NEXT = np.array([_FRESH, _FRESH, [0, 1, 0, 2, 2, 2], [0] * 6, [3] * 6], np.uint8).T.ravel().copy()  # at symbol * _STATES + state
_BEGINS = np.array([[0, 1, 1, 1, 1, 1], [0, 0, 1, 1, 1, 1], [0, 1, 1, 0, 0, 0], [0] * 6, [0] * 6], bool).T.ravel().copy()


def word_starts(symbols: np.ndarray) -> np.ndarray:
    """Whether a word begins at each place of a text that is given by its characters' symbols."""
    chunks = -(-len(symbols) // _CHUNK)
    rows = np.zeros(chunks * _CHUNK, np.uint8)
    rows[:len(symbols)] = symbols
    rows = np.ascontiguousarray(rows.reshape(chunks, _CHUNK).T) * np.uint8(_STATES)
    maps = np.repeat(np.arange(_STATES, dtype=np.uint8)[:, None], chunks, axis=1)
    for row in rows:
        maps = _NEXT[row + maps]
    step = 1
    while step < chunks:  # prefix scan: each map is composed with that of all chunks before it
        maps[:, step:] = np.take_along_axis(maps[:, step:], maps[:, :-step].astype(np.intp), axis=0)
        step *= 2
    state = np.concatenate([[0], maps[0, :-1]]).astype(np.uint8)
    begins = np.empty(rows.shape, bool)
    for k, row in enumerate(rows):
        at = row + state
        begins[k] = _BEGINS[at]
        state = _NEXT[at]
    return begins.T.ravel()[:len(symbols)]


class WordTransducer:
    """Counts the tokens of words under byte-pair merges.

    The last token of every beginning of a word is the one token that fits
    behind the last token of what is before it. A state therefore holds the
    longest end of what was read that a token can begin with, and the last token and
    the number of tokens at each place in it; later bytes depend on nothing else.
    """

    _BITS = 20
    _MOST = 300_000  # transitions kept from one block of text to the next

    def __init__(self, vocabulary: dict[str, int], merges: list) -> None:
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in printable]
        byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}
        self._merged = {}
        for rank, (left, right) in enumerate(merges):
            self._merged.setdefault((vocabulary[left], vocabulary[right]), (rank, vocabulary[left + right]))
        self._vocabulary, self._tokens, self._names, self._beginnings = vocabulary, {}, {}, {b""}
        for name, token in vocabulary.items():
            final = name.endswith(_WORD_END) and name != _WORD_END
            letters = name.removesuffix(_WORD_END) if final else name
            text = bytes(byte[c] for c in letters)
            self._tokens[text, final] = token
            self._names[token] = name
            self._beginnings.update(text[:k] for k in range(1, len(text)))
        self._fits: dict[tuple, bool] = {}
        self._forget()

    def _forget(self) -> None:
        size = 1 << self._BITS
        self._keys, self._to, self._adds = np.full(size, -1), np.zeros(size, np.int32), np.zeros(size, np.int16)
        start = (b"", (None,), (0,))
        self._states, self._numbers, self._used = [start], {start: 0}, 0
        self._fits.clear()

    def _symbols(self, token: int) -> list[int]:
        """The bytes that a token is merged from, the last one with the word's end if the token has it."""
        name = self._names[token]
        size = len(name) - len(_WORD_END) if name.endswith(_WORD_END) and name != _WORD_END else len(name)
        return [*map(self._vocabulary.get, name[:size - 1]), self._vocabulary[name[size - 1:]]]

    def _follows(self, before: int | None, token: int) -> bool:
        """Whether merging the bytes of both tokens gives back these tokens."""
        key = before, token
        if key not in self._fits:
            parts = [s for t in key if t is not None for s in self._symbols(t)]
            while True:
                found = [(self._merged[pair][0], i) for i, pair in enumerate(zip(parts, parts[1:])) if pair in self._merged]
                if not found:
                    break
                _, i = min(found)
                parts[i:i + 2] = [self._merged[parts[i], parts[i + 1]][1]]
            self._fits[key] = parts == [t for t in key if t is not None]
        return self._fits[key]

    def _compile(self, key: int) -> tuple[int, int]:
        """(state reached, tokens added) by a transition; the last byte of a word leads back to the start."""
        read, lasts, counts = self._states[key >> 9]
        final, text = bool(key & 256), read + bytes([key & 255])
        for i in range(len(text)):
            token = self._tokens.get((text[i:], final))
            if token is not None and self._follows(lasts[i], token):
                break
        added = counts[i] + 1
        if final:
            return 0, added
        end = next(i for i in range(len(text) + 1) if text[i:] in self._beginnings)
        state = text[end:], (*lasts, token)[end:], tuple(c - added for c in (*counts, added)[end:])
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
        return self._numbers[state], added

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """The place of each transition in the hash table, or that of the gap where it belongs."""
        slots = ((keys.astype(np.uint64) * np.uint64(_SCRAMBLE)) >> np.uint64(64 - self._BITS)).astype(np.int64)
        rest = np.flatnonzero((self._keys[slots] != keys) & (self._keys[slots] >= 0))
        while len(rest):
            slots[rest] = (slots[rest] + 1) & ((1 << self._BITS) - 1)
            rest = rest[(self._keys[slots[rest]] != keys[rest]) & (self._keys[slots[rest]] >= 0)]
        return slots

    def _follow(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        slots = self._slots(keys)
        new = self._keys[slots] < 0
        if new.any():
            for key in np.unique(keys[new]).tolist():
                slot = (key * _SCRAMBLE & 0xFFFFFFFFFFFFFFFF) >> (64 - self._BITS)
                while self._keys[slot] >= 0:
                    slot = (slot + 1) & ((1 << self._BITS) - 1)
                self._keys[slot], (self._to[slot], self._adds[slot]) = key, self._compile(key)
                self._used += 1
            slots = self._slots(keys)
        return self._to[slots], self._adds[slots]

    def _read(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, final: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(starts - ends, kind="stable")  # longest first, so those still being read are always the first ones
        at, sizes, final, state = starts[order], (ends - starts)[order], final[order], state[order]
        count = np.zeros(len(at), np.int64)
        going = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0))
        for step, n in enumerate(going):
            symbol = data[at[:n] + step] + 256 * (final[:n] & (sizes[:n] == step + 1))
            state[:n], added = self._follow((state[:n].astype(np.int64) << 9) + symbol)
            count[:n] += added
        back = np.argsort(order)
        return state[back], count[back]

    def count(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Tokens of each word, given by its bytes' places in `data`."""
        if self._used > self._MOST:
            self._forget()
        pieces = -(-(ends - starts) // _CHUNK)
        word = np.repeat(np.arange(len(starts)), pieces)
        nth = np.arange(len(word)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        begin = starts[word] + nth * _CHUNK
        end = np.minimum(begin + _CHUNK, ends[word])
        begun = np.zeros(len(word), np.int32)
        reached, counts = self._read(data, begin, end, end == ends[word], begun)
        # Pieces of a long word are read at once, too, as if each began it. Those that began in another state are read again.
        while len(wrong := np.flatnonzero((nth[1:] > 0) & (begun[1:] != reached[:-1])) + 1):
            begun[wrong] = reached[wrong - 1]
            reached[wrong], counts[wrong] = self._read(data, begin[wrong], end[wrong], end[wrong] == ends[word[wrong]], begun[wrong])
        return np.bincount(word, counts, len(starts)).astype(np.int64)


class TokenCounter:
    """Counts tokens as the tokenizer in the file at `path` does, special tokens inside texts included."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        steps = spec["pre_tokenizer"]["pretokenizers"]
        if ([n["type"] for n in spec["normalizer"]["normalizers"]] != _NORMALIZERS or steps[0]["pattern"] != {"Regex": _WORDS}
                or spec["model"]["type"] != "BPE" or spec["model"]["end_of_word_suffix"] != _WORD_END):
            raise ValueError(f"{path} isn't a lower-case byte-pair tokenizer with word ends")
        self._special = re.compile("|".join(re.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)")
        self._words = WordTransducer(spec["model"]["vocab"], spec["model"]["merges"])
        tokenizer = Tokenizer.from_file(path)
        self._normalize, self._symbols = tokenizer.normalizer.normalize_str, _character_symbols(tokenizer)
        # Characters that Python's tables don't know yet.
        self._newer = np.zeros(0x110000, bool)
        self._newer[[ord(c) for known in regex.findall(r"\P{Cn}+", _ALL_CHARS) for c in known if unicodedata.category(c) == "Cn"]] = True

    def count(self, texts: list[str | None]) -> np.ndarray:
        """The number of tokens of each text; a null is an empty text."""
        total = np.zeros(len(texts), np.int64)
        parts, owners, size = [], [], 0
        for i, text in enumerate(texts):
            for j, part in enumerate(self._special.split(text or "")):
                total[i] += j > 0
                for piece in _pieces(part):
                    parts.append(piece)
                    owners.append(i)
                    size += len(piece)
                    if size >= _BLOCK_CHARS:
                        np.add.at(total, owners, self._count_parts(parts))
                        parts, owners, size = [], [], 0
        np.add.at(total, owners, self._count_parts(parts))
        return total

    def _count_parts(self, parts: list[str]) -> np.ndarray:
        if not parts:
            return np.zeros(0, np.int64)
        # Texts with characters newer than Python's tables are left to the tokenizer.
        newer = self._newer[_code_points("".join(p for p in parts if not p.isascii()))].any()
        compose = self._normalize if newer else lambda p: unicodedata.normalize("NFC", p)
        # A capital sigma becomes the same letter everywhere, at the end of a word, too.
        parts = [p.lower() if p.isascii() else compose(p).replace("Σ", "σ").lower() for p in parts]
        text = "\n".join(parts)
        chars = _code_points(text)
        symbols = self._symbols[chars]
        if "'" in text:
            a, b, c = (chars[k:len(chars) - 2 + k] for k in range(3)) if len(chars) > 2 else (chars[:0],) * 3
            pair = lambda x, y: (b == ord(x)) & (c == ord(y))
            symbols[:-2][(a == 39) & (pair("r", "e") | pair("v", "e") | pair("l", "l"))] = LONG
            symbols[:-1][(chars[:-1] == 39) & np.isin(chars[1:], [ord(x) for x in "stmd"])] = SHORT
        begins = word_starts(symbols)
        first = np.flatnonzero(begins)
        # A word ends where the next one or white space begins.
        breaks = np.flatnonzero(np.append(begins | (symbols == SPACE), True))
        last = breaks[np.searchsorted(breaks, first, "right")]
        data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8).astype(np.int64)
        place = np.arange(len(chars) + 1)
        if len(data) > len(chars):
            place[1:] += np.cumsum((chars >= 0x80) * 1 + (chars >= 0x800) + (chars >= 0x10000))
        counts = self._words.count(data, place[first], place[last])
        part = np.searchsorted(np.cumsum([len(p) + 1 for p in parts]), first, "right")
        return np.bincount(part, counts, len(parts)).astype(np.int64)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _pieces(text: str) -> Iterator[str]:
    """A long text cut before white space or a digit, where a word always ends."""
    at = 0
    while len(text) - at > _BLOCK_CHARS and (cut := _CUT.search(text, at + _BLOCK_CHARS)):
        yield text[at:cut.start()]
        at = cut.start()
    yield text[at:]


_CUT = re.compile(r"[ \n\t0-9]")


def _character_symbols(tokenizer: Tokenizer) -> np.ndarray:
    """The symbol of every code point.

    Unicode versions differ in which letters they know. Those that either of two
    libraries doesn't know are looked up with the tokenizer itself.
    """
    out = np.full(0x110000, OTHER, np.uint8)
    for symbol, pattern in ((SPACE, r"\s+"), (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        for found in regex.finditer(pattern, _ALL_CHARS):
            out[found.start():found.end()] = symbol
    kinds = {"L": LETTER, "N": NUMBER}
    unsure = [c for c in np.flatnonzero((out == LETTER) | (out == NUMBER)).tolist() if kinds.get(unicodedata.category(chr(c))[0]) != out[c]]
    cut = tokenizer.pre_tokenizer.pre_tokenize_str
    places = np.array([start for _, (start, _) in cut(" ".join(f"a{chr(c)} {chr(c)}{chr(c)}" for c in unsure))], int) // 6
    words = np.bincount(places, minlength=len(unsure))  # a letter joins the one before it; two numbers are two words
    out[unsure] = np.array([OTHER, OTHER, LETTER, OTHER, NUMBER], np.uint8)[words]
    return out


@cache
def token_counter(path: str) -> TokenCounter:
    """The compiled tokenizer, once for each Python process."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Count the tokens of every text: doc_id, n_bytes (of its UTF-8 form) and n_tokens, one row for each row of `docs`.

    vocabulary: path of a tokenizer file that every task can read. Null and
    empty texts have no tokens.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(vocabulary)
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).cast(pa.int64())
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "n_bytes": sizes, "n_tokens": counter.count(batch["text"].to_pylist())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None, limit: int = TOKEN_LIMIT) -> DataFrame:
    """The tokens of every document, and whether they are more than `limit`.

    tokenizers: the folder of the vocabulary, by default the one that the
    environment variable TOKENIZER_DIR names.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY)
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), path).withColumn("over_limit", F.col("n_tokens") > limit)
