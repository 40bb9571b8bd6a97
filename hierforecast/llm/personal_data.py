"""Personal data in texts: strict patterns, and a conditional random field for what they miss.

Patterns find well-formed e-mail and IP addresses, card and phone numbers. A
linear-chain conditional random field reads the same text word by word, seeing
only the shapes of a word and its neighbours and a few words that introduce
personal data. It adds spelt-out addresses and numbers written in other ways.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hierforecast.llm.spans import Span, digest, join_spans
from hierforecast.llm.words import NON_SPACE, Block, HashSet, _block, blocks

KINDS = ("email", "ip", "card", "phone")

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")


def _emails(text: str) -> Iterator[Span]:
    """Found from their @, as a long word without one would be tried from each of its letters."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(_LOCAL))
        free = at + 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            yield "email", start, domain.end()
            free = domain.end()
        at = text.find("@", free)


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def find_patterns(text: str) -> list[Span]:
    """Well-formed personal data; kinds don't exclude each other."""
    found = list(_emails(text))
    if not _DIGIT.search(text):
        return found
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if 14 <= m.end() - m.start() and 14 <= len(digits := m[0].replace(" ", "").replace("-", "")) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= len(_DIGIT.findall(m[0])) <= 15]
    return found


def labelled_sentences(n: int = 600, seed: int = 1) -> list[tuple[str, list[str]]]:
    """A small labelled table: made-up sentences, and for each of their words a kind or an empty string.

    A third has no personal data but numbers of other sorts.
    """
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(("an", "ber", "co", "de", "el", "in", "la", "mo", "ra", "st", "th", "un")) for _ in range(rng.randint(1, 4)))
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    kinds = {
        "email": lambda: rng.choice((f"{word()} at {word()} dot com", f"{word()} [at] {word()} [dot] org", f"{word()}{digits(2)} (at) {word()}.net", f"{word()}@{word()}.com")),
        "ip": lambda: rng.choice((".".join(digits(3) for _ in range(4)), "[.]".join(digits(2) for _ in range(4)))),
        "card": lambda: rng.choice((".", "/", "_")).join(digits(4) for _ in range(4)),
        "phone": lambda: rng.choice((f"({digits(3)}) {digits(3)}-{digits(4)}", f"0{digits(3)}/{digits(7)}", f"{digits(3)}-{digits(3)}-{digits(4)}", f"+{digits(2)} {digits(3)} {digits(7)}")),
    }
    others = (lambda: f"{digits(2)}.{digits(2)}.20{digits(2)}", lambda: f"{digits(4)}-{digits(2)}-{digits(2)}", lambda: f"${digits(2)}.{digits(2)}", lambda: digits(rng.randint(1, 8)),
              lambda: f"v{digits(1)}.{digits(1)}.{digits(1)}", lambda: f"{digits(3)},{digits(3)}", lambda: f"{word()}-{digits(3)}", lambda: f"at {word()}", lambda: f"({word()})", lambda: f"{word()} dot {word()}",
              lambda: f"{word()}{rng.choice(('!!', '***', '###', '$$$', '%%%', '&&&', ' |', '.', ','))}")
    rows = []
    for i in range(n):
        parts = [(word().capitalize(), "")] + [(word() if rng.random() < 0.6 else rng.choice(others)(), "") for _ in range(rng.randint(3, 12))]
        if i % 3:
            parts.insert(rng.randint(1, len(parts)), (kinds[kind := KINDS[i % 4]](), kind))
        rows.append((" ".join(p for p, _ in parts), [kind for p, kind in parts for _ in p.split()]))
    return rows


_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[65:91], _SHAPE[97:123], _SHAPE[128:], _SHAPE[48:58] = ord("X"), ord("x"), ord("x"), ord("0")


def _shapes(b: Block) -> np.ndarray:
    """Hashes of the words' shapes: letters as X or x, digits one by one up to four, other repeats once."""
    code = _SHAPE[b.data]
    same = lambda k: np.r_[np.zeros(min(k, len(code)), bool), code[k:] == code[:-k]]
    keep = ~(same(1) & ((code != 48) | (same(2) & same(3) & same(4))))
    keep[b.starts] = True
    kept = np.concatenate([[0], np.cumsum(keep)])
    return _block(code[keep], kept[b.bounds], b.first, b.last, NON_SPACE).hashes


def _lines(b: Block) -> np.ndarray:
    """Offsets in the words of the texts' lines."""
    line = np.concatenate([[0], np.cumsum(b.data == 10)])[b.starts] + b.texts()
    return np.r_[np.flatnonzero(np.r_[True, line[1:] != line[:-1]][:len(line)]), len(line)]


@dataclass
class ChainModel:
    """Weights of a label for a feature of the word before, the word itself and the one after, and of one label after another."""

    keys: HashSet
    weights: np.ndarray  # (3, features + 1, labels); the last feature is an unknown one
    moves: np.ndarray  # (labels, labels)

    def features(self, b: Block) -> list[np.ndarray]:
        """The number of each word's shape and of the word itself."""
        out = []
        for hashes in (_shapes(b), b.hashes ^ np.uint64(1)):
            numbers = np.full(len(hashes), len(self.keys.keys))
            at, key = self.keys.find(hashes)
            numbers[at] = key
            out.append(numbers)
        return out

    def emissions(self, features: list[np.ndarray], lines: np.ndarray) -> np.ndarray:
        total = sum(self.weights[1][f] for f in features)
        inner = np.ones(len(total), bool)
        inner[lines[:-1]] = False  # the first word of a line has none before it
        rows = np.flatnonzero(inner)
        for f in features:
            total[rows] += self.weights[0][f[rows - 1]]
            total[rows - 1] += self.weights[2][f[rows]]
        return total

    def decode(self, emissions: np.ndarray, lines: np.ndarray) -> np.ndarray:
        """The likeliest labels of all lines, by Viterbi, one word of every line at a time."""
        sizes = np.diff(lines)
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = lines[:-1][order], sizes[order]
        best, came = emissions.copy(), np.zeros(emissions.shape, np.int8)
        longest = int(sizes.max(initial=0))
        active = [int(np.searchsorted(-sizes, -step, "left")) for step in range(longest + 1)]  # lines with more than `step` words
        for step in range(1, longest):
            at = starts[:active[step]] + step
            ways = best[at - 1][:, :, None] + self.moves
            came[at] = ways.argmax(axis=1)
            best[at] += ways.max(axis=1)
        labels = np.zeros(len(emissions), np.int64)
        ends = starts + sizes - 1
        labels[ends] = best[ends].argmax(axis=1)
        for step in range(longest - 1, 0, -1):
            at = starts[:active[step]] + step
            labels[at - 1] = came[at, labels[at]]
        return labels


def fit_chain(labelled: list[tuple[str, list[str]]], steps: int = 200, rate: float = 0.5, decay: float = 1e-3) -> ChainModel:
    """Fit the field on labelled sentences by gradient ascent on their log-likelihood."""
    b, = blocks(pa.array([text for text, _ in labelled]), NON_SPACE, 1 << 40)
    labels = np.array([KINDS.index(k) + 1 if k else 0 for _, kinds in labelled for k in kinds])
    # Words count as features only where they are common enough to be learnt.
    words, often = np.unique(b.hashes ^ np.uint64(1), return_counts=True)
    keys, n = HashSet(np.concatenate([_shapes(b), words[often >= 20]])), len(KINDS) + 1
    model = ChainModel(keys, np.zeros((3, len(keys.keys) + 1, n)), np.zeros((n, n)))
    features, lines = model.features(b), b.offsets
    sizes, longest = np.diff(lines), int(np.diff(lines).max())
    place = lines[:-1, None] + np.minimum(np.arange(longest), sizes[:, None] - 1)
    real = np.arange(longest) < sizes[:, None]
    truth = np.eye(n)[labels]
    speed_w, speed_m = np.full(model.weights.shape, 1e-6), np.full((n, n), 1e-6)
    normal = lambda x, axis: x - np.log(np.exp(x - (m := x.max(axis=axis, keepdims=True))).sum(axis=axis, keepdims=True)) - m
    for _ in range(steps):
        emit = model.emissions(features, lines)[place]
        ahead, back = np.zeros(emit.shape), np.zeros(emit.shape)
        ahead[:, 0] = emit[:, 0]
        for t in range(1, longest):
            ahead[:, t] = np.logaddexp.reduce(ahead[:, t - 1, :, None] + model.moves, axis=1) + emit[:, t]
        for t in range(longest - 2, -1, -1):
            step = np.logaddexp.reduce(model.moves + (emit[:, t + 1] + back[:, t + 1])[:, None, :], axis=2)
            back[:, t] = np.where(real[:, t + 1, None], step, 0)
        off = truth.copy()
        off[place[real]] -= np.exp(normal(ahead + back, 2))[real]
        pair = ahead[:, :-1, :, None] + model.moves + (emit + back)[:, 1:, None, :]
        pair = np.exp(pair - np.logaddexp.reduce(pair, axis=(2, 3), keepdims=True))[real[:, 1:]].sum(axis=0)
        follow = np.ones(len(labels), bool)
        follow[lines[:-1]] = False
        rows = np.flatnonzero(follow)
        moved = np.zeros((n, n))
        np.add.at(moved, (labels[rows - 1], labels[rows]), 1)
        change = np.zeros(model.weights.shape)
        for f in features:
            np.add.at(change[1], f, off)
            np.add.at(change[0], f[rows - 1], off[rows])
            np.add.at(change[2], f[rows], off[rows - 1])
        for value, gradient, speed in ((model.weights, change / len(labelled) - decay * model.weights, speed_w), (model.moves, (moved - pair) / len(labelled), speed_m)):
            speed += gradient ** 2
            value += rate * gradient / np.sqrt(speed)
    return model


def find_personal_data(texts: pa.Array, model: ChainModel) -> Iterator[tuple[list[Span], list[Span]]]:
    """For each text the spans of the patterns, and those that the model adds outside them."""
    for b in blocks(texts, NON_SPACE):
        lines = _lines(b)
        labels = model.decode(model.emissions(model.features(b), lines), lines) if len(b.hashes) else np.zeros(0, np.int64)
        begins = np.zeros(len(labels) + 1, bool)
        begins[lines] = True
        before = np.r_[0, labels[:-1]] if len(labels) else labels
        first = np.flatnonzero((labels > 0) & ((labels != before) | begins[:-1]))
        after = np.r_[labels[1:], 0] if len(labels) else labels
        last = np.flatnonzero((labels > 0) & ((labels != after) | begins[1:]))
        points = np.concatenate([[0], np.cumsum((b.data & 0xC0) != 0x80)])  # characters before each byte
        text_of = b.texts()[first]
        starts, ends = points[b.starts[first]] - points[b.bounds[text_of]], points[b.ends[last]] - points[b.bounds[text_of]]
        edges = np.searchsorted(text_of, np.arange(b.last - b.first + 1))
        for r, text in enumerate(texts[b.first:b.last].to_pylist()):
            text = text or ""
            plain, more = find_patterns(text), []
            for i in range(edges[r], edges[r + 1]):
                raw = text[starts[i]:ends[i]]
                a, z = int(starts[i]) + len(raw) - len(raw.lstrip("\"'<,;:")), int(ends[i]) - len(raw) + len(raw.rstrip(".,;:!?\"'>"))
                if a < z and not any(a < end and start < z for _, start, end in plain):
                    more.append((KINDS[labels[first[i]] - 1], a, z))
            yield plain, more


def scan_personal_data(docs: DataFrame, model: ChainModel) -> DataFrame:
    """Personal data of every row of `docs` (doc_id, text), one row each.

    n_email, n_ip, n_card, n_phone and base_sha256 tell of the patterns' finds;
    spans has those of the model, too. A null text is an empty one.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(find_personal_data(batch["text"], model))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], **{f"n_{kind}": pa.array([sum(s[0] == kind for s in plain) for plain, _ in found], pa.int64()) for kind in KINDS},
                "base_sha256": pa.array([digest(join_spans(plain, KINDS)) for plain, _ in found], pa.string()),
                "spans": pa.array([join_spans(plain + more, KINDS) for plain, more in found], pa.string())})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: where it stands, and how much of each kind."""
    return scan_personal_data(spark.read.parquet(f"{folder}/documents.parquet"), fit_chain(labelled_sentences()))
