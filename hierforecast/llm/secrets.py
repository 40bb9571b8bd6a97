"""Secrets in texts, also where they are wrapped in URL, Unicode, base64 or compressed layers.

Every layer that can be unwrapped joins a worklist, is scanned by the same
patterns and unwrapped again until nothing new appears; a layer seen before is
not opened twice. Each character of a layer knows the characters of the text
that it came from, so a find is reported where it stands in the text.
"""

from __future__ import annotations

import binascii
import bz2
import lzma
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hierforecast.llm.spans import Span, covered, digest, join_spans, redact

KINDS = ("assign", "access", "hex")

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ASSIGN_WORDS = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")

_URL = re.compile(r"%([0-9A-Fa-f]{2})")
_UNICODE = re.compile(r"\\u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})")
# Line breaks don't end a run.
_BASE64 = re.compile(r"[A-Za-z0-9+/_\r\n-]{20,}")
_STANDARD = bytes.maketrans(b"-_", b"+/")
# Secrets and their wraps are ASCII, and no pattern matches less than this.
_READABLE = re.compile(rb"[\t\n\r\x20-\x7E]{16,}")
# First bytes of compressed data, and what opens it.
_COMPRESSED = {
    b"\x1f\x8b": lambda: zlib.decompressobj(31),
    b"\x78\x01": zlib.decompressobj,
    b"\x78\x5e": zlib.decompressobj,
    b"\x78\x9c": zlib.decompressobj,
    b"\x78\xda": zlib.decompressobj,
    b"BZh": bz2.BZ2Decompressor,
    b"\xfd7zXZ": lzma.LZMADecompressor,
}
_PACKED = re.compile(b"|".join(re.escape(magic) for magic in _COMPRESSED))
# What unpacks to more than this is scanned in parts of this size.
PART_BYTES = 1 << 24


@dataclass
class Layer:
    """An unwrapped text; character i came from characters starts[i] to ends[i] of the document."""

    text: str
    starts: np.ndarray
    ends: np.ndarray


def find_patterns(text: str) -> list[Span]:
    """The secrets that stand in the text as they are."""
    found: list[Span] = []
    lower = text.lower()
    if any(word in lower for word in _ASSIGN_WORDS):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return found


def _unescape(layer: Layer, pattern: re.Pattern) -> Layer | None:
    """The layer with every escape replaced by its character."""
    pieces, starts, ends, at = [], [], [], 0
    for m in pattern.finditer(layer.text):
        a, b = m.span()
        pieces += [layer.text[at:a], chr(int(m[m.lastindex], 16))]
        starts += [layer.starts[at:a], layer.starts[a:a + 1]]
        ends += [layer.ends[at:a], layer.ends[b - 1:b]]
        at = b
    if not pieces:
        return None
    return Layer("".join([*pieces, layer.text[at:]]), np.concatenate([*starts, layer.starts[at:]]), np.concatenate([*ends, layer.ends[at:]]))


def _unpack(data: memoryview, magic: bytes, starts: np.ndarray, ends: np.ndarray) -> Iterator[Layer]:
    """The parts of the compressed data that `data` begins with; each stands for all characters it came from.

    starts and ends: the characters behind each byte. What follows the
    compressed data belongs to it only if it unpacks to several parts.
    """
    try:
        unpacker = _COMPRESSED[magic]()
        part = unpacker.decompress(data, PART_BYTES)
        while part:
            used = len(data) - len(unpacker.unused_data) if unpacker.eof else len(data)
            yield Layer(part.decode("latin-1"), np.full(len(part), starts[0]), np.full(len(part), ends[used - 1]))
            part = b"" if unpacker.eof else unpacker.decompress(getattr(unpacker, "unconsumed_tail", b""), PART_BYTES)
    except (zlib.error, lzma.LZMAError, OSError, EOFError, ValueError):
        return  # it only looked like compressed data, or its end is missing


def _decode(layer: Layer, start: int, run: str) -> Iterator[Layer]:
    """What is readable or compressed in a run of base64 characters, wherever in the run it begins.

    Words, path parts or lines before it can shift the groups of four
    characters, so all four ways to group them are tried.
    """
    raw = np.frombuffer(run.encode(), np.uint8)
    place = start + np.flatnonzero(raw > 13)
    joined = raw[raw > 13].tobytes().translate(_STANDARD)
    for shift in range(4):
        size = len(joined) - shift
        size -= size % 4 == 1
        if size < 20:
            return
        data = binascii.a2b_base64(joined[shift:shift + size] + b"=" * (-size % 4))
        readable, packed = list(_READABLE.finditer(data)), list(_PACKED.finditer(data))
        if not (readable or packed):
            continue
        # Three bytes come from four characters.
        first = shift + np.arange(len(data)) * 4 // 3
        starts, ends = layer.starts[place[first]], layer.ends[place[first + 1]]
        for m in readable:
            yield Layer(m[0].decode("ascii"), starts[slice(*m.span())], ends[slice(*m.span())])
        for m in packed:
            yield from _unpack(memoryview(data)[m.start():], m[0], starts[m.start():], ends[m.start():])


def _unwrap(layer: Layer) -> Iterator[Layer]:
    """All layers directly inside this one."""
    if "%" in layer.text and (inner := _unescape(layer, _URL)):
        yield inner
    if "\\" in layer.text and (inner := _unescape(layer, _UNICODE)):
        yield inner
    for m in _BASE64.finditer(layer.text):
        yield from _decode(layer, m.start(), m[0])


def find_secrets(text: str | None) -> tuple[list[Span], list[Span]]:
    """(secrets that stand in the text as they are, secrets found in its unwrapped layers)."""
    text = text or ""
    plain, hidden = find_patterns(text), []
    if not ("%" in text or "\\" in text or _BASE64.search(text)):
        return plain, hidden
    todo = [Layer(text, np.arange(len(text)), np.arange(1, len(text) + 1))]
    seen = {(text, 0, len(text))}
    while todo:
        for layer in _unwrap(todo.pop()):
            # The same text elsewhere is another layer: what it hides has to be found there, too.
            known = (layer.text, int(layer.starts[0]), int(layer.ends[-1]))
            if known in seen:
                continue
            seen.add(known)
            todo.append(layer)
            for kind, a, b in find_patterns(layer.text):
                span = (kind, int(layer.starts[a]), int(layer.ends[b - 1]))
                if not covered(span, plain) and span not in hidden:
                    hidden.append(span)
    return plain, hidden


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        plain, hidden = [], []
        for text in batch["text"]:
            one, two = find_secrets(text.as_py())
            plain.append(one)
            hidden.append(one + two)
        count = lambda kind: [sum(s[0] == kind for s in spans) for spans in plain]
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch["doc_id"], "n_assign": count("assign"), "n_access": count("access"), "n_hex": count("hex"),
            "base_sha256": [digest(join_spans(s, KINDS)) for s in plain], "spans": [join_spans(s, KINDS) for s in hidden]})


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of every row of `docs` (doc_id, text): one row each, in any order.

    n_assign, n_access, n_hex and base_sha256 tell of secrets that stand in the
    text as they are; spans has those of the unwrapped layers, too. A null text
    is an empty one, without secrets.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def redact_secrets(docs: DataFrame) -> DataFrame:
    """`docs` with `[KIND]` in place of every secret, wrapped ones included; null texts stay null."""

    @F.arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        return pa.array([text if text is None else redact(text, sum(find_secrets(text), [])) for text in texts.to_pylist()], pa.string())

    return docs.withColumn("text", clean("text"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: where they stand, and how many of each kind."""
    return scan_secrets(spark.read.parquet(f"{folder}/documents.parquet"))


def remove_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, their secrets replaced and n_chars kept up to date."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))
