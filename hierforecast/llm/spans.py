"""Text spans found by scanners, and how reports state them."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from hashlib import sha256

# (kind, start, end): code points of the text, the end exclusive.
Span = tuple[str, int, int]


def join_spans(spans: Iterable[Span], kinds: Sequence[str]) -> str:
    """`kind:start:end` of all spans, by start and then in the order of `kinds`, joined by commas."""
    order = {kind: i for i, kind in enumerate(kinds)}
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (s[1], order[s[0]], s[2])))


def digest(joined: str) -> str:
    return sha256(joined.encode()).hexdigest()


def covered(span: Span, others: Iterable[Span]) -> bool:
    """Whether one of the others has the same kind and holds all its characters."""
    return any(span[0] == k and a <= span[1] and span[2] <= b for k, a, b in others)


def redact(text: str, spans: Iterable[Span]) -> str:
    """Put `[KIND]` in the place of each span; overlapping spans become one, named after the first."""
    out, at = [], 0
    for kind, a, b in sorted(spans, key=lambda s: (s[1], -s[2])):
        if a >= at:
            out += [text[at:a], f"[{kind.upper()}]"]
        at = max(at, b)
    return "".join([*out, text[at:]])
