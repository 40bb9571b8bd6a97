import re

import numpy as np
import pyarrow as pa
import pytest

from hierforecast.llm.words import ALNUM, NON_SPACE, HashSet, blocks

TEXTS = ["The cat, the CAT.", None, "", "  ", "über-Öl x1", "a b c d e f", "end", "start no\x0bsplit", "word " * 50]


@pytest.mark.parametrize("table, pattern", [(ALNUM, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), (NON_SPACE, r"[^\x20\x09-\x0D]+")])
@pytest.mark.parametrize("block_bytes", [1, 20, 1 << 20])
def test_words_match_the_patterns(table, pattern, block_bytes):
    column = pa.array(["skipped", *TEXTS])[1:]
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    found, hashes = [], {}
    for b in blocks(column, table, block_bytes):
        for r in range(b.last - b.first):
            words = [bytes(b.data[b.starts[w]:b.ends[w]]).decode() for w in range(b.offsets[r], b.offsets[r + 1])]
            found.append([lower(w) for w in words])
            for w, h in zip(found[-1], b.hashes[b.offsets[r]:b.offsets[r + 1]], strict=True):
                assert hashes.setdefault(w, h) == h
    assert found == [re.findall(pattern, lower(t)) for t in TEXTS]
    assert len(set(hashes.values())) == len(hashes)


def test_shingles_are_runs_of_words():
    b, = blocks(pa.array(["a b c d e f", "x a b c d e", "a b", "", "A b"]))
    offsets, h = b.shingles(5)
    assert offsets.tolist() == [0, 2, 4, 5, 5, 6]
    assert h[0] == h[3] and h[4] == h[5] and len(set(h.tolist())) == 4


def test_prefix_hashes():
    b, = blocks(pa.array(["walking walked walk talk"]))
    h = b.prefix_hashes(4)
    assert h[0] == h[1] != 0 and h[2] == h[3] == 0


def test_hash_set():
    keys = np.array([5, 1 << 63, 77], np.uint64)
    at, key = HashSet(keys).find(np.array([77, 6, 5, 77], np.uint64))
    assert at.tolist() == [0, 2, 3] and key.tolist() == [1, 0, 1]
