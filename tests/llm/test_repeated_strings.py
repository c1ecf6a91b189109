import hashlib
import random

import numpy as np
import pytest

from trailstar.llm import repeated_strings
from trailstar.llm.repeated_strings import remove_repeated_strings


def brute(docs, length=50):
    first = {}
    data = [(i, (t or "").encode()) for i, t in docs]
    rank = lambda i: float("inf") if i is None else i
    for doc_id, text in data:
        for at in range(len(text) - length + 1):
            s = text[at:at + length]
            first[s] = min(first.get(s, float("inf")), rank(doc_id))
    rows = []
    for doc_id, text in data:
        gone = np.zeros(len(text) + 2, bool)
        for at in range(len(text) - length + 1):
            if first[text[at:at + length]] < rank(doc_id):
                gone[1 + at:1 + at + length] = True
        kept = bytes(b for b, g in zip(text, gone[1:]) if not g)
        rows.append((doc_id, len(text), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum()),
                     hashlib.sha256(kept).hexdigest()))
    return sorted(rows, key=str)


def corpus(seed):
    """Copies with edits, shared passages, overlaps, runs of one letter, and odd texts."""
    r = random.Random(seed)
    word = lambda: "".join(r.choice("abcdé") for _ in range(r.randint(1, 6)))
    text = lambda n: " ".join(word() for _ in range(n))
    base, passage, frame = text(300), text(20), "x" * 49
    docs = [None, "", "short", "z" * 500, "z" * 70, frame, frame + "x", frame + "y", base, base,
            passage, text(40) + passage + text(40), passage + passage, base[100:149],
            base[100:150], base[100:151]]
    for _ in range(25):
        start = r.randrange(len(base) - 400)
        part = list(base[start:start + r.randint(40, 400)])
        for _ in range(r.randint(0, 4)):
            part[r.randrange(len(part))] = r.choice("abcd#")
        docs.append(text(r.randint(0, 15)) + "".join(part) + text(r.randint(0, 15)))
    line, other = text(40), text(40)
    docs += [line, line + other + "x" + line + other]  # the edge of both comes twice
    docs = [(i, t) for i, t in enumerate(docs)]
    r.shuffle(docs)
    return docs + [(3, "z" * 500), (None, base)]


@pytest.mark.parametrize("block_bytes", [8 << 20, 1000])
def test_equals_brute_force(make_docs, monkeypatch, block_bytes):
    monkeypatch.setattr(repeated_strings, "BLOCK_BYTES", block_bytes)
    docs = corpus(block_bytes)
    found = remove_repeated_strings(make_docs(docs)).collect()
    assert sorted((tuple(r) for r in found), key=str) == brute(docs)


def test_other_lengths_and_small_chunks(monkeypatch):
    """Blocks that answer each other directly give the brute-force result for any length."""
    monkeypatch.setattr(repeated_strings, "CHUNK_BYTES", 700)
    for length in (34, 41, 80):
        docs = corpus(length)
        texts = [(i, (t or "").encode()) for i, t in docs]
        ids = np.array([repeated_strings.NO_ID if i is None else i for i, _ in texts])
        sizes = np.array([len(t) for _, t in texts])
        text = np.frombuffer(b"".join(t for _, t in texts), np.uint8)
        anchors = repeated_strings.find_anchors(text, np.cumsum(sizes), length)
        for first, last in anchors[1:].T:
            assert first <= last
        windows = np.concatenate([np.arange(a, b + 1) for a, b in anchors[1:].T])
        ends = np.cumsum(sizes)
        inside = np.concatenate([np.arange(e - s, max(e - s, e - length + 1))
                                 for e, s in zip(ends, sizes)])
        assert np.array_equal(np.sort(windows), inside)  # every window has one anchor
        block = repeated_strings.Block(ids, sizes, text, anchors, length, 3)

        def answer(rows):
            found = [[], [], [], []]
            for kind, bucket, names in sorted(rows, key=lambda r: r[:2]):
                found[kind] += repeated_strings.compare_names(kind, [names])
            return [repeated_strings._bits(f) for f in found]

        shared = answer(block.ask_shared())[0]
        _, smaller, side, _ = answer(block.ask_regions(shared))
        strings = answer(block.ask_strings(shared, smaller, side))[3]
        gone = block.removed(shared, smaller, side, strings)
        removed = [int(gone[e - s:e].sum()) for e, s in zip(ends, sizes)]
        expected = {r[:3] for r in brute(docs, length)}
        assert {(i, int(s), n) for (i, _), s, n in zip(docs, sizes, removed)} == expected


def test_empty_table(make_docs):
    assert remove_repeated_strings(make_docs(["a"]).filter("false")).count() == 0
