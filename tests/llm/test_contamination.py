import hashlib
import random
import re

import numpy as np

from trailstar.llm import contamination
from trailstar.llm.contamination import find_contamination, remove_contamination
from trailstar.llm.phrase_index import PhraseIndex

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
FOLD = {c: c + 32 for c in range(65, 91)}


def words(text):
    return WORD.findall((text or "").translate(FOLD))


def brute(text, items):
    doc = words(text)
    hit, found = set(), set()
    for item_id, item in items:
        w = words(item)
        size = min(10, len(w))
        for s in range(len(w) - size + 1) if w else ():
            for at in range(len(doc) - size + 1):
                if doc[at:at + size] == w[s:s + size]:
                    hit |= set(range(at, at + size))
                    found.add(str(item_id))
    digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(doc), len(hit), len(found), digest, bool(hit)


def tables():
    r = random.Random(4)
    some = lambda n: " ".join(r.choice(["red", "Blue", "grün", "x1", "the", "of"]) for _ in range(n))
    items = [(1, some(25)), (2, some(10)), (10, some(9)), (3, "The"), (4, "of the, of"), (5, None),
             (6, "..."), (7, some(40)), (2, "unique phrase"), (8, "The")]
    docs = [None, "", "!!", "nothing here", "the", "OF\nThe -of", "unique", "phrase unique phrase"]
    for _ in range(40):
        item = r.choice([t for _, t in items if t])
        docs.append(f"{some(r.randint(0, 30))} zz {item}! {item} {some(r.randint(0, 30))}")
    return docs, items


def test_equals_brute_force(spark, make_docs, monkeypatch):
    docs, items = tables()
    benchmark = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, doc_id int")
    for block in (contamination.BLOCK_BYTES, 100):
        monkeypatch.setattr(contamination, "BLOCK_BYTES", block)
        rows = find_contamination(make_docs(docs), benchmark).collect()
        assert {r.doc_id: tuple(r)[1:] for r in rows} == {
            i: brute(t, items) for i, t in enumerate(docs)}


def test_removal_leaves_no_passage(spark, make_docs):
    docs, items = tables()
    docs.append("keep (unique, phrase)  this; unique unique phrase phrase too.")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    clean = remove_contamination(make_docs(docs), benchmark)
    rows = {r.doc_id: r.text for r in clean.collect()}
    assert not any(brute(t, items)[4] for t in rows.values())
    assert rows[3] == docs[3] and rows[0] is None
    assert rows[len(docs) - 1] == "keep ()  this;  too."


def test_empty_tables(spark, make_docs):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert find_contamination(make_docs(["a b"]), benchmark).first().contaminated is False
    assert find_contamination(make_docs(["a b"]).filter("false"), benchmark).count() == 0


def test_index_finds_every_occurrence():
    r = np.random.default_rng(1)
    for largest in (1, 3, 40):
        symbols = np.r_[r.integers(0, largest + 1, 400), 0]
        index = PhraseIndex(symbols, largest)
        phrases = np.zeros((60, 5), np.int64)
        lengths = r.integers(1, 6, 60)
        for row, n in zip(phrases, lengths):
            row[5 - n:] = r.integers(1, largest + 1, n)
        low, high = index.search(phrases, lengths)
        for row, n, a, b in zip(phrases, lengths, low, high):
            places = [i for i in range(len(symbols) - n + 1) if (symbols[i:i + n] == row[5 - n:]).all()]
            assert sorted(index.locate(np.arange(a, b))) == places
