import random
import re

import numpy as np

from trailstar.llm import near_duplicates as nd
from trailstar.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(texts):
    fold = {c: c + 32 for c in range(65, 91)}
    sets = []
    for text in texts:
        words = WORD.findall((text or "").translate(fold))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    low = list(range(len(texts)))
    changed = True
    links = [(a, b) for a in range(len(texts)) for b in range(a) if sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            if low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    return {i: (len(s), low[i]) for i, s in enumerate(sets)}


def corpus():
    """Copies with more and more edits, one large group, a shared passage, and odd texts."""
    r = random.Random(3)
    word = lambda: "".join(r.choice("bcdfg") + r.choice("aeiou") for _ in range(3))
    words = lambda n: [word() for _ in range(n)]
    texts = [None, "", " \n", "One two", "one TWO", "one two ", "one two three", "Ä b", "ä b"]
    passage = words(60)
    for _ in range(15):
        texts.append(" ".join(words(r.randint(2, 30)) + passage + words(r.randint(2, 30))))
    for copies in (2, 3, 5, 150):
        base = words(120)
        for _ in range(copies):
            copy = list(base)
            for _ in range(r.randint(0, 9)):
                copy[r.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    texts += [texts[20], texts[40].upper(), " ".join(words(20000))]
    r.shuffle(texts)
    return texts


def test_components_equal_brute_force(make_docs, monkeypatch):
    texts = corpus()
    expected = brute(texts)
    for limit in (nd.GROUP_SHINGLES, 4000):  # the second cuts the large group into blocks
        monkeypatch.setattr(nd, "GROUP_SHINGLES", limit)
        rows = nd.near_duplicates(make_docs(texts)).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == expected
        assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_one_document_of_each_group_stays(make_docs):
    texts = [(3, "a b c d e f g"), (1, "A b c d e f g"), (2, None), (None, "a b c d e f g"), (4, None)]
    docs = make_docs(texts)
    kept = nd.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [1, 2, 4, None]
    assert nd.near_duplicates(docs.filter("false")).count() == 0


def test_rows_that_share_a_doc_id_are_judged_by_their_texts(make_docs):
    copied, near, unique = "a b c d e f g", " ".join(map(str, range(60))), "h i j k l m n"
    rows = [(1, copied), (5, copied), (5, unique), (2, near), (5, near + " x"), (5, "o p q r s t")]
    kept = nd.drop_near_duplicates(make_docs(rows)).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == [
        (1, copied), (2, near), (5, unique), (5, "o p q r s t")]


def test_signature_estimates_similarity():
    r = np.random.default_rng(2)
    names = r.integers(0, 2**63, 5000).astype(np.uint64)
    found = [(nd.minhash(names[i:i + 700]) == nd.minhash(names[i + 100:i + 800])).mean()
             for i in range(0, 4000, 100)]
    assert abs(np.mean(found) - 0.75) < 0.02


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 150)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    expected = {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)} | {150: 150, 200: 150}
    assert {r.id: r.component for r in rows} == expected and len(rows) == len(expected)
