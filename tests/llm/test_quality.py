import re
from collections import Counter

from trailstar.llm.quality import keep_good_documents, quality_measures, rule_order

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = [None, "", " \n\t", "one two", "a b c d e " * 6, " x y　z " + "word " * 3,
         "fine words make a fine line and no other line is like it today",
         "fine words make a fine line and no other line is like it today",
         "same line here\nsame line here\n\n\nother line there\r\n same line here\n" * 2,
         "#*$%&|<> " * 12, " ".join(f"word{i}" for i in range(20000)),
         " ".join(f"w{i % 7000}" for i in range(20000)), "x" * 300000]


def brute(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    covered = {j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1
               for j in range(i, i + 5)}
    seen, dup = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            dup += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), dup,
            len(covered), len(words) < 10 or 100 * len(covered) > 20 * len(words))


def test_measures_equal_brute_force(make_docs):
    rows = quality_measures(make_docs(TEXTS)).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        assert tuple(row)[1:7] == brute(TEXTS[row.doc_id]), row.doc_id
        assert not (row.base_failed and row.kept)
    assert {r.doc_id for r in rows if r.kept} == {6, 7, 10}


def test_cascade_keeps_columns_and_agrees(make_docs):
    docs = make_docs(TEXTS)
    kept = keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {6, 7, 10}


def test_empty_table_keeps_rule_order(make_docs):
    empty = make_docs(TEXTS).filter("false")
    assert rule_order(empty)[0] == "few_words"
    assert quality_measures(empty).count() == 0
