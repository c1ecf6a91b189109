import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from trailstar.llm.mixing import draw_documents, find_exponent, mix_sources

WORDS = {"big": 6000, "mid": 900, "small": 300, None: 90}


def corpus(make_docs):
    texts, sources = [], []
    for source, words in WORDS.items():
        for i in range(words // 3):
            texts.append("one two three")
            sources.append(source)
    return make_docs(texts + [None, ""], sources + ["empty", "empty"])


def test_repetition_limit_keeps_every_document(make_docs):
    docs = corpus(make_docs)
    mixed = mix_sources(docs, max_repeats=2.0)
    assert mixed.columns[:len(docs.columns)] == docs.columns
    rows = mixed.collect()
    assert {r.doc_id for r in rows} == {r.doc_id for r in docs.collect()}
    drawn = Counter(r.source for r in rows)
    repeats = {s: 3 * drawn[s] / n for s, n in WORDS.items()}
    assert repeats["big"] == pytest.approx(1, abs=0.01)
    assert repeats[None] == pytest.approx(2, abs=0.05)
    assert 1 < repeats["mid"] < repeats["small"] < 2
    assert drawn["empty"] == 2


def test_entropy_target_and_budget(spark, make_docs):
    total = sum(WORDS.values())
    shares = spark.createDataFrame([(n / total,) for n in WORDS.values()], "p double")
    a = find_exponent(shares, target_entropy=1.0)
    weights = [(n / total) ** a for n in WORDS.values()]
    weights = [w / sum(weights) for w in weights]
    assert -sum(w * math.log(w) for w in weights) == pytest.approx(1.0, abs=1e-4)
    mixed = mix_sources(corpus(make_docs), target_entropy=1.0, max_repeats=None, budget=3000)
    drawn = {r.source: 3 * r["count"] for r in mixed.groupBy("source").count().collect()}
    for weight, source in zip(weights, WORDS):
        assert drawn[source] == pytest.approx(3000 * weight, rel=0.05, abs=30)


def test_order_keeps_blocks_together(make_docs):
    rows = mix_sources(corpus(make_docs)).orderBy("mix_order").collect()
    blocks = [(r.source, r.mix_pass, r.mix_block) for r in rows]
    assert 1 + sum(a != b for a, b in zip(blocks, blocks[1:])) == len(set(blocks)) < len(rows)


def test_runs_without_python(make_docs):
    plan = mix_sources(corpus(make_docs))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_empty_table_and_no_tokens(make_docs):
    assert mix_sources(make_docs(["a"]).filter("false")).count() == 0
    assert mix_sources(make_docs([None, ""])).filter(F.col("mix_pass") == 0).count() == 2


def test_clashing_columns(make_docs):
    docs = corpus(make_docs).withColumns({"mix_weight": F.lit("mine"), "_source": F.lit(3),
                                          "_block": F.lit("b"), "_passes": F.lit(0), "doc": F.lit(1)})
    mixed = mix_sources(docs)
    assert mixed.columns == [c for c in docs.columns if c != "mix_weight"] + [
        "mix_weight", "mix_pass", "mix_block", "mix_order"]
    assert mixed.filter("mix_weight >= 0 and _source = 3 and _block = 'b'").count() == mixed.count()
    drawn = draw_documents(docs)
    assert drawn.schema.simpleString() == docs.schema.simpleString()
    assert drawn.filter("mix_weight = 'mine'").count() == mixed.count()


def test_repeated_rows_and_long_texts(make_docs):
    docs = make_docs([(1, "same text")] * 4 + [(2, "long " * 300_000)], ["a"] * 4 + ["b"])
    drawn = Counter(r.doc_id for r in mix_sources(docs).collect())
    assert drawn[1] % 4 == 0 and drawn[1] >= 4 and drawn[2] >= 1
