import os
import random

import pytest

import corpus_pipeline


def test_stages_hand_documents_on(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    r = random.Random(1)
    word = lambda: "".join(r.choice("bcdfg") + r.choice("aeiou") for _ in range(3))
    text = lambda: " ".join(word() for _ in range(60))
    item, twin = " ".join(text().split()[:12]), text()
    texts = [text(), twin, twin + " end", f"{text()} {item} {text()}", "too short", None]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).schema.simpleString() == docs.schema.simpleString()
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert [r.doc_id for r in sorted(rows, key=lambda r: r.start)] == [0, 1, 3]
