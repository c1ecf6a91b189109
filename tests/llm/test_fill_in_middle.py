import hashlib
import random
import re

from pyspark.sql import functions as F

from trailstar.llm.fill_in_middle import fill_in_middle, original_text

UNIT = re.compile(r"[A-Za-z]+|[^A-Za-z]")


def brute(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    name = "1:" + ("" if doc_id is None else str(doc_id))
    digest = hashlib.sha256(name.encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    head, middle, tail = ("".join(units[i:j]) for i, j in ((0, a), (a, b), (b, len(units))))
    if h[3] % 100 < 20:
        return len(units), "spm", len(head), len(middle), f"<S>{tail}<P>{head}<M>{middle}"
    return len(units), "psm", len(head), len(middle), f"<P>{head}<S>{tail}<M>{middle}"


def check(docs, texts):
    cut = fill_in_middle(docs).withColumn("back", original_text(F.col("fim_form"), F.col("fim_text")))
    rows = cut.collect()
    assert len(rows) == len(texts)
    seen = sorted((str(r[0]), r[1:6], r.back) for r in rows)
    assert seen == sorted((str(i), brute(i, t), t or "") for i, t in texts)
    return {r.fim_form for r in rows}


def test_equals_regular_expression_and_restores_texts(make_docs):
    rng = random.Random(4)
    alphabet = ["a", "B", "zZ", "@", "[", "`", "{", "é", "ß", "汉", "🙂", " ", "\n", "\x00", "<", "S>", "7"]
    texts = [(i, "".join(rng.choices(alphabet, k=rng.randrange(40)))) for i in range(1500)]
    assert check(make_docs(texts), texts) == {"plain", "psm", "spm"}


def test_odd_rows(make_docs):
    texts = [(1, None), (2, ""), (3, "x"), (3, "x"), (None, "no id"), (4, "has <P> inside"),
             (5, "letters" * 300_000), (6, "long text, é " * 400_000), (-7, "🙂" * 9)]
    check(make_docs(texts), texts)


def test_empty_table(make_docs):
    assert fill_in_middle(make_docs(["a"]).filter("false")).count() == 0
