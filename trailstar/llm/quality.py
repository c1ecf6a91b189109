"""Quality rules as a short-circuit cascade.

Every rule is a cheap test on one document.  A small sample tells what each rule costs and how
often it rejects; the rules then run in the order of rejections per second, and a document
leaves the cascade at the first rule that rejects it.  The order changes the running time
only, never a verdict.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailstar.llm.storage import slices, to_batch

WINDOW = 5
SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
#: Rows on which costs and rejections are estimated.
SAMPLE_ROWS = 400

_LETTER = re.compile(r"[^\W\d_]")


class TextMeasures:
    """Measures of one text, each computed when it is first read.  A null text is empty."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.encode("utf-8", "surrogatepass").split()

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, SPACES))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def n_dup_lines(self) -> int:
        lines = [line for line in self.text.split("\n") if line.strip(SPACES)]
        return len(lines) - len(set(lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside any window of five words that the text holds at least twice."""
        n = len(self.words) - WINDOW + 1
        if n < 2:
            return 0
        known: dict[bytes, int] = {}
        ids = np.fromiter((known.setdefault(w, len(known)) for w in self.words), np.int64,
                          len(self.words))
        # Windows get exact ranks one word at a time: equal rank, equal window.
        rank = ids[:n]
        for j in range(1, WINDOW):
            pairs = rank * len(known) + ids[j:j + n]
            distinct, rank = np.unique(pairs, return_inverse=True)
            if len(distinct) == n:
                return 0
        repeated = np.bincount(rank)[rank] > 1
        edge = np.zeros(len(ids) + 1, np.int64)
        edge[:n] += repeated
        edge[WINDOW:] -= repeated
        return int(np.count_nonzero(np.cumsum(edge)))

    @cached_property
    def n_letters(self) -> int:
        return len(_LETTER.findall(self.text))


Rule = Callable[[TextMeasures], bool]

#: A rule returns True for a document to reject.
BASE_RULES: dict[str, Rule] = {
    "few_words": lambda t: t.n_words < 10,
    "repeated_windows": lambda t: 100 * t.n_repeat_words > 20 * t.n_words,
}
RULES: dict[str, Rule] = BASE_RULES | {
    "symbols": lambda t: 5 * t.n_symbols > t.word_chars,
    "word_length": lambda t: not 2 * t.n_words <= t.word_chars <= 25 * t.n_words,
    "repeated_lines": lambda t: 2 * t.n_dup_lines > t.text.count("\n") + 1,
    "few_letters": lambda t: 4 * t.n_letters < t.word_chars,
}


def rule_order(docs: DataFrame, rules: dict[str, Rule] = RULES, text_col: str = "text",
               sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Rule names by rejections per second on a bounded sample, best first.

    An empty table keeps the given order.
    """
    schema = pa.schema([("rule", pa.string()), ("seconds", pa.float64()), ("rejected", pa.int64())])

    def measure(batches):
        for batch in slices(batches):
            texts = batch.column(0).to_pylist()
            rows = []
            for name, rule in rules.items():
                start = time.perf_counter()
                rejected = sum(bool(rule(TextMeasures(t))) for t in texts)
                rows.append((name, time.perf_counter() - start, rejected))
            yield to_batch(rows, schema)

    sample = docs.select(F.col(text_col)).limit(sample_rows)
    found = (sample.mapInArrow(measure, "rule string, seconds double, rejected long")
             .groupBy("rule").agg(F.sum("seconds"), F.sum("rejected")).collect())
    gain = {name: rejected / max(seconds, 1e-9) for name, seconds, rejected in found}
    return sorted(rules, key=lambda name: -gain.get(name, 0.0))


def quality_measures(docs: DataFrame, rules: dict[str, Rule] = RULES) -> DataFrame:
    """One row per document with its measures, whether a base rule fails, and the verdict.

    Null and empty texts have no words and are rejected.  Repeated rows give repeated rows.
    """
    order = rule_order(docs, rules)
    schema = pa.schema([("doc_id", pa.int64())]
                       + [(c, pa.int64()) for c in ("n_words", "word_chars", "n_symbols",
                                                    "n_dup_lines", "n_repeat_words")]
                       + [("base_failed", pa.bool_()), ("kept", pa.bool_())])

    def judge(batches):
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                t = TextMeasures(text)
                failed = any(rule(t) for rule in BASE_RULES.values())
                kept = not failed and not any(rules[name](t) for name in order)
                rows.append((doc_id, t.n_words, t.word_chars, t.n_symbols, t.n_dup_lines,
                             t.n_repeat_words, failed, kept))
            yield to_batch(rows, schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        judge, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
               "n_repeat_words long, base_failed boolean, kept boolean")


def keep_good_documents(docs: DataFrame, rules: dict[str, Rule] = RULES,
                        text_col: str = "text") -> DataFrame:
    """The documents that pass every rule, with all their columns."""
    order = rule_order(docs, rules, text_col)
    at = docs.columns.index(text_col)

    def keep(batches):
        for batch in slices(batches):
            mask = []
            for text in batch.column(at).to_pylist():
                t = TextMeasures(text)
                mask.append(not any(rules[name](t) for name in order))
            yield batch.filter(pa.array(mask, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
