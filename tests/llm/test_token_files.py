import os
import tracemalloc
import zlib
from itertools import islice

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from trailstar.llm import token_files
from trailstar.llm.storage import gathered, open_file
from trailstar.llm.token_files import TokenFile, read_documents, write_token_files
from trailstar.session import scratch_path

TEXTS = [None, "", " ", "plain words here", "two  spaces \n and\tmore ", "don't  stop, it's 5pm.",
         "<|endoftext|> inside <|endoftext|>x", " odd blanks \x1c here 　",
         "ü中文 \U0001f600\U0001f600", "word " * 30000, "a" * 20000, "plain words here"]


@pytest.fixture
def tokenizer_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def test_round_trip_and_random_access(spark, make_docs, tokenizer_file, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_TOKENS", 50)
    docs = [(10 * i - 30, t) for i, t in enumerate(TEXTS)] + [(None, "no id")]
    files = write_token_files(make_docs(docs), scratch_path(spark, "tokens"), tokenizer_file, 2)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    docs.sort(key=lambda d: (d[0] is not None, d[0] or 0))
    expected, everything = [], []
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, len(everything), len(ids), zlib.crc32(np.array(ids, "<u4"))))
        everything += ids
    found = read_documents(files).collect()
    assert sorted(map(tuple, found), key=lambda r: r[1]) == expected
    for row in files.collect():
        with open_file(row.path) as file:
            tokens = TokenFile(file)
            for at in range(0, tokens.n_tokens, 1 + tokens.n_tokens // 40):
                assert tokens.token(at) == everything[row.start + at]


def test_codes_of_any_size(tmp_path):
    ids = np.array([0, 255, 256, 65535, 65536, 2**32 - 1, 7] * 300, np.uint32)
    for n in (0, 1, 511, 512, 513, len(ids)):
        path = str(tmp_path / f"{n}.tokens")
        with open(path, "wb") as out:
            token_files.write_codes(out, [1], np.array([n]), ids[:n])
        with open_file(path) as file:
            tokens = TokenFile(file)
            assert np.array_equal(tokens.tokens(0, n), ids[:n])
            assert [tokens.token(i) for i in range(n)] == ids[:n].tolist()
            assert np.array_equal(tokens.tokens(n // 3, n // 2), ids[n // 3:n // 2])


def test_empty_table(make_docs, tokenizer_file):
    assert token_files.tokenize_documents(make_docs(["a"]).filter("false"),
                                          tokenizer_file).count() == 0


def test_memory_of_a_task_with_many_different_words(tokenizer_file):
    words = (f"{i * 2654435761 % 2**32:x}" for i in range(900_000))  # made up: no word twice
    texts = pa.array([" ".join(islice(words, 30_000)) for _ in range(30)])
    batches = [pa.record_batch([texts[i:i + 1]], ["text"]) for i in range(len(texts))]
    encoder = token_files.CachedEncoder(tokenizer_file)
    tracemalloc.start()
    try:
        for batch in gathered(iter(batches), token_files.BATCH_BYTES):
            encoder.encode(batch.column(0))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 200e6
