import zlib

from trailstar.llm.sharding import assign_least_loaded, shard_documents

TEXTS = [None, None, "", "", "same text"] + ["same text"] * 30 + [
    f"document {i} " * (1 + i % 17) for i in range(600)] + ["long ü" * 20]


def test_shards_keep_groups_and_sizes(make_docs):
    rows = shard_documents(make_docs([*enumerate(TEXTS), (None, "no id"), (7, "same text")]), 4)
    rows = rows.collect()
    assert len(rows) == len(TEXTS) + 2
    where, loads, slots = {}, [0] * 4, [[] for _ in range(4)]
    for row in rows:
        text = "no id" if row.doc_id is None else TEXTS[row.doc_id]
        data = (text or "").encode()
        assert row.size == len(data) + 1 and row.text_crc32 == zlib.crc32(data)
        assert row.law == "bytes" and row.grown_shard is None
        where.setdefault(text, set()).add(row.shard)
        loads[row.shard] += row.size
        slots[row.shard].append(row.slot)
    assert all(len(shards) == 1 for shards in where.values())
    assert max(loads) - min(loads) <= 0.02 * sum(loads)
    assert all(sorted(s) == list(range(len(s))) for s in slots)


def test_largest_first_to_least_loaded():
    assert dict(assign_least_loaded([("a", 3), ("b", 9), ("c", 5), ("d", 1)], 2)) == {
        "b": 0, "c": 1, "a": 1, "d": 1}


def test_empty_table(make_docs):
    assert shard_documents(make_docs(["a"]).filter("false")).count() == 0
