import hashlib

from trailstar.llm import warc
from trailstar.session import scratch_path

BIG = "<p>ü</p>" * 40
PAGES = [(5, "http://a/\r\nx", BIG), (3, None, BIG), (9, "http://b", BIG), (1, "http://c", "tiny"),
         (2, "http://d", "tiny"), (4, "http://e", None), (6, "http://f", ""),
         (7, "http://g", "x" * 99), (8, "http://h", "x" * 99), (10, "http://i", "y" * 100),
         (11, "http://j", "y" * 100), (12, "http://k", "\r\n\r\nWARC/1.1\r\n" * 90000),
         (None, "http://l", BIG)]


def test_round_trip(spark, monkeypatch):
    monkeypatch.setattr(warc, "FRAME_BYTES", 2000)
    pages = spark.createDataFrame([(*p, "extra") for p in PAGES],
                                  "page_id long, url string, html string, frame string")
    index = warc.write_archives(pages, scratch_path(spark, "warc"))
    rows = {r.page_id: r for r in warc.read_archives(index).collect()}
    assert len(rows) == len(PAGES)
    for page_id, _, html in PAGES:
        data = (html or "").encode()
        same = [p for p, _, h in PAGES if h == html and p is not None]
        first = min(same) if len(data) >= 100 else page_id
        row = rows[page_id]
        assert row.payload_bytes == len(data)
        assert row.payload_digest == hashlib.sha256(data).hexdigest()
        assert (row.record_type, row.refers_to) == (
            ("response", None) if page_id == first else ("revisit", first))


def test_one_record_by_its_index(spark, monkeypatch):
    monkeypatch.setattr(warc, "FRAME_BYTES", 300)
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    for row in warc.write_archives(pages, scratch_path(spark, "warc")).collect():
        with warc.ArchiveReader(row.path) as archive:
            fields, _ = archive.record(row.frame, row.offset)
            assert fields["WARC-Record-ID"] == f"<urn:page:{row.page_id or ''}>"


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.archive_pages(pages).count() == 0
