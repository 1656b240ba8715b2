"""Archives: round trips of payloads, revisits of repeated ones, and odd records."""

from __future__ import annotations

import hashlib

from lakeprep.llm import warc
from lakeprep.session import new_work_dir

BIG = "é<p>\r\n\r\nWARC/1.1\r\n" * 100


def archive(spark, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload int")
    path = new_work_dir(spark, "test-warc") + "/warc"
    warc.write(warc.deduplicate(warc.with_headers(pages, "page_id", "url", "html")), path)
    return warc.read(spark, path)


def test_payloads_survive_and_repeated_ones_are_revisits(spark):
    rows = [(i, f"http://a.test/{i}", BIG, 1) for i in (3, 9, 5)]
    rows += [(i, "http://b.test/a b\nc", "small", None) for i in (20, 21)]
    rows += [(30, None, None, None), (31, "", "", None), (40, "http://c.test", BIG + "x", None)]
    read = archive(spark, rows)
    text = {r[0]: (r[2] or "").encode() for r in rows}
    for r in read.collect():
        assert r.payload_digest == hashlib.sha1(text[r.record_id]).hexdigest()
        assert r.payload == (None if r.record_id in (3, 5) else text[r.record_id])
        assert not set(" \r\n") & set(r.address)
    got = {r.record_id: r for r in warc.resolve(read).collect()}
    assert len(got) == len(rows)
    assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {3: 9, 5: 9}
    assert all(r.payload_bytes == len(text[i]) for i, r in got.items())


def test_no_pages_and_repeated_rows(spark):
    assert archive(spark, []).count() == 0
    got = warc.resolve(archive(spark, [(1, "u", BIG, 1), (1, "u", BIG, 1)])).collect()
    assert [(r.record_type, r.payload_bytes) for r in got] == [("response", len(BIG.encode()))] * 2
