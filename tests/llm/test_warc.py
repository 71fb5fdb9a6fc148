import hashlib
from base64 import b32encode

from valuelens.llm.warc import archived_pages


def test_round_trip(spark, tmp_path):
    tricky = "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"  # invented page that looks like a record
    rows = [(1, "u", "same é"), (2, None, "same é"), (9, "u\r\nX: y", "same é"), (3, "u", None), (4, "u", ""), (5, "u", tricky),
            (6, "u", "x" * 300_000), (7, "u", "one\n"), (7, "u", "one\n"), (None, "u", "same é")]
    spark.createDataFrame([(*r, "z") for r in rows], "page_id long, url string, html string, refers_to string").write.parquet(str(tmp_path / "pages.parquet"))
    got = {(r.page_id, r.payload_digest): r for r in archived_pages(spark, str(tmp_path)).collect()}
    last = {}
    for page, _, html in rows:
        last[html or ""] = max(last.get(html or "", 0), page or 0)
    assert len(got) == len({(p, h) for p, _, h in rows})
    for page, _, html in rows:
        payload = (html or "").encode()
        row = got[page, b32encode(hashlib.sha1(payload).digest()).decode()]
        again = page is not None and page != last[html or ""]
        assert (row.payload_bytes, row.record_type, row.refers_to) == (
            len(payload), "revisit" if again else "response", last[html or ""] if again else None)


def test_no_pages(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    assert archived_pages(spark, str(tmp_path)).count() == 0
