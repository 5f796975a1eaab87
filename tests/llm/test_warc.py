from __future__ import annotations

import hashlib
import io
import zipfile

import pyarrow as pa
import pytest

from kasa.llm import warc


def _round_trip(spark, scratch, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload string")
    packages = warc.write_packages(warc.page_records(pages), str(scratch / "packages"), max_bytes=2000)
    return {r.record_id: r for r in warc.read_packages(packages).collect()}


def test_pages_survive_and_copies_refer_to_the_largest_id(spark, scratch):
    big, small = "<p>é</p>" * 200, "<p>x</p>"
    rows = [(1, "http://a/ b\r\n", big, "x"), (2, None, big, "x"), (9, "http://c", big, "x"), (3, "", small, "x"), (4, "u", small, "x"), (5, "u", None, "x"), (6, "u", "", "x")]
    found = _round_trip(spark, scratch, rows)
    assert len(found) == 7
    for page, _, html, _ in rows:
        record, payload = found[f"urn:page:{page}"], (html or "").encode()
        revisit = html == big and page != 9
        assert (record.record_type, record.refers_to) == (("revisit", "urn:page:9") if revisit else ("response", None))
        assert (record.payload_bytes, record.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert record.payload is None if revisit else bytes(record.payload) == payload
    assert found["urn:page:1"].target_uri == "http://a/%20b%0D%0A"


def test_pages_without_an_id_are_responses(spark, tmp_path):
    html = "<p>long</p>" * 200
    rows = [(None, None, html), (None, "u", html), (3, "u", html), (4, "u", html)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    found = [(r.page_id, r.record_type, r.refers_to) for r in warc.archive_pages(spark, str(tmp_path)).collect()]
    assert sorted(found, key=str) == [(3, "revisit", 4), (4, "response", None), (None, "response", None), (None, "response", None)]


def test_no_pages_give_no_records(spark, scratch):
    assert _round_trip(spark, scratch, []) == {}


@pytest.mark.parametrize("limit", [zipfile.ZIP64_LIMIT, 10])
def test_directories_with_and_without_64_bit_fields(monkeypatch, limit):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as package:
        package.writestr("first", b"a" * 50)
        package.writestr("é/second", b"b" * 70)
        package.comment = b"a comment"
    data = file.getvalue()
    members = warc.zip_members(pa.BufferReader(data))
    assert {m.name: data[m.start : m.start + m.size] for m in members.values()} == {"first": b"a" * 50, "é/second": b"b" * 70}


def test_other_files_are_refused():
    with pytest.raises(ValueError, match="not a ZIP file"):
        warc.zip_members(pa.BufferReader(b"plain text"))
