"""Archives read back, by the library and by a plain Zstandard reader."""

from __future__ import annotations

import base64
import glob
import hashlib

import zstandard

from tessera.llm import queries, warc

#: Made up for the test: odd addresses, repeated payloads and rows, the writer's own control bytes.
PAGES = [
    (1, "http://a.org/é b\r\nX: y", "<p>same</p>", "extra"), (2, "http://a.org/", "<p>same</p>", None), (3, None, "<p>same</p>", ""), (3, None, "<p>same</p>", ""),
    (4, "", None, ""), (5, "x", "", ""), (6, "x", "\r\n\r\nWARC/1.1\r\n" + warc.EMPTY_FRAME * 3, ""), (None, "x", "<p>same</p>", ""), (None, "x", "alone", ""), (7, "x", "long " * 100_000, ""),
]


def test_round_trip(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string, _digest string")
    rows = warc.read_archives(spark, warc.write_archives(pages)).collect()
    largest = {}
    for page, _, html, _ in PAGES:
        largest[html or ""] = max(largest.get(html or "", -1), -1 if page is None else page)
    expected = []
    for page, _, html, _ in PAGES:
        body, first = (html or "").encode(), largest[html or ""]
        revisit = first not in (-1, page)
        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
        expected.append((None if page is None else str(page), "revisit" if revisit else "response", digest, len(body), str(first) if revisit else None, None if revisit else body))
    got = [(r.record_id, r.record_type, r.payload_digest, r.payload_bytes, r.refers_to, None if r.payload is None else bytes(r.payload)) for r in rows]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert {r.target_uri for r in rows if r.record_id == "1"} == {"http://a.org/%C3%A9%20b%0D%0AX:%20y"}
    assert warc.read_archives(spark, warc.write_archives(pages.limit(0))).count() == 0
    kept = warc.read_archives(spark, warc.write_archives(pages, least_bytes=5), payloads=False)
    assert {r.record_type for r in kept.where("payload_bytes < 5").collect()} == {"response"} and kept.where("record_type = 'revisit'").count() == 3


def test_archives_have_a_dictionary_and_bounded_size(spark, sf001):
    pages = queries.table(spark, sf001, "pages").coalesce(1)
    folder = warc.write_archives(pages, archive_bytes=100_000)
    files = glob.glob(f"{folder}/part-*".removeprefix("file:"))
    assert len(files) > 1
    records = 0
    for name in files:
        with open(name, "rb") as f:
            archive = f.read()
        assert archive.startswith(warc.DICTIONARY_MAGIC)
        size = int.from_bytes(archive[4:8], "little")
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(archive[8 : 8 + size])).stream_reader(archive, read_across_frames=True)
        records += reader.read().count(b"WARC-Type: response")
    assert records == pages.count()
