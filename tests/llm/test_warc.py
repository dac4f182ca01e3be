"""WARC archives: exact round trip, revisits, file sizes, and the same bytes for any split of the input."""

from __future__ import annotations

import hashlib
import random

import pytest

from viewtrend.llm import warc
from viewtrend.session import work_dir


@pytest.fixture(scope="module")
def pages():
    """Pages made up for the test: copies, line breaks, odd URLs and missing parts."""
    rng = random.Random(5)
    long = ["<p>é\r\n\r\nWARC/1.1\r\n" * 80, "x" * 1000, "y" * 999]
    rows = [(rng.randrange(-5, 10**9), f"http://h/{i}", rng.choice([*long, "", "short", str(rng.random()) * rng.randrange(300)])) for i in range(400)]
    return rows + [(-10, None, None), (-9, "http://h/a b\r\nX: yé", "x" * 1000), (-8, "", "\x00")]


def test_round_trip(spark, pages):
    folder = work_dir(spark, "warc")
    frame = spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, shard int")
    manifest = warc.write_warc(frame, folder, shard_bytes=60_000, file_bytes=2_000)
    last = {}
    for page, _, html in pages:
        last[html] = max(page, last.get(html, page))
    got = {r.page_id: r for r in warc.read_warc(spark, folder).collect()}
    assert len(got) == len(pages)
    for page, _, html in pages:
        data, r = (html or "").encode(), got[page]
        revisit = len(data) >= 1000 and last[html] != page
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", last[html]) if revisit else ("response", None))
        assert r.html == (None if revisit else html or "")
        assert "\r" not in r.url and " " not in r.url
    files = manifest.collect()
    assert sum(f.records for f in files) == len(pages) and len({f.shard for f in files}) > 2
    assert [f.first_page for f in files] == sorted(f.first_page for f in files)

    again = work_dir(spark, "warc")
    other = warc.write_warc(frame.repartition(5), again, shard_bytes=60_000, file_bytes=2_000)
    assert other.collect() == files


def test_empty_table(spark, pages):
    folder = work_dir(spark, "warc")
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").where("false")
    assert warc.write_warc(frame, folder).collect() == []
    assert warc.read_warc(spark, folder).collect() == []


def test_damage_is_noticed():
    data = warc.record(1, "http://h/", b"payload", "1970-01-01T00:00:00Z", None)
    with pytest.raises(ValueError, match="damaged"):
        list(warc.records(warc.io.BytesIO(data.replace(b"payload", b"Payload"))))
