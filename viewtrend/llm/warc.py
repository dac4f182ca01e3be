"""Web pages as WARC archives: written in sorted shards, and read back.

Pages are sorted by id over all files.  Running totals of their sizes fix, for any split of the
input, which pages a task gets; inside a task, a new file starts when the compressed size of the
open one has reached its limit.  Every record is a gzip member of its own.  Headers and digests
are made anew from the payload.  A file gets its name when it is complete, and the manifest,
written last, lists the files that belong to the archive.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from contextlib import ExitStack
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtrend.llm.files import committed, locate
from viewtrend.llm.running_totals import running_totals
from viewtrend.llm.text import small_batches
from viewtrend.session import Scratch

# Payloads from this size on are stored once; pages that repeat one only refer to it.
REVISIT_BYTES = 1000

_RECORD = "<urn:page:{}>"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _uri(url: str | None, page: int) -> str:
    """The URL as printable ASCII; a page without one is named by its id."""
    return quote(url, safe="!#$%&'()*+,/:;=?@[]~") if url else f"urn:page:{page}"


def record(page: int, url: str | None, payload: bytes, date: str, refers: tuple[int, str | None] | None) -> bytes:
    """One WARC record; with ``refers`` (page, URL), a revisit of that page without the payload."""
    http = _HTTP.format(len(payload)).encode()
    block = http if refers else http + payload
    fields = {
        "WARC-Type": "revisit" if refers else "response",
        "WARC-Record-ID": _RECORD.format(page),
        "WARC-Date": date,
        "WARC-Target-URI": _uri(url, page),
        "WARC-Payload-Digest": _digest(payload),
        "WARC-Block-Digest": _digest(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers:
        fields |= {
            "WARC-Profile": _SAME_PAYLOAD,
            "WARC-Refers-To": _RECORD.format(refers[0]),
            "WARC-Refers-To-Target-URI": _uri(refers[1], refers[0]),
        }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _revisits(sizes: DataFrame) -> DataFrame:
    """(page, refers_page, refers_url) of pages whose payload a page with a larger id has as well."""
    large = sizes.where(F.col("size") >= REVISIT_BYTES)
    kept = large.groupBy("digest").agg(F.max(F.struct("page", "url")).alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return large.select("page", "digest").join(kept, "digest").where("page < kept.page").select(
        "page", F.col("kept.page").alias("refers_page"), F.col("kept.url").alias("refers_url")
    )


def write_warc(
    pages: DataFrame,
    folder: str,
    shard_bytes: int = 64 << 20,
    file_bytes: int = 32 << 20,
    date: str = "1970-01-01T00:00:00Z",
    id: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Write one record per page to ``folder``, a new folder in shared storage; returns the manifest.

    The payload is the page's HTML in UTF-8 (NULL: empty).  Of pages with the same payload of at
    least 1000 bytes, the one with the largest id holds it and the others revisit that one.
    ``shard_bytes`` is the size of the HTML that one task writes, ``file_bytes`` the compressed
    size at which it starts a new file, ``date`` the WARC-Date of all records.  ``id`` is a unique,
    non-null long.  The same pages give the same files, byte for byte.

    Manifest: file, shard, records, bytes, digest (SHA-1 of the file) and first_page, in order.
    """
    spark = pages.sparkSession
    small_batches(spark)
    scratch = Scratch(spark, "warc")
    rows = pages.select(F.col(id).cast("long").alias("page"), F.col(url).alias("url"), F.coalesce(F.col(html), F.lit("")).alias("html"))
    sizes = rows.select("page", "url", F.octet_length("html").cast("long").alias("size"), F.sha1(F.col("html").cast("binary")).alias("digest"))
    sizes = scratch.save(sizes, "sizes")
    totals = running_totals(sizes.select("page", "size"), ["page"], {"size": "before"}, scratch)
    starts = totals.groupBy(F.floor(F.col("before") / shard_bytes).alias("shard")).agg(F.min("page").alias("page"))
    firsts = np.array(sorted(r.page for r in starts.collect()), np.int64)  # one page for each shard_bytes of HTML

    @F.pandas_udf("long")
    def shard_of(page: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(firsts, page.to_numpy(), "right") - 1)

    # A revisit's target travels as a row of its own, right before the page.
    both = rows.unionByName(_revisits(sizes), allowMissingColumns=True).withColumn("shard", shard_of("page"))
    ordered = both.repartitionById(max(1, len(firsts)), F.col("shard").cast("int")).sortWithinPartitions("shard", "page", F.col("refers_page").desc_nulls_last(), "url", "html")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["file", "shard", "records", "bytes", "digest", "first_page"]
        with ExitStack() as stack:
            out, row, target = None, {}, None
            for batch in batches:
                for shard, page, link, html, to, to_url in zip(*(batch[c] for c in ("shard", "page", "url", "html", "refers_page", "refers_url"))):
                    shard, page = shard.as_py(), page.as_py()
                    if to.is_valid:
                        target = (page, (to.as_py(), to_url.as_py()))
                        continue
                    if out is None or row["shard"] != shard or row["bytes"] >= file_bytes:
                        if out is not None:
                            stack.pop_all().close()
                            yield pa.RecordBatch.from_pylist([row | {"digest": sha.hexdigest()}]).select(names)
                        number = row["number"] + 1 if row.get("shard") == shard else 0
                        name, sha = f"pages-{shard:06d}-{number:04d}.warc.gz", hashlib.sha1()
                        out = stack.enter_context(committed(f"{folder}/{name}"))
                        row = {"file": name, "shard": shard, "number": number, "records": 0, "bytes": 0, "first_page": page, "digest": ""}
                    refers = target[1] if target and target[0] == page else None
                    member = gzip.compress(record(page, link.as_py(), html.as_buffer().to_pybytes(), date, refers), 6, mtime=0)
                    out.write(member)
                    sha.update(member)
                    row["records"] += 1
                    row["bytes"] += len(member)
            if out is not None:
                stack.pop_all().close()
                yield pa.RecordBatch.from_pylist([row | {"digest": sha.hexdigest()}]).select(names)

    written = ordered.mapInArrow(write, "file string, shard long, records long, bytes long, digest string, first_page long")
    written = scratch.save(written, "written")
    written.orderBy("file").write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of an uncompressed WARC stream."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {line[:40]!r}")
        fields = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        block = stream.read(int(fields["Content-Length"]))
        if stream.read(4) != b"\r\n\r\n" or _digest(block) != fields["WARC-Block-Digest"]:
            raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
        yield fields, block


def read_warc(spark: SparkSession, folder: str, id: str = "page_id") -> DataFrame:
    """Per record of the archive in ``folder``: id, url, payload_bytes and payload_digest (SHA-1, hex)
    of the full payload, record_type, refers_to (the page that a revisit refers to) and html (NULL
    for revisits).  Digests of blocks and payloads are checked."""
    manifest = spark.read.parquet(f"{folder}/manifest")

    def page(field: str) -> int:
        return int(field.rpartition(":")[2].rstrip(">"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (n for batch in batches for n in batch["file"].to_pylist()):
            store, path = locate(f"{folder}/{name}")
            rows, size = [], 0
            with store.open_input_stream(path, compression=None) as raw, gzip.open(raw) as stream:
                for fields, block in records(io.BufferedReader(stream, 1 << 16)):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    digest = fields["WARC-Payload-Digest"]
                    revisit = fields["WARC-Type"] == "revisit"
                    if not revisit and _digest(payload) != digest:
                        raise ValueError(f"the payload of record {fields['WARC-Record-ID']} is damaged")
                    rows.append((
                        page(fields["WARC-Record-ID"]),
                        fields["WARC-Target-URI"],
                        int(head.rpartition(b": ")[2]),
                        base64.b32decode(digest.partition(":")[2]).hex(),
                        fields["WARC-Type"],
                        page(fields["WARC-Refers-To"]) if revisit else None,
                        None if revisit else payload,
                    ))
                    size += len(block)
                    if size > 4 << 20:
                        yield batch_of(rows)
                        rows, size = [], 0
            if rows:
                yield batch_of(rows)

    kinds = {id: pa.int64(), "url": pa.string(), "payload_bytes": pa.int64(), "payload_digest": pa.string()}
    kinds |= {"record_type": pa.string(), "refers_to": pa.int64(), "html": pa.binary()}

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = [pa.array(c, kind) for c, kind in zip(zip(*rows), kinds.values())]
        columns[-1] = columns[-1].cast(pa.string())
        return pa.RecordBatch.from_arrays(columns, list(kinds))

    schema = f"`{id}` long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, html string"
    return manifest.repartitionByRange(max(1, manifest.count()), "file").mapInArrow(read, schema)
