"""Token ids of a corpus as flat binary files.

For each part of the corpus, in its order, a folder holds

* ``part-00000.bin``      the token ids of all its documents, end tokens included, as unsigned
                          little-endian integers of 2 bytes (vocabularies of up to 65,536) or 4
* ``part-00000.offsets``  the 64-bit position in ``.bin`` where each document starts, and the end
* ``part-00000.docs``     the 64-bit id of each document

and the table ``parts`` gives each part's number of documents and tokens, and its base: the
number of tokens in all parts before it.  A global token position is base + position in the part.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from viewtrend.llm.files import committed, mapped
from viewtrend.llm.text import slices, small_batches

# Pieces whose token ids a worker remembers.
CACHE_PIECES = 1_600_000

# Characters that are encoded at once, and from which a text is cut at the next space between letters.
BATCH_CHARS = 1 << 20

# No token reaches over such a space, and it always belongs to the letter after it.
_SPACE = re.compile(r"(?<=[^\W\d_]) (?=[^\W\d_])")

# White space in a row, and characters that Python takes for white space and Unicode does not.
_UNUSUAL = re.compile(r"\s\s|[\x1c-\x1f]")

# Places inside a piece where a token always ends: between a word and punctuation or a line feed.
_JOINT = re.compile(r"(?<=[^\W_])(?=[.,;:!?\n])|(?<=\n)(?=[^\W_])")
_encoders: dict[str, Encoder] = {}


class Encoder:
    """Encodes texts like the ``tokenizers`` library, which adds no special tokens but knows those in a text.

    Byte-level tokenizers of the usual kind never join a character with a single space that
    follows it, nor a word with punctuation.  Texts without longer runs of white space are cut
    before every space, new pieces at punctuation, and each distinct part is encoded once.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        before = config["pre_tokenizer"] or {}
        self.cuts = config["normalizer"] is None and before.get("type") == "ByteLevel" and not before["add_prefix_space"]
        added = [t["content"] for t in config["added_tokens"]]
        self.cuts &= not any(" " in t for t in added)
        # Added tokens are found before a text is split, so texts that hold one are not split further.
        self.unusual = re.compile("|".join([_UNUSUAL.pattern, *map(re.escape, added)]))
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.code = "H" if self.kind.itemsize == 2 else "I"
        self.known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array(self.code, e.ids).tobytes() for e in found]

    def _parts(self, text: str) -> Iterator[str]:
        start = 0
        while self.cuts and (space := _SPACE.search(text, start + BATCH_CHARS)):
            yield text[start : space.start()]
            start = space.start()
        yield text[start:]

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text, as bytes of type ``kind``; memory does not grow with long texts."""
        waiting, size = [], 0
        for text in texts:
            if len(text) <= BATCH_CHARS:
                waiting.append(text)
                size += len(text)
                if size > BATCH_CHARS:
                    yield from self._encode_short(waiting)
                    waiting, size = [], 0
            else:
                yield from self._encode_short(waiting)
                waiting, size = [], 0
                yield b"".join([self._encode_short([part])[0] for part in self._parts(text)])
        yield from self._encode_short(waiting)

    def _encode_short(self, texts: list[str]) -> list[bytes]:
        if not self.cuts:
            return self._encode(texts)
        if len(self.known) > CACHE_PIECES:
            self.known.clear()
        unusual = [t for t in texts if self.unusual.search(t)]
        whole = dict(zip(unusual, self._encode(unusual)))
        pieces, ends = [], [0]
        for text in texts:
            if text not in whole:
                pieces += text.replace(" ", "\x1f ").split("\x1f")
            ends.append(len(pieces))
        found = list(map(self.known.get, pieces))
        missing = [i for i, ids in enumerate(found) if ids is None]
        parts = {p: _JOINT.split(p) for p in {pieces[i] for i in missing}}
        unseen = list({x for own in parts.values() for x in own if x not in self.known})
        self.known.update(zip(unseen, self._encode(unseen)))
        self.known.update((p, b"".join([self.known[x] for x in own])) for p, own in parts.items() if len(own) > 1)
        for i in missing:
            found[i] = self.known[pieces[i]]
        return [whole[t] if t in whole else b"".join(found[a:b]) for t, a, b in zip(texts, ends, ends[1:])]


def _encoder(path: str) -> Encoder:
    """One encoder for all tasks of a worker process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


def write_tokens(
    docs: DataFrame, folder: str, tokenizer: str, end: int = 0, id: str = "doc_id", text: str = "text", order: Sequence[Column] = ()
) -> DataFrame:
    """Encode every document and write the corpus to ``folder``, a new folder in shared storage.

    ``tokenizer`` is the path of a ``tokenizers`` file that every worker can read; id ``end``
    follows each document.  NULL texts count as empty.  Documents come in the given ``order``, by
    default by id, those with equal ids by text; ``id`` is a non-null long.  Returns the table of parts.  Parts are written
    by one task each and appear when complete; the table is written last, from running totals.
    """
    small_batches(docs.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        encoder, part = _encoder(tokenizer), TaskContext.get().partitionId()
        last = np.array([end], encoder.kind).tobytes()
        stem, lengths, ids = f"{folder}/part-{part:05d}", [], []
        with committed(f"{stem}.bin") as out:
            for some in ([first], batches):
                for batch in slices(iter(some), "text"):
                    for tokens in encoder.encode([t or "" for t in batch["text"].to_pylist()]):
                        out.write(tokens + last)
                        lengths.append((len(tokens) + len(last)) // encoder.kind.itemsize)
                    ids.append(batch["id"].to_numpy())
        offsets = np.concatenate(([0], np.cumsum(lengths))).astype("<i8")
        with committed(f"{stem}.offsets") as out:
            out.write(offsets.tobytes())
        with committed(f"{stem}.docs") as out:
            out.write(np.concatenate(ids).astype("<i8").tobytes())
        row = {"part": [part], "bytes": [encoder.kind.itemsize], "docs": [len(lengths)], "tokens": [int(offsets[-1])]}
        yield pa.RecordBatch.from_pydict(row)

    places = [c.alias(f"place{i}") for i, c in enumerate(order)]
    rows = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"), *places)
    keys = rows.columns[2:] or ["id"]
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys, "id", "text").select("id", "text")
    ordered.mapInArrow(write, "part long, bytes long, docs long, tokens long").write.parquet(f"{folder}/written")
    written = docs.sparkSession.read.parquet(f"{folder}/written")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    written.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0))).write.parquet(f"{folder}/parts")
    return docs.sparkSession.read.parquet(f"{folder}/parts")


def read_tokens(spark: SparkSession, folder: str, id: str = "doc_id") -> DataFrame:
    """Per document of the files in ``folder``: id, start (its global token position), n_tokens and
    ids_crc32, the checksum of its ids as 32-bit integers.  End tokens are included."""
    parts = spark.read.parquet(f"{folder}/parts")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                stem = f"{folder}/part-{part['part']:05d}"
                tokens = mapped(f"{stem}.bin", f"<u{part['bytes']}")
                offsets, docs = mapped(f"{stem}.offsets", "<i8"), mapped(f"{stem}.docs", "<i8")
                for low in range(0, len(docs), 10_000):
                    ends = offsets[low : low + 10_001]
                    sums = [zlib.crc32(tokens[a:b].astype("<u4").tobytes()) for a, b in zip(ends, ends[1:])]
                    columns = [docs[low : low + 10_000], ends[:-1] + part["base"], np.diff(ends), np.array(sums, np.int64)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [id, "start", "n_tokens", "ids_crc32"])

    spread = parts.repartitionByRange(max(1, parts.count()), "part")
    return spread.mapInArrow(read, f"`{id}` long, start long, n_tokens long, ids_crc32 long")
