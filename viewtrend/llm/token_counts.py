"""Token counts of texts, without keeping their tokens.

Texts go to the tokenizer in batches of nearly equal byte size, and long texts in parts.  A text
may be cut between two characters that stand together in no piece of the vocabulary: no token
reaches over such a place, so the counts of the parts add up to the count of the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from viewtrend.llm.text import slices, small_batches

# Characters of text that the tokenizer gets at once, and in one part.
BATCH_CHARS = 1 << 20
PART_CHARS = 1 << 14

# Stands before all parts but the first, so that these get no space of their own in front.
_GUARD = "\n"


class Counter:
    """Counts the tokens that a SentencePiece model gives, without begin and end."""

    def __init__(self, path: str):
        self.processor = SentencePieceProcessor(model_file=path)
        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        kinds = model.SentencePiece
        pieces = [p.piece for p in model.pieces if p.type in (kinds.NORMAL, kinds.USER_DEFINED)]
        self.joined = {a + b for p in pieces for a, b in zip(p, p[1:])}
        rules, trained = model.normalizer_spec, model.trainer_spec
        # Only then does a text keep its characters, and does a piece depend on its own characters alone.
        self.cuts = (
            trained.model_type == trained.BPE and trained.byte_fallback and rules.escape_whitespaces
            and not (rules.precompiled_charsmap or rules.remove_extra_whitespaces or any(_GUARD in p for p in pieces))
        )
        self.guard = len(self.processor.encode(_GUARD))

    def _free(self, text: str, at: int) -> bool:
        return text[at - 1 : at + 1].replace(" ", "▁") not in self.joined

    def parts(self, text: str) -> Iterator[str]:
        """The text in parts of about PART_CHARS characters, longer where no place to cut is found."""
        start = 0
        if self.cuts:
            while len(text) - start > PART_CHARS:
                near = range(start + PART_CHARS, len(text))
                end = next((i for i in near if self._free(text, i)), None)
                if end is None:
                    break
                yield (_GUARD if start else "") + text[start:end]
                start = end
        yield (_GUARD if start else "") + text[start:]

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text."""
        totals = np.zeros(len(texts), np.int64)
        waiting, owners, size = [], [], 0

        def flush() -> None:
            found = self.processor.encode(waiting, num_threads=1)
            np.add.at(totals, owners, [len(ids) for ids in found])
            waiting.clear()
            owners.clear()

        for i, text in enumerate(texts):
            for n, part in enumerate(self.parts(text)):
                waiting.append(part)
                owners.append(i)
                totals[i] -= self.guard if n else 0
                size += len(part)
                if size >= BATCH_CHARS:
                    flush()
                    size = 0
        flush()
        return totals


@lru_cache(maxsize=1)
def _counter(path: str) -> Counter:
    """One counter for all tasks of a worker process."""
    return Counter(path)


def count_tokens(docs: DataFrame, model: str, limit: int, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: id, n_bytes (of its UTF-8 text), n_tokens and over_limit (more than ``limit`` tokens).

    ``model`` is the path of a SentencePiece model that every worker can read.  NULL texts count as
    empty and have no tokens.  Rows that repeat an id are counted each; other columns are not read.
    """
    small_batches(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model)
        for batch in slices(batches, "text"):
            tokens = counter.count([t or "" for t in batch["text"].to_pylist()])
            yield pa.RecordBatch.from_arrays([batch["id"], batch["n_bytes"], pa.array(tokens)], [id, "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long")
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"), size.alias("n_bytes"))
    counted = rows.mapInArrow(count, f"`{id}` {rows.schema['id'].dataType.simpleString()}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
