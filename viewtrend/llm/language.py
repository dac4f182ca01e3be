"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtrend.llm.text import slices, small_batches

UNDETERMINED = "und"
LENGTHS = (1, 2, 3)
BUCKET_BITS = 16

# Entries that the model may have (languages x buckets); it is sent to every task.
MAX_ENTRIES = 1 << 26

# Characters of a long text that are read at once.
PART_CHARS = 1 << 18

_SLICE_BYTES = 1 << 18
_letters: list[np.ndarray] = []


def _parts(texts: list[bytes | None]) -> Iterator[tuple[list[str], list[int]]]:
    """All texts, and the number of the text that each comes from.

    Long texts come alone and in parts, so that memory does not grow with their length.  The parts
    count like texts of their own: each has a blank at both ends.
    """
    decoded = [(t or b"").decode("utf-8", "replace") for t in texts]
    short = [i for i, t in enumerate(decoded) if len(t) <= PART_CHARS]
    if short:
        yield [decoded[i] for i in short], short
    for i, text in enumerate(decoded):
        if len(text) > PART_CHARS:
            yield from (([text[at : at + PART_CHARS]], [i]) for at in range(0, len(text), PART_CHARS))


def _grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all n-grams of all texts, the first n-gram of each text, and whether it has a letter.

    Texts are lower-cased; every character that is no letter counts as a blank, and a text has a
    blank at both ends.  N-grams that reach into the next text get the extra last bucket.
    """
    if not _letters:
        _letters.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool))
    lowered = [" " + t.lower() + " " for t in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le"), np.uint32)
    starts = np.concatenate(([0], np.cumsum([len(t) for t in lowered])))
    letter = _letters[0][codes]
    codes = np.where(letter, codes, 32).astype(np.uint64)
    last = np.repeat(starts[1:], np.diff(starts))  # end of the text at each position
    buckets = np.full((len(codes), len(LENGTHS)), 1 << BUCKET_BITS, np.int64)
    for column, n in enumerate(LENGTHS):
        h = np.full(len(codes) - n + 1, n, np.uint64)
        for i in range(n):
            h = (h ^ codes[i : len(codes) - n + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
            h ^= h >> np.uint64(29)
        whole = np.arange(len(h)) + n <= last[: len(h)]
        buckets[: len(h), column][whole] = (h >> np.uint64(64 - BUCKET_BITS))[whole].astype(np.int64)
    return buckets, starts[:-1], np.logical_or.reduceat(letter, starts[:-1])


@dataclass
class LanguageModel:
    """``weights``: log probability of each bucket (row) in each language (column), and a last row
    of zeros; ``priors``: log share of each language among the training documents."""

    languages: list[str]
    weights: np.ndarray
    priors: np.ndarray

    def predict(self, texts: list[bytes | None]) -> tuple[list[str], np.ndarray]:
        """The most probable language of each text and its posterior probability."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        scores, has_letter = np.tile(self.priors, (len(texts), 1)), np.zeros(len(texts), bool)
        for parts, owners in _parts(texts):
            buckets, starts, letters = _grams(parts)
            by_place = sum(self.weights[buckets[:, i]] for i in range(buckets.shape[1]))
            scores[owners] += np.add.reduceat(by_place.astype(np.float64), starts, axis=0)
            has_letter[owners] |= letters
        best = scores.argmax(axis=1)
        share = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
        names = [self.languages[b] if ok else UNDETERMINED for b, ok in zip(best, has_letter)]
        return names, np.where(has_letter, share, 0.0)


def train(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn from all rows of ``docs`` that have a language and a text.

    Every task counts n-grams by language and bucket in arrays of fixed size; their sums, at most
    languages x buckets, make the model (add-one smoothing).  Languages are ordered by name, so
    the model does not depend on how rows are split.
    """
    small_batches(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in slices(batches, "text", _SLICE_BYTES):
            langs = batch["lang"].to_pylist()
            for name in set(langs):  # the last place counts documents
                counts.setdefault(name, np.zeros((1 << BUCKET_BITS) + 1, np.int64))[-1] += langs.count(name)
            for parts, owners in _parts(batch["text"].cast(pa.binary()).to_pylist()):
                names = [langs[i] for i in owners]
                buckets, starts, _ = _grams(parts)
                ends = np.append(starts[1:], len(buckets))
                for name in set(names):
                    own = np.concatenate([buckets[s:e].ravel() for n, s, e in zip(names, starts, ends) if n == name])
                    counts[name][:-1] += np.bincount(own, minlength=(1 << BUCKET_BITS) + 1)[:-1]
        for name, found in counts.items():
            at = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at)), pa.array(at), pa.array(found[at])], ["lang", "bucket", "n"])

    known = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    total = known.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    most = MAX_ENTRIES >> BUCKET_BITS
    languages = sorted(r.lang for r in known.select("lang").distinct().limit(most + 1).collect())
    if len(languages) > most:
        raise ValueError(f"column {lang} has more than {most} values; it should hold language codes")
    table = total.toArrow()
    sums = np.zeros(((1 << BUCKET_BITS) + 1, len(languages)))
    place = {name: i for i, name in enumerate(languages)}
    columns = np.array([place[name] for name in table["lang"].to_pylist()], np.int64)
    sums[table["bucket"].to_numpy(), columns] = table["n"].to_numpy()
    documents, sums[-1] = sums[-1].copy(), 0
    weights = np.log(sums[:-1] + 1) - np.log(sums[:-1].sum(axis=0) + (1 << BUCKET_BITS))
    weights = np.vstack([weights, np.zeros(len(languages))]).astype(np.float32)
    return LanguageModel(languages, weights, np.log(documents / max(1, documents.sum())))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with lang_pred, the most probable language of its whole text, and score, its
    posterior probability (0 to 1).

    Texts that are NULL or have no letter get ``und`` and score 0, as does every text when the
    model has seen no language.  Columns of these names that ``docs`` has already are replaced.
    """
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [f for f in docs.schema.fields if f.name not in ("lang_pred", "score")]
    names = [f.name for f in kept]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, _SLICE_BYTES):
            found, share = shared.value.predict(batch[text].cast(pa.binary()).to_pylist())
            columns = [*batch.columns, pa.array(found, pa.string()), pa.array(share)]
            yield pa.RecordBatch.from_arrays(columns, [*names, "lang_pred", "score"])

    schema = docs.select(*names).schema.add("lang_pred", "string").add("score", "double")
    return docs.select(*names).mapInArrow(predict, schema)


def with_letters(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text has a letter; this needs no model."""
    small_batches(docs.sparkSession)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, _SLICE_BYTES):
            has_letter = np.zeros(batch.num_rows, bool)
            for parts, owners in _parts(batch[text].cast(pa.binary()).to_pylist()):
                has_letter[owners] |= _grams(parts)[2]
            yield batch.filter(pa.array(has_letter))

    return docs.mapInArrow(keep, docs.schema)
