"""Toxic text by compression distance.

Two zstandard dictionaries are trained, one on toxic and one on ordinary
text.  Every window of a document (one word, or 32 characters of a longer
one) is compressed with both; a window that the toxic dictionary makes
shorter speaks for toxicity.  A document's gains are summed up in three
figures, and a logistic curve fitted on documents that neither dictionary has
seen turns those into a probability, so the threshold of 0.5 is calibrated.

Compressed lengths are whole bytes, too coarse for a word of six letters.
Characters are therefore written as four bytes each before compression, which
makes a missed match cost several bytes instead of a fraction of one.

Most of a toxic document is ordinary prose.  The toxic dictionary is trained
on the words of toxic documents that hold a character sequence which ordinary
documents hardly use.
"""

from __future__ import annotations

import functools
import sys
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOXIC_SAMPLE = 1500
ORDINARY_SAMPLE = 3000
WINDOW = 32
GRAM = 5
LEVEL = 16
EDGES = ".,;:!?*$#%&\"'()[]{}|<>=+-_/\\~`^@"


@dataclass(frozen=True)
class ToxicityModel:
    """``toxic`` and ``ordinary``: dictionaries (empty if a class had no
    example); ``weights``: of the three figures and the constant."""

    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...]


def windows(text: str | None) -> list[str]:
    """The distinct windows of a whole text, in order of appearance."""
    found = dict.fromkeys(word.strip(EDGES) for word in (text or "").lower().split())
    cut = (word[i : i + WINDOW] for word in found for i in range(0, len(word), WINDOW))
    return [f" {piece} " for piece in dict.fromkeys(cut) if len(piece) > 2]


def widened(text: str) -> bytes:
    return (np.frombuffer(text.encode("utf-32-le", "replace"), "<u4") * np.uint32(2654435761)).tobytes()


def _grams(words: list[str]) -> set[str]:
    return {word[i : i + GRAM] for word in words for i in range(len(word) - GRAM + 1)}


def _dictionary(words: list[str], size: int) -> bytes:
    """A trained dictionary, or the words themselves if they are too few to train on."""
    samples = [widened(word) for word in words]
    try:
        return zstandard.train_dictionary(size, samples, k=64, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def _train(toxic: list[list[str]], ordinary: list[list[str]]) -> tuple[bytes, bytes]:
    in_toxic, in_ordinary = Counter(), Counter()
    for words in toxic:
        in_toxic.update(_grams(words))
    for words in ordinary:
        in_ordinary.update(_grams(words))
    least = max(3, len(toxic) // 64)
    telling = {
        gram for gram, n in in_toxic.items()
        if n >= least and n / len(toxic) > 10 * (in_ordinary[gram] + 1) / (len(ordinary) + 1)
    }
    marked = [word for words in toxic for word in words if not telling.isdisjoint(_grams([word]))]
    if not marked:
        return b"", b""
    return _dictionary(marked[:100_000], 32_768), _dictionary([w for words in ordinary for w in words][:100_000], 65_536)


@functools.lru_cache(1)
def _gain(toxic: bytes, ordinary: bytes) -> Callable[[str], int]:
    """How many bytes a window saves with the toxic dictionary instead of the
    ordinary one.  Kept per process: its memory of words serves later tasks."""
    made = []
    for content in (toxic, ordinary):
        parameters = zstandard.ZstdCompressionParameters.from_level(
            LEVEL, dict_size=len(content), source_size=4 * WINDOW,
            write_content_size=0, write_checksum=0, write_dict_id=0)
        made.append(zstandard.ZstdCompressor(
            compression_params=parameters, dict_data=zstandard.ZstdCompressionDict(content)))
    by_toxic, by_ordinary = made

    @functools.lru_cache(400_000)
    def gain(window: str) -> int:
        data = widened(window)
        return len(by_ordinary.compress(data)) - len(by_toxic.compress(data))

    return gain


def figures(words: list[str], toxic: bytes, ordinary: bytes) -> list[float]:
    """Log of the mean exponential gain, greatest gain, mean of the three greatest, and 1."""
    if not words or not toxic:
        return [0.0, 0.0, 0.0, 1.0]
    gains = np.sort(np.fromiter(map(_gain(toxic, ordinary), words), float, len(words)))
    return [float(np.log(np.exp(gains.clip(-30, 30)).mean())) / 4, gains[-1] / 4, gains[-3:].mean() / 4, 1.0]


def _logistic(rows: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Ridge logistic regression by Newton's method."""
    weights, ridge = np.zeros(rows.shape[1]), np.diag([0.1] * (rows.shape[1] - 1) + [1e-6])
    for _ in range(50):
        p = 1 / (1 + np.exp(-(rows @ weights).clip(-30, 30)))
        slope = rows.T @ (p - labels) + ridge @ weights
        bend = (rows * (p * (1 - p) + 1e-9)[:, None]).T @ rows + ridge
        weights = weights - np.linalg.solve(bend, slope)
    return tuple(map(float, weights))


def fit(labelled: DataFrame, docs: DataFrame, toxic_sample: int = TOXIC_SAMPLE,
        ordinary_sample: int = ORDINARY_SAMPLE) -> ToxicityModel:
    """Learn from ``labelled`` (doc_id, toxic 0 or 1) and the texts of ``docs``.

    At most ``toxic_sample`` and ``ordinary_sample`` labelled documents are
    used, those whose ids hash lowest.  Rows with a null label or id are
    ignored.  If one class has fewer than two examples, every document later gets the
    share of toxic rows among the examples (0 without any).
    """
    order = F.xxhash64("doc_id")
    chosen = [
        labelled.where((F.col("toxic") == label) & F.col("doc_id").isNotNull()).select("doc_id", "toxic").orderBy(order).limit(n)
        for label, n in ((1, toxic_sample), (0, ordinary_sample))
    ]
    # At most the two sample sizes of ids: a bounded broadcast.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")

    def distinct_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pydict()
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(rows["doc_id"], pa.int64()), "toxic": pa.array(map(int, rows["toxic"]), pa.int32()),
                "words": pa.array(["\n".join(windows(t)) for t in rows["text"]], pa.string())})

    found = sample.mapInArrow(distinct_windows, "doc_id long, toxic int, words string").collect()
    found.sort(key=lambda row: zlib.crc32(str(row.doc_id).encode()))
    # Most windows stand in many documents; each is kept in memory once.
    apart = lambda label: [[sys.intern(word) for word in row.words.split("\n") if word] for row in found if row.toxic == label]
    model = learn(apart(1), apart(0))
    _gain.cache_clear()  # scores are computed by the tasks, not here
    return model


def _unlike(documents: list[list[str]]) -> list[list[str]]:
    """Without copies: of documents whose three lowest window hashes agree, the first."""
    return list({tuple(sorted(zlib.crc32(w.encode()) for w in words)[:3]): words for words in reversed(documents)}.values())[::-1]


def learn(toxic: list[list[str]], ordinary: list[list[str]]) -> ToxicityModel:
    """A model from the windows of toxic and of ordinary documents."""
    toxic, ordinary = _unlike(toxic), _unlike(ordinary)
    if min(len(toxic), len(ordinary)) < 2:
        share = min(max(len(toxic) / max(len(toxic) + len(ordinary), 1), 1e-9), 1 - 1e-9)
        return ToxicityModel(b"", b"", (0.0, 0.0, 0.0, float(np.log(share / (1 - share)))))
    # The curve is fitted on documents that the dictionaries have not seen.
    rows, marks = [], []
    for part in (0, 1):
        dictionaries = _train(toxic[part::2], ordinary[part::2])
        for label, group in ((1, toxic), (0, ordinary)):
            rows += [figures(words, *dictionaries) for words in group[1 - part :: 2]]
            marks += [label] * len(group[1 - part :: 2])
    return ToxicityModel(*_train(toxic, ordinary), _logistic(np.array(rows), np.array(marks, float)))


def score(docs: DataFrame, model: ToxicityModel, output: str = "score") -> DataFrame:
    """``docs`` with the probability of toxicity of every whole text.

    One pass without a shuffle.  Null and empty texts count as a text without
    windows.  An existing column named ``output`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def toxic_probability(texts):
        known = shared.value
        rows = np.array([figures(windows(t), known.toxic, known.ordinary) for t in texts]).reshape(-1, 4)
        return type(texts)(1 / (1 + np.exp(-(rows @ np.array(known.weights)).clip(-30, 30))), index=texts.index)

    return docs.withColumn(output, toxic_probability("text"))
