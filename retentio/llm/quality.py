"""Text quality by co-training of two classifiers with separate views.

One classifier sees what a text says: its characters and words.  The other sees
only what is known about the page: source, language, length and the layout of
its lines.  They begin with the labelled documents.  In each round, each labels
the documents of an unlabelled pool that it is most certain about, and the other
one learns from them.  A last logistic curve, fitted on labelled documents that
neither has seen, combines both into one calibrated probability.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.llm.words import HashedWords

LABELLED, POOL = 12_000, 12_000
ROUNDS, SHARE, CERTAIN = 4, 0.05, 0.95
HASHED = 64


def text_view(text: str | None) -> np.ndarray:
    """Shares of kinds of characters and words."""
    data = (text or "").encode()
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    size = max(len(data), 1)
    upper, lower, digits = counts[65:91].sum(), counts[97:123].sum(), counts[48:58].sum()
    signs = counts[33:127].sum() - upper - lower - digits
    words = HashedWords(data.lower())
    codes = words.runs(1)
    n = max(len(codes), 1)
    distinct = np.unique(codes, return_counts=True)[1] if len(codes) else np.zeros(1)
    full_stops = counts[46] + counts[44]
    return np.array([
        upper / size, lower / size, digits / size, signs / size, (signs - full_stops) / size, full_stops / n,
        counts[33] / n, counts[124] / n, counts[128:].sum() / size, len(distinct) / n, distinct.max() / n,
        (codes[1:] == codes[:-1]).sum() / n, np.log1p(n), min(size / n, 40) / 10, float(n < 5)])


def page_view(source: str | None, lang: str | None, text: str | None) -> np.ndarray:
    """Source and language, length, and the lengths of the lines."""
    named = np.zeros(HASHED)
    for value in (f"source {source}", f"lang {lang}"):
        named[zlib.crc32(value.encode()) % HASHED] = 1
    lines = np.array([len(line) for line in (text or "").split("\n")], float)
    return np.concatenate([named, [
        np.log1p(lines.sum()), np.log1p(len(lines)), np.log1p(lines.mean()), np.log1p(lines.std()), np.log1p(lines.max()),
        (lines < 40).mean(), (lines == 0).mean()]])


@dataclass(frozen=True)
class Logistic:
    """Weights over standardised values; the last one is the constant."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def logit(self, rows: np.ndarray) -> np.ndarray:
        return ((rows - self.mean) / self.scale @ self.weights[:-1] + self.weights[-1]).clip(-20, 20)


def fit_logistic(rows: np.ndarray, labels: np.ndarray, ridge: float = 1.0) -> Logistic:
    mean, scale = rows.mean(0), rows.std(0) + 1e-6
    full = np.column_stack([(rows - mean) / scale, np.ones(len(rows))])
    weights, penalty = np.zeros(full.shape[1]), np.diag([ridge] * rows.shape[1] + [1e-3])
    for _ in range(30):
        p = 1 / (1 + np.exp(-(full @ weights).clip(-20, 20)))
        bend = (full * (p * (1 - p) + 1e-6)[:, None]).T @ full + penalty
        weights = weights - np.linalg.solve(bend, full.T @ (p - labels) + penalty @ weights)
    return Logistic(mean, scale, weights)


@dataclass(frozen=True)
class QualityModel:
    text: Logistic
    page: Logistic
    both: Logistic

    def probability(self, text: np.ndarray, page: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.both.logit(np.column_stack([self.text.logit(text), self.page.logit(page)]))))


def co_train(views: tuple[np.ndarray, np.ndarray], labels: np.ndarray, pool: tuple[np.ndarray, np.ndarray]) -> QualityModel:
    """``views``: both views of the labelled documents; ``pool``: of others."""
    unseen = np.arange(len(labels)) % 5 == 0
    seen = ~unseen if len(labels) > 20 else np.ones(len(labels), bool)
    rows, marks = [view[seen] for view in views], [labels[seen]] * 2
    free = [np.ones(len(pool[0]), bool), np.ones(len(pool[0]), bool)]
    models = [fit_logistic(r, m) for r, m in zip(rows, marks, strict=True)]
    for _ in range(ROUNDS):
        for teacher, pupil in ((0, 1), (1, 0)):
            p = 1 / (1 + np.exp(-models[teacher].logit(pool[teacher])))
            for label, sure in ((1, p), (0, 1 - p)):
                open_ones = np.flatnonzero(free[pupil] & (sure >= CERTAIN))
                # In proportion to the class, so that the pupil's base rate stays as it is.
                most = int(SHARE * len(p) * (labels == label).mean())
                chosen = open_ones[np.argsort(-sure[open_ones], kind="stable")[:most]]
                free[pupil][chosen] = False
                rows[pupil] = np.concatenate([rows[pupil], pool[pupil][chosen]])
                marks[pupil] = np.concatenate([marks[pupil], np.full(len(chosen), label)])
        models = [fit_logistic(r, m) for r, m in zip(rows, marks, strict=True)]
    rest = unseen if len(labels) > 20 else seen
    combined = np.column_stack([model.logit(view[rest]) for model, view in zip(models, views, strict=True)])
    return QualityModel(*models, fit_logistic(combined, labels[rest]))


def _views(docs: DataFrame) -> DataFrame:
    """``docs`` with both views in one array, ``_views``."""

    @F.pandas_udf("array<double>")
    def both(sources, langs, texts):
        rows = [np.concatenate([text_view(t), page_view(s, g, t)]) for s, g, t in zip(sources, langs, texts, strict=True)]
        return type(texts)(rows, index=texts.index, dtype=object)

    return docs.withColumn("_views", both(F.col("source").cast("string"), F.col("lang").cast("string"), "text"))


def fit(labelled: DataFrame, docs: DataFrame, labelled_sample: int = LABELLED, pool_sample: int = POOL) -> QualityModel:
    """Learn from ``labelled`` (doc_id, quality 0 or 1) and ``docs``.

    At most ``labelled_sample`` labelled documents and ``pool_sample`` others
    (whether labelled or not) take part, those whose ids hash lowest.  Null
    labels are ignored.  Without examples every document gets 0.5.
    """
    docs, lowest = docs.select("doc_id", "source", "lang", "text"), F.xxhash64("doc_id")
    known = labelled.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("_label")).orderBy(lowest).limit(labelled_sample)
    others = docs.select("doc_id", F.lit(-1).alias("_label")).orderBy(F.xxhash64("doc_id", F.lit(1))).limit(pool_sample)
    # As many ids as the two sample sizes at most: a bounded broadcast.
    sample = _views(docs.join(F.broadcast(known.unionByName(others)), "doc_id"))
    rows = sample.select("doc_id", "_label", "_views").toPandas().sort_values(["_label", "doc_id"], key=lambda c: c.map(lambda x: zlib.crc32(str(x).encode())))
    width = len(text_view(""))
    values = np.array(rows["_views"].tolist()).reshape(len(rows), width + len(page_view(None, None, None)))
    label = rows["_label"].to_numpy()
    if not (label >= 0).any():
        flat = lambda n: Logistic(np.zeros(n), np.ones(n), np.zeros(n + 1))
        return QualityModel(flat(width), flat(values.shape[1] - width), flat(2))
    split = lambda chosen: (values[chosen][:, :width], values[chosen][:, width:])
    return co_train(split(label >= 0), label[label >= 0].astype(float), split(label < 0))


def score(docs: DataFrame, model: QualityModel, output: str = "score") -> DataFrame:
    """``docs`` with the probability of good quality of every whole text.

    Null texts count as empty; an existing column named ``output`` is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def probability(sources, langs, texts):
        if not len(texts):
            return texts.astype(float)
        pages = np.array([page_view(s, g, t) for s, g, t in zip(sources, langs, texts, strict=True)])
        return type(texts)(shared.value.probability(np.array([text_view(t) for t in texts]), pages), index=texts.index)

    return docs.withColumn(output, probability(F.col("source").cast("string"), F.col("lang").cast("string"), "text"))
