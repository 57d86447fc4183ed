"""Text quality from random-indexing word vectors and a small calibrated network."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readmit.llm.corpus import add_score, held_out, labelled_sample, prepare, read_table

#: Most labelled documents that vectors and network are learned from.
SAMPLE = 20_000
VOCABULARY, DIMENSIONS, HIDDEN = 4000, 64, 32
#: Classes for words outside the vocabulary, and a mark for a string that repeats the one before.
CLASSES = ("<capitals>", "<number>", "<word>", "<marks>", "<repeat>")
TOKEN = re.compile(r"\w+|[^\w\s]+")


def word_class(token: str) -> str:
    if token.isupper() and len(token) > 1:
        return CLASSES[0]
    return CLASSES[1] if token.isdigit() else CLASSES[2] if token[0].isalnum() else CLASSES[3]


def word_form(token: str) -> str:
    """What stands for a token in the vocabulary: words in capitals are one class."""
    return CLASSES[0] if token.isupper() and len(token) > 1 else token.lower()


class _Reader:
    """Texts as arrays of vocabulary numbers."""

    def __init__(self, vocabulary: list[str]) -> None:
        self.numbers = {w: k for k, w in enumerate(vocabulary)}
        self.known: dict[str, int] = {}

    def read(self, text: str) -> np.ndarray:
        tokens, known, numbers = TOKEN.findall(text), self.known, self.numbers
        for token in {t for t in tokens if t not in known}:
            form = word_form(token)
            known[token] = numbers[form if form in numbers else word_class(token)]
        ids = np.fromiter(map(known.__getitem__, tokens), np.int64, len(tokens))
        if len(known) > 500_000:
            known.clear()
        return ids


def repeats(text: str) -> int:
    strings = text.split()
    return sum(map(eq, strings, strings[1:]))


@dataclass
class QualityModel:
    vocabulary: list[str]
    vectors: np.ndarray
    layers: list[np.ndarray] | None = None
    temperature: float = 1.0

    def pooled(self, texts: list[str], reader: _Reader) -> np.ndarray:
        """Mean word vector of each text, and the logarithm of its length."""
        out = np.zeros((len(texts), self.vectors.shape[1] + 1))
        for row, text in enumerate(texts):
            counts = np.bincount(reader.read(text), minlength=len(self.vocabulary)).astype(float)
            total = counts.sum()
            counts[reader.numbers["<repeat>"]] = repeats(text)
            used = np.flatnonzero(counts)
            out[row, :-1] = counts[used] @ self.vectors[used] / max(total, 1)
            out[row, -1] = np.log1p(total) / 10
        return out

    def scorer(self):
        reader = _Reader(self.vocabulary)
        return lambda texts: 1 / (1 + np.exp(-np.clip(_forward(self.pooled(texts, reader), self.layers)[1] / self.temperature, -30, 30)))


def _forward(x: np.ndarray, layers: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    mean, scale, w1, b1, w2, b2 = layers
    hidden = np.maximum((x - mean) / scale @ w1 + b1, 0)
    return hidden, hidden @ w2 + b2[0]


def train_network(x: np.ndarray, y: np.ndarray, epochs: int = 40, rate: float = 0.003, seed: int = 7) -> tuple[list[np.ndarray], float]:
    """Fit the two layers with Adam; then choose the temperature on a fifth that was kept apart."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(x))
    apart, own = order[: len(x) // 5], order[len(x) // 5:]
    layers = [x.mean(0), x.std(0) + 1e-3, rng.normal(0, np.sqrt(2 / x.shape[1]), (x.shape[1], HIDDEN)),
              np.zeros(HIDDEN), rng.normal(0, 0.1, HIDDEN), np.zeros(1)]
    moments, step = [[np.zeros_like(p), np.zeros_like(p)] for p in layers[2:]], 0
    for _ in range(epochs):
        rng.shuffle(own)
        for at in range(0, len(own), 128):
            rows, step = own[at:at + 128], step + 1
            hidden, logit = _forward(x[rows], layers)
            error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - y[rows]) / len(rows)
            back = np.outer(error, layers[4]) * (hidden > 0)
            slopes = [((x[rows] - layers[0]) / layers[1]).T @ back, back.sum(0), hidden.T @ error, np.array([error.sum()])]
            for k, slope in enumerate(slopes):
                slope = slope + 1e-4 * layers[k + 2]
                m, v = moments[k]
                m += 0.1 * (slope - m)
                v += 0.001 * (slope ** 2 - v)
                layers[k + 2] = layers[k + 2] - rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    logit, truth = _forward(x[apart], layers)[1], y[apart]
    loss = lambda t: np.mean(np.logaddexp(0, logit / t) - truth * logit / t) if len(apart) else 0
    return layers, float(min(np.geomspace(0.5, 10, 40), key=loss))


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Learn word vectors and network from at most ``sample`` labelled documents that are not held out.

    Random indexing: every word of the vocabulary has a fixed sparse random vector, and its word vector
    adds those of its neighbours, two to each side, wherever it stands. Without labels of both classes
    every text scores the share of good ones.
    """
    # Every partition sends one table of vector sums to the driver, so their number is fixed.
    known = labelled_sample(docs, labels, "quality", sample).repartition(8).checkpoint()

    def forms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update({word_form(t) for t in set(TOKEN.findall(text)) if len(t) <= 32})
        yield pd.DataFrame(list(counts.items()), columns=["word", "n"])

    common = (known.mapInPandas(forms, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
              .where(~F.col("word").isin(*CLASSES)).orderBy(F.desc("n"), "word").limit(VOCABULARY).collect())
    vocabulary = [*CLASSES, *(r["word"] for r in common)]
    size, rng = len(vocabulary), np.random.default_rng(11)
    index = rng.choice([-1.0, 0.0, 1.0], (size, DIMENSIONS), p=[0.05, 0.9, 0.05])

    def contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader, sums = _Reader(vocabulary), np.zeros((size, DIMENSIONS))
        for batch in batches:
            for at in range(0, len(batch), 200):
                read = [reader.read(t) for t in batch["text"].iloc[at:at + 200]]
                pairs = np.concatenate([ids[:-k] * size + ids[k:] for ids in read for k in (1, 2)] or [np.empty(0, np.int64)])
                pair, count = np.unique(pairs, return_counts=True)
                left, right = pair // size, pair % size
                np.add.at(sums, left, count[:, None] * index[right])
                np.add.at(sums, right, count[:, None] * index[left])
        yield pd.DataFrame({"sums": [sums.astype("<f4").tobytes()]})

    sums = sum(np.frombuffer(r["sums"], "<f4").reshape(size, DIMENSIONS).astype(float)
               for r in known.select("text").mapInPandas(contexts, "sums binary").collect())
    model = QualityModel(vocabulary, index + sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9))

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = _Reader(vocabulary)
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "x": list(model.pooled(list(batch["text"]), reader)), "label": batch["label"]})

    fitted = known.mapInPandas(measured, "doc_id bigint, x array<double>, label int").toPandas().sort_values("doc_id")
    truth = fitted["label"].to_numpy(float)
    if len(set(truth)) < 2:
        share = float(np.clip(truth.mean(), 0.01, 0.99)) if len(truth) else 0.5
        width = DIMENSIONS + 1
        model.layers = [np.zeros(width), np.ones(width), np.zeros((width, 1)), np.zeros(1), np.zeros(1), np.array([np.log(share / (1 - share))])]
        return model
    model.layers, model.temperature = train_network(np.stack(fitted["x"]), truth)
    return model


def score_quality(docs: DataFrame, model: QualityModel, column: str = "quality") -> DataFrame:
    """``docs`` with the probability that each whole text is of good quality; NULL texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return add_score(docs, column, lambda: shared.value.scorer())


def score_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from ``labels`` without the held-out fifth."""
    prepare(spark)
    docs = read_table(spark, folder, "documents")
    model = fit_quality(docs, read_table(spark, folder, "labels"))
    return score_quality(docs.select("doc_id", "text"), model, "score").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
