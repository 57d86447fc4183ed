"""Toxicity scores from a lexicon matched with tolerance for misspelling, and from context."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readmit.llm.corpus import add_score, held_out, labelled_sample, prepare, read_table

#: Most labelled documents that the lexicon and the weights are learned from.
SAMPLE = 20_000
#: Most terms of the lexicon, and how clearly a term must mark toxic texts (log-likelihood ratio).
MAX_TERMS, MIN_EVIDENCE = 1000, 17.0
#: Terms of at least this length may have one typing error.
FUZZY_LENGTH = 5
TOKEN = re.compile(r"[^\W_]+")
QUOTE_MARKS = '"“”„«»'
#: Words that report what somebody else said.
REPORTING = re.compile(r"\b(said|says|wrote|called|quoted?|the word|sagte|schrieb|nannte|dit|écrit|appelé|dijo|escribió|llamó)\b", re.I)
WINDOW = 80
EXACT, MISSPELLED = 1, 2


class LexiconAutomaton:
    """Trie of the terms walked together with their Levenshtein automata.

    A state is a set of (trie node, errors so far). States and steps are made when a text first needs
    them and then looked up, so most words cost a few dictionary reads.
    """

    def __init__(self, terms: list[str], errors: int = 1) -> None:
        self.errors, self.children, self.ends = errors, [{}], {}
        for term in terms:
            node = 0
            for char in term:
                if char not in self.children[node]:
                    self.children[node][char] = len(self.children)
                    self.children.append({})
                node = self.children[node][char]
            self.ends[node] = errors if len(term) >= FUZZY_LENGTH else 0
        self.letters = set("".join(terms))
        self.numbers: dict[frozenset, int] = {}
        self.states: list[frozenset] = []
        self.steps: list[dict[str, int]] = []
        self.accepts: list[int | None] = []
        self.start = self._number({0: 0})

    def _number(self, reached: dict[int, int]) -> int:
        """The state for nodes and their fewest errors, once letters left out are allowed for."""
        queue = list(reached.items())
        while queue:
            node, errors = queue.pop()
            if errors < self.errors:
                for child in self.children[node].values():
                    if reached.get(child, self.errors + 1) > errors + 1:
                        reached[child] = errors + 1
                        queue.append((child, errors + 1))
        state = frozenset(reached.items())
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            self.steps.append({})
            self.accepts.append(min((e for n, e in state if e <= self.ends.get(n, -1)), default=None))
        return self.numbers[state]

    def _step(self, state: int, char: str) -> int:
        reached: dict[int, int] = {}

        def reach(node: int, errors: int) -> None:
            if errors <= self.errors and errors < reached.get(node, self.errors + 1):
                reached[node] = errors

        for node, errors in self.states[state]:
            reach(node, errors + 1)
            for letter, child in self.children[node].items():
                reach(child, errors + (letter != char))
        self.steps[state][char] = found = self._number(reached) if reached else -1
        return found

    def match(self, word: str) -> int | None:
        """Fewest errors with which ``word`` is a term, or None."""
        state = self.start
        for char in word:
            char = char if char in self.letters else ""
            after = self.steps[state].get(char)
            state = self._step(state, char) if after is None else after
            if state < 0:
                return None
        return self.accepts[state]


@dataclass
class ToxicityModel:
    terms: list[str]
    #: Ordinary words that are one error away from a term.
    harmless: frozenset[str]
    weights: np.ndarray | None = None

    def features(self, texts: list[str], known: dict[str, int], automaton: LexiconAutomaton) -> np.ndarray:
        """Per text: hits outside quotations, misspelled ones, hits in quotations, and their share of words."""
        out = np.zeros((len(texts), 5))
        for row, text in enumerate(texts):
            lowered = text.lower()
            words = TOKEN.findall(lowered)
            for word in {w for w in words if w not in known}:
                errors = automaton.match(word)
                known[word] = 0 if errors is None or errors and word in self.harmless else EXACT if not errors else MISSPELLED
            if any([known[w] for w in words]):
                counts = [0, 0, 0]
                for found in TOKEN.finditer(lowered):
                    if kind := known[found[0]]:
                        counts[2 if _quoted(lowered, found.start(), found.end()) else kind - 1] += 1
                out[row] = [*np.log1p(counts), counts[0] > 0, np.sqrt(sum(counts[:2]) / len(words))]
            if len(known) > 500_000:
                known.clear()
        return out

    def scorer(self):
        known: dict[str, int] = {}
        automaton = LexiconAutomaton(self.terms)
        return lambda texts: _probability(self.features(texts, known, automaton), self.weights)


def _quoted(text: str, start: int, end: int) -> bool:
    """Whether a term is reported rather than used: within quotation marks, after a reporting word."""
    before, after = text[max(0, start - WINDOW):start].rpartition("\n")[2], text[end:end + WINDOW].partition("\n")[0]
    marks = sum(before.count(m) for m in QUOTE_MARKS)
    return marks % 2 == 1 and any(m in after for m in QUOTE_MARKS) or bool(marks and REPORTING.search(before))


def _probability(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ weights[1:] + weights[0], -30, 30)))


def _fit_weights(features: np.ndarray, labels: np.ndarray, ridge: float = 0.5) -> np.ndarray:
    """Ridge-regularised logistic regression by Newton steps; the intercept goes free."""
    x = np.column_stack([np.ones(len(features)), features])
    weights, penalty = np.zeros(x.shape[1]), np.diag([1e-3] + [ridge] * features.shape[1])
    for _ in range(30):
        p = _probability(features, weights)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (labels - p) - penalty @ weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Learn lexicon and weights from at most ``sample`` labelled documents that are not held out.

    Terms are the words that mark toxic documents most clearly. Words of clean documents that are one
    error away from a term are set down as harmless. Without labels of both classes the model scores
    every text alike.
    """
    known = labelled_sample(docs, labels, "toxic", sample).checkpoint()
    totals = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        share = min(max(toxic / (toxic + clean), 0.01), 0.99) if toxic + clean else 0.01
        return ToxicityModel([], frozenset(), np.array([np.log(share / (1 - share)), 0, 0, 0, 0, 0]))
    words = (known.select("label", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), 0))).alias("word"))
             .groupBy("word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")).checkpoint())
    seen, share = F.col("toxic") + F.col("clean"), toxic / (toxic + clean)
    evidence = 2 * (F.col("toxic") * F.log(F.col("toxic") / (seen * share))
                    + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (seen * (1 - share)))).otherwise(0.0))
    terms = sorted(r["word"] for r in words.where((F.col("toxic") * clean >= 8 * F.col("clean") * toxic) & (F.col("toxic") > 0))
                   .withColumn("evidence", evidence).where(F.col("evidence") >= MIN_EVIDENCE)
                   .orderBy(F.desc("evidence"), "word").limit(MAX_TERMS).collect())

    def near_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = LexiconAutomaton(terms)
        for batch in batches:
            yield batch[[automaton.match(w) == 1 for w in batch["word"]]]

    near = words.where("clean > 0").select("word").mapInPandas(near_terms, "word string")
    model = ToxicityModel(terms, frozenset(r["word"] for r in near.collect()))

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton, memo = LexiconAutomaton(model.terms), {}
        for batch in batches:
            yield pd.DataFrame({"x": list(model.features(list(batch["text"]), memo, automaton)), "label": batch["label"]})

    fitted = known.mapInPandas(measured, "x array<double>, label int").toPandas()
    model.weights = _fit_weights(np.stack(fitted["x"]), fitted["label"].to_numpy(float))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """``docs`` with the probability that each whole text is toxic; NULL texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return add_score(docs, column, lambda: shared.value.scorer())


def score_document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from ``labels`` without the held-out fifth."""
    prepare(spark)
    docs = read_table(spark, folder, "documents")
    model = fit_toxicity(docs, read_table(spark, folder, "labels"))
    return score_toxicity(docs.select("doc_id", "text"), model, "score").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
