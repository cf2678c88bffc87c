"""Toxicity classifier: a small convolutional network over hashed word embeddings, trained on all labelled documents.

A word's vector is the sum of the vectors of its whole form and of a few prefixes, so unseen forms of
a known stem still count. Filters of several widths slide over the words, and the largest answer of
each filter in the whole document decides. One threshold per language, guessed from function words in
the text itself, moves the score so that 0.5 is the cut for every language.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankforge.llm.scratch import stored
from rankforge.llm.wordhash import Words, text_chunks
from rankforge.session import narrow_lookup

BUCKETS, DIMENSIONS, WIDTHS, FILTERS = 1 << 17, 8, (1, 2, 3), 6
PREFIXES = (4, 5, 6, None)
#: A task learns from about so many documents, this often each time; then the tasks' models are averaged.
ROWS_PER_TASK, PASSES, ROUNDS = 10_000, 2, 3
#: A row of the model's matrix has one value for each embedding dimension.
CHANGES = [f"change{k}" for k in range(DIMENSIONS)]
#: Common function words by language, to choose a threshold; texts without any use the last one.
FUNCTION_WORDS = {
    "en": "the of and to in is that for with was",
    "de": "der die und das den von zu mit ein auf",
    "fr": "le la les des et est une dans que du",
    "es": "el los las que y en un por con del",
    "other": "",
}


def _document_words(texts: pa.Array):
    """(hashed features by word, offsets of each text's words, language) for runs of texts."""
    lists = []
    for text in FUNCTION_WORDS.values():
        data = np.frombuffer(text.encode(), np.uint8)
        lists.append(np.sort(Words(data, np.array([0, len(data)]), letters_only=True).hashes))
    for _, data, offsets in text_chunks(texts):
        words = Words(data, offsets, letters_only=True)
        seen = np.zeros((len(lists), len(words.hashes) + 1), np.int64)
        for k, known in enumerate(lists[:-1]):
            np.cumsum(np.isin(words.hashes, known), out=seen[k, 1:])
        counts = seen[:, words.offsets[1:]] - seen[:, words.offsets[:-1]]
        language = np.where(counts.max(axis=0) > 0, counts.argmax(axis=0), len(lists) - 1)
        features = np.stack([(words.prefix_hashes(p) + np.uint64(k)) % np.uint64(BUCKETS) for k, p in enumerate(PREFIXES)], axis=1)
        yield features.astype(np.int32), words.offsets, language


@dataclass
class ToxicityModel:
    """Network weights, and the threshold (as log-odds) of each language in ``FUNCTION_WORDS``."""

    embedding: np.ndarray
    filters: list[np.ndarray]  # by width: (width, dimensions, filters)
    shifts: np.ndarray
    weights: np.ndarray
    bias: float
    thresholds: np.ndarray

    def matrix(self) -> np.ndarray:
        """All weights but the thresholds in rows of ``DIMENSIONS`` values: the embedding, then the rest, filled up with zeros."""
        rest = np.concatenate([*(bank.ravel() for bank in self.filters), self.shifts, self.weights, [self.bias]])
        return np.concatenate([self.embedding, np.pad(rest, (0, -len(rest) % DIMENSIONS)).reshape(-1, DIMENSIONS)]).astype(np.float32)

    @classmethod
    def from_matrix(cls, matrix: np.ndarray) -> ToxicityModel:
        sizes = [*(w * DIMENSIONS * FILTERS for w in WIDTHS), *2 * [len(WIDTHS) * FILTERS], 1]
        *banks, shifts, weights, bias, _ = (part.copy() for part in np.split(matrix[BUCKETS:].ravel(), np.cumsum(sizes)))
        banks = [bank.reshape(w, DIMENSIONS, FILTERS) for bank, w in zip(banks, WIDTHS)]
        return cls(matrix[:BUCKETS].copy(), banks, shifts, weights, float(bias[0]), np.zeros(len(FUNCTION_WORDS)))

    def answers(self, features: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Word vectors, and each width's filter answers at every word; words past a text's end are zero."""
        vectors = self.embedding[features[:, 0]]
        for k in range(1, features.shape[1]):
            vectors += self.embedding[features[:, k]]
        left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(vectors))
        answers = []
        for bank in self.filters:
            out = vectors @ bank[0]
            for k in range(1, len(bank)):
                out[:-k] += (vectors[k:] @ bank[k]) * (left[:-k] > k)[:, None]
            answers.append(out)
        return vectors, answers

    def log_odds(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        pooled = np.zeros((len(offsets) - 1, len(self.weights)), np.float32)
        filled = np.flatnonzero(np.diff(offsets))
        if len(filled):
            answers = np.concatenate(self.answers(features, offsets)[1], axis=1)
            pooled[filled] = np.maximum(np.maximum.reduceat(answers, offsets[filled], axis=0) + self.shifts, 0)
        return pooled @ self.weights + self.bias

    def scores(self, texts: pa.Array) -> np.ndarray:
        parts = [np.zeros(0)]
        for features, offsets, language in _document_words(texts):
            odds = self.log_odds(features, offsets) - self.thresholds[language]
            parts.append(1 / (1 + np.exp(-np.clip(odds, -30, 30))))
        return np.concatenate(parts)


class Learner:
    """Trains a model in place by gradient steps on the logistic loss (Adam)."""

    def __init__(self, model: ToxicityModel, rate: float = 0.02, batch: int = 32):
        self.model, self.rate, self.batch = model, rate, batch
        self.rng = np.random.default_rng(7)
        self.moments: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        self.step = 0

    def _adam(self, name: str, slope: np.ndarray) -> np.ndarray:
        first, second = self.moments.get(name, (0 * slope, 0 * slope))
        self.moments[name] = first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        return self.rate * (first / (1 - 0.9**self.step)) / (np.sqrt(second / (1 - 0.99**self.step)) + 1e-6)

    def learn(self, documents: list[np.ndarray], labels: np.ndarray, passes: int = 1) -> None:
        """Take steps on the hashed words of each document."""
        model, count = self.model, len(self.model.weights)
        usable = np.array([k for k, d in enumerate(documents) if len(d)], np.int64)
        for _ in range(passes):
            for rows in np.array_split(self.rng.permutation(usable), max(1, len(usable) // self.batch)):
                if not len(rows):
                    continue
                self.step += 1
                features = np.concatenate([documents[k] for k in rows])
                offsets = np.concatenate([[0], np.cumsum([len(documents[k]) for k in rows])])
                vectors, answers = model.answers(features, offsets)
                joined = np.concatenate(answers, axis=1)
                top = np.stack([joined[a:b].argmax(axis=0) + a for a, b in zip(offsets[:-1], offsets[1:])])
                pooled = np.maximum(joined[top, np.arange(count)] + model.shifts, 0)
                odds = pooled @ model.weights + model.bias
                error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels[rows]) / len(rows)
                back = (error[:, None] * model.weights * (pooled > 0)).astype(np.float32)
                last = offsets[1:]
                for b, bank in enumerate(model.filters):
                    slope = np.zeros_like(bank)
                    for k in range(len(bank)):
                        for f in range(FILTERS):
                            at = top[:, b * FILTERS + f] + k
                            held = at < last
                            at, weight = at[held], back[held, b * FILTERS + f][:, None]
                            slope[k, :, f] = (vectors[at] * weight).sum(axis=0)
                            change = np.repeat(-10 * self.rate * weight * bank[k, :, f], len(PREFIXES), axis=0)
                            np.add.at(model.embedding, features[at].ravel(), change)
                    bank -= self._adam(f"bank{b}", slope).astype(np.float32)
                model.weights -= self._adam("weights", pooled.T @ error).astype(np.float32)
                model.shifts -= self._adam("shifts", back.sum(axis=0)).astype(np.float32)
                model.bias -= float(self._adam("bias", np.array(error.sum())))


def _labelled_words(batches: Iterator[pa.RecordBatch]):
    """(each document's hashed words, labels, languages) for runs of the labelled documents in ``batches``."""
    for batch in batches:
        labels, done = batch.column("label").to_numpy(), 0
        for features, offsets, language in _document_words(batch.column("text")):
            size = len(offsets) - 1
            yield [features[a:b] for a, b in zip(offsets[:-1], offsets[1:])], labels[done : done + size], language
            done += size


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """By feature, how many documents of each class hold it; feature -1 stands for all documents."""
    seen = np.zeros((2, BUCKETS + 1), np.int64)
    for documents, labels, _ in _labelled_words(batches):
        for features, label in zip(documents, labels):
            seen[label, np.unique(features)] += 1
            seen[label, BUCKETS] += 1
    found = np.flatnonzero(seen.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(np.where(found == BUCKETS, -1, found)), pa.array(seen[0, found]), pa.array(seen[1, found])], ["feature", "clean", "toxic"])


def first_network(rows: DataFrame) -> tuple[ToxicityModel, np.ndarray]:
    """The network before its first step, and the number of clean and toxic documents in ``rows``.

    The first embedding dimension starts as the feature's smoothed log-odds between the classes.
    """
    counts = rows.mapInArrow(_count_features, "feature bigint, clean bigint, toxic bigint").groupBy("feature").agg(F.sum("clean"), F.sum("toxic")).toArrow()
    feature, *found = (c.to_numpy() for c in counts.columns)
    seen = np.zeros((2, BUCKETS + 1))
    seen[:, feature] = found
    totals = seen[:, -1]
    share = (seen[:, :-1] + 3) / (3 + totals)[:, None]
    rng = np.random.default_rng(7)
    embedding = rng.normal(0, 0.02, (BUCKETS, DIMENSIONS)).astype(np.float32)
    embedding[:, 0] = 0.25 * np.log(share[1] / share[0])
    banks = [rng.normal(0, 0.2, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
    for bank in banks:
        bank[0, 0] += 0.5
    count = len(WIDTHS) * FILTERS
    model = ToxicityModel(embedding, banks, np.full(count, -0.5, np.float32), np.full(count, 0.3, np.float32), -2.0, np.zeros(len(FUNCTION_WORDS)))
    return model, totals


def _improvements(model: ToxicityModel):
    """An Arrow function from a partition's labelled documents to what learning them changes in ``model``, as rows of its matrix."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = model.matrix()
        learner = Learner(ToxicityModel.from_matrix(before))
        for documents, labels, _ in _labelled_words(batches):
            learner.learn(documents, labels.astype(float), PASSES)
        if learner.step:
            change = learner.model.matrix() - before
            rows = np.flatnonzero(change.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(rows), *(pa.array(c) for c in change[rows].T.astype(float))], ["row", *CHANGES])

    return learn


def _cut_counts(model: ToxicityModel):
    """An Arrow function from labelled documents to their language, label and log-odds to two decimals."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for documents, labels, language in _labelled_words(batches):
            offsets = np.concatenate([[0], np.cumsum([len(d) for d in documents])]).astype(np.int64)
            odds = np.clip(model.log_odds(np.concatenate(documents), offsets), -30, 30).round(2)
            yield pa.RecordBatch.from_arrays([pa.array(language.astype(np.int64)), pa.array(labels.astype(np.int64)), pa.array(odds.astype(float))], ["language", "label", "odds"])

    return judge


def best_threshold(odds: np.ndarray, labels: np.ndarray, weights: np.ndarray, fallback: float) -> float:
    """The cut with the highest F1, midway to the next lower value; ``fallback`` with under ten of a class.

    ``weights``: how many documents each row stands for.
    """
    toxic = (labels * weights).sum()
    if min(toxic, weights.sum() - toxic) < 10:
        return fallback
    order = np.argsort(-odds, kind="stable")
    odds, hits = odds[order], (labels * weights)[order].cumsum()
    f1 = 2 * hits / (weights[order].cumsum() + hits[-1])
    f1[:-1][odds[:-1] == odds[1:]] = 0
    k = int(f1.argmax())
    return float((odds[k] + odds[min(k + 1, len(odds) - 1)]) / 2)


#: Up to so many labels, of a few bytes each, are sent to the documents, so that texts without a label are not moved.
LABELS_SENT = 4_000_000


def labelled_texts(docs: DataFrame, known: DataFrame) -> DataFrame:
    """(text, label, place) of the documents in ``known``; ``place`` puts them in a mixed order."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(narrow_lookup(known, LABELS_SENT), "doc_id").select("text", "label", F.xxhash64("doc_id", "text").alias("place"))


def train_toxicity_model(docs: DataFrame, labels: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> ToxicityModel:
    """Train on every labelled document; ``labels`` has doc_id and label (1: toxic), others than 0 and 1 are left out.

    Each task improves the model on about ``rows_per_task`` documents, and what the tasks changed is averaged,
    ``ROUNDS`` times. A fifth of the documents is kept from the network and sets the thresholds. A language
    with under ten documents of either class there uses the threshold of all languages together. With
    documents of one class only, every text gets that class's side.
    """
    known = labels.where("doc_id is not null and label in (0, 1)").select("doc_id", F.col("label").cast("int"))
    tasks = max(1, math.ceil(known.count() / rows_per_task))
    rows = stored(labelled_texts(docs, known).repartition(tasks, "place").sortWithinPartitions("place", "label"), "labelled")
    held = F.pmod(F.shiftright("place", 20), F.lit(5)) == 0
    model, totals = first_network(rows.where(~held).select("text", "label"))
    if not totals.all():
        found = {r.label for r in rows.select("label").distinct().collect()}
        if len(found) < 2:
            model.weights[:], model.bias = 0, (5.0 if found == {1} else -5.0)
            return model
    used = rows.where(~held).select("text", "label")
    for _ in range(ROUNDS):
        changes = used.mapInArrow(_improvements(model), "row bigint, " + ", ".join(f"{c} double" for c in CHANGES))
        row, *change = (c.to_numpy() for c in changes.groupBy("row").agg(*(F.avg(c) for c in CHANGES)).toArrow().columns)
        matrix = model.matrix()
        matrix[row] += np.stack(change, axis=1)
        model = ToxicityModel.from_matrix(matrix)
    judged = rows.where(held).select("text", "label").mapInArrow(_cut_counts(model), "language bigint, label bigint, odds double")
    languages, y, odds, weights = (c.to_numpy() for c in judged.groupBy("language", "label", "odds").count().toArrow().columns)
    overall = best_threshold(odds, y, weights, 0.0)
    for k in range(len(FUNCTION_WORDS)):
        own = languages == k
        model.thresholds[k] = best_threshold(odds[own], y[own], weights[own], overall)
    return model


def toxicity_score(model: ToxicityModel) -> Callable[[str], Column]:
    """A column function: the score of a text column, 0.5 or more where the model finds it toxic."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts), pa.float64())

    return score


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) of every row of ``docs``; other columns are ignored.

    A null text is scored as an empty one, repeated rows get equal scores, and an empty table gives an
    empty result.
    """
    return docs.select("doc_id", toxicity_score(model)("text").alias("score"))
