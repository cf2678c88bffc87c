"""Quality classifier: boosted trees over statistics of a document's characters, words and lines."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankforge.llm.samples import labelled_sample
from rankforge.llm.trees import BoostedTrees, fit_trees
from rankforge.llm.wordhash import Words, text_chunks

#: Kinds of bytes whose share of a document is a feature.
BYTE_KINDS = {
    "blanks": b" \t\r\x0b\x0c",
    "line ends": b"\n",
    "digits": b"0123456789",
    "capitals": bytes(range(0x41, 0x5B)),
    "small letters": bytes(range(0x61, 0x7B)),
    "sentence marks": b".,;:?",
    "other marks": b"!\"'()-",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
}
#: With the shares: log bytes, log words, bytes per word, distinct words, repeats of the word before, distinct word pairs.
FEATURES = len(BYTE_KINDS) + 6
SAMPLE_ROWS_PER_CLASS = 8000


def document_statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` numbers per text; null counts as empty."""
    rows = [np.zeros((0, FEATURES))]
    kinds = np.full(256, len(BYTE_KINDS), np.int64)
    for k, members in enumerate(BYTE_KINDS.values()):
        kinds[list(members)] = k
    for _, data, offsets in text_chunks(texts):
        n = len(offsets) - 1
        sizes = np.diff(offsets)
        of = np.repeat(np.arange(n), sizes)
        shares = np.bincount(of * (len(BYTE_KINDS) + 1) + kinds[data], minlength=n * (len(BYTE_KINDS) + 1)).reshape(n, -1)
        words = Words(data, offsets)
        counts = np.diff(words.offsets)
        distinct, repeats, pairs = np.zeros(n), np.zeros(n), np.zeros(n)
        for k, (a, b) in enumerate(zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist())):
            h = words.hashes[a:b]
            distinct[k] = len(np.unique(h))
            repeats[k] = np.count_nonzero(h[1:] == h[:-1])
            pairs[k] = len(np.unique(h[1:] * np.uint64(31) + h[:-1]))
        some = np.maximum(counts, 1)
        rows.append(
            np.column_stack(
                [shares[:, :-1] / np.maximum(sizes, 1)[:, None], np.log1p(sizes), np.log1p(counts), sizes / some, distinct / some, repeats / some, pairs / some]
            )
        )
    return np.concatenate(rows)


def train_quality_model(docs: DataFrame, labels: DataFrame, rows_per_class: int = SAMPLE_ROWS_PER_CLASS) -> BoostedTrees:
    """Fit on at most ``rows_per_class`` documents of each class; ``labels`` has doc_id and label (1: good).

    The sample keeps each class's rows up to the bound, and the first guess is moved back to the
    labels' true shares, so that scores stay probabilities.
    """

    @F.arrow_udf("array<double>")
    def statistics(texts: pa.Array) -> pa.Array:
        return pa.array(list(document_statistics(texts)), pa.list_(pa.float64()))

    rows = labelled_sample(docs, labels, rows_per_class).select(statistics("text").alias("x"), "label").collect()
    x = np.array([r.x for r in rows], np.float64).reshape(len(rows), FEATURES)
    y = np.array([r.label for r in rows], np.float64)
    model = fit_trees(x, y)
    shares = {r.label: r["count"] for r in labels.where("label in (0, 1)").groupBy("label").count().collect()}
    if len(shares) == 2:
        model.base += float(np.log(shares[1] / shares[0]) - np.log(max(y.sum(), 1) / max(len(y) - y.sum(), 1)))
    return model


def quality_score(model: BoostedTrees) -> Callable[[str], Column]:
    """A column function: the probability that a text column's document is good."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.predict(document_statistics(texts)), pa.float64())

    return score


def score_quality(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """(doc_id, score) of every row of ``docs``; other columns are ignored.

    A null text is scored as an empty one, repeated rows get equal scores, and an empty table gives an
    empty result.
    """
    return docs.select("doc_id", quality_score(model)("text").alias("score"))
