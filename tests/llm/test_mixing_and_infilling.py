"""Source mixes against a plain pass over all sources; infilling texts and clusters against plain Python."""

from __future__ import annotations

import hashlib
import math
import random
import re

import pytest

from rankforge.llm import jobs
from rankforge.llm.centroids import cluster_vectors
from rankforge.llm.infilling import fill_in_middle, restored
from rankforge.llm.mixing import document_sizes, mixed_documents, source_cuts, take


def words(text: str | None) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def plain_targets(sizes: dict, weights: dict, most: float) -> dict:
    """Hand out words by weight, fix the sources that get too many at their limit, and start again with the others."""
    fixed: dict = {}
    while True:
        left = sum(sizes.values()) - sum(fixed.values())
        free = {s: w for s, w in weights.items() if s not in fixed}
        parts = {s: left * w / sum(free.values()) for s, w in free.items()}
        over = {s: most * sizes[s] for s, part in parts.items() if part > most * sizes[s]}
        if not over:
            return fixed | parts
        fixed |= over


@pytest.fixture(scope="module")
def mixed_rows(spark):
    """Invented documents: one source with most of them, a tiny, an empty and a missing one, nulls, repeats and a very long text."""
    rng = random.Random(1)
    rows = [(k, rng.choice(["web"] * 8 + ["books", "code", None]), " ".join("w" * rng.randint(1, 5) for _ in range(rng.randint(0, 60))), "x") for k in range(3000)]
    rows += [(3000, "tiny", "one two  three\n", "x"), (3001, "blank", " \t ", "x"), (3002, "web", None, None), (None, "web", "no id", "x")]
    rows += [(3003, "code", "word " * 40_000, "x")] + [(7, "books", "the same row", "x")] * 50 + [(3004, "", "the source has an empty name", "x")]
    return spark.createDataFrame(rows, "doc_id bigint, source string, text string, taken string").repartition(5)


def test_sources_give_their_targets(spark, mixed_rows):
    rows = mixed_rows.collect()
    sizes = {s: sum(words(r.text) for r in rows if r.source == s) for s in {r.source for r in rows}}
    ordered = sorted(sizes, key=lambda s: (s is None, s))
    weights = {s: (5, 2, 1)[k % 3] for k, s in enumerate(ordered)}
    want = plain_targets(sizes, weights, 3)
    given = spark.createDataFrame(list(weights.items()), "source string, weight int")
    measured = document_sizes(mixed_rows)
    cuts = source_cuts(measured, given)
    assert {r.source for r in cuts.collect()} == set(sizes)
    for r in cuts.collect():
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
    taken = take(measured, cuts).collect()
    assert sorted((r.doc_id or -1, r.size) for r in taken) == sorted((r.doc_id or -1, words(r.text)) for r in rows)
    assert all(0 <= r.taken <= 3 * r.size for r in taken)
    assert sum(r.taken for r in taken) == pytest.approx(sum(sizes.values()), abs=60)
    assert sorted(map(str, taken)) == sorted(map(str, take(document_sizes(mixed_rows.repartition(3)), cuts).collect()))

    texts = mixed_documents(mixed_rows, cuts)
    assert texts.columns == mixed_rows.columns
    drawn: dict = {}
    for r in texts.collect():
        drawn[r.source] = drawn.get(r.source, 0) + words(r.text)
    for source, target in want.items():
        # rows that are the same in id and text get equal parts, so up to 50 words may be missing
        assert drawn.get(source, 0) == pytest.approx(target, abs=50 if source == "books" else 1)


def test_an_empty_table_gives_no_mix(spark):
    none = spark.createDataFrame([], "doc_id bigint, source string, text string")
    sizes = document_sizes(none)
    assert take(sizes, source_cuts(sizes, spark.createDataFrame([], "source string, weight int"))).count() == 0


def plain_infilling(doc_id, text: str) -> tuple:
    """(n, form, output, prefix_chars, middle_chars) of a text."""
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    n = len(units)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return n, "plain", text, None, None
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(units[i:j]) for i, j in ((0, a), (a, b), (b, n)))
    if h[3] % 100 < 80:
        return n, "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle)
    return n, "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle)


def test_infilling_texts_equal_plain_ones_and_are_restored(spark, documents, odd_documents, no_documents):
    rows = [(r.doc_id, r.text) for docs in (documents, odd_documents) for r in docs.select("doc_id", "text").collect()]
    odd = ["a <P> b c d", "<", "<P", " <S><", "  lead and trail \n\n", "é😀 字 ü", "x", "< P> <M", "  no break", "M>a<P b"]
    rows += [(10_000 + k, t) for k, t in enumerate(odd * 20)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    found = fill_in_middle(docs).withColumn("restored", restored("form", "output")).collect()
    got = sorted(((r.doc_id, r.restored), (r.n, r.form, r.output, r.prefix_chars, r.middle_chars)) for r in found if r.doc_id is not None)
    assert got == sorted(((i, t or ""), plain_infilling(i, t or "")) for i, t in rows if i is not None)
    assert {r.form for r in found} == {"plain", "psm", "spm"} and len(found) == len(rows)
    assert fill_in_middle(no_documents).count() == 0


def plain_clusters(vectors: dict[int, list[int]], count: int, rounds: int) -> dict:
    order = sorted(vectors, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())
    centroids = [list(vectors[i]) for i in order[:count]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        groups: dict = {}
        for v in vectors.values():
            groups.setdefault(nearest(v)[1], []).append(v)
        for k, own in groups.items():
            centroids[k] = [sum(column) // len(own) for column in zip(*own)]
    found = {i: nearest(v) for i, v in vectors.items()}
    inertia = [sum(d for d, k in found.values() if k == c) for c in range(len(centroids))]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return {i: (k, d, inertia[k], sum(inertia), digests[k]) for i, (d, k) in found.items()}


@pytest.mark.parametrize("size, spread", [(400, 0.3), (5, 1.0), (60, 9000.0)])
def test_clusters_equal_plain_ones(spark, size, spread):
    rng = random.Random(size)
    vectors = {i: [rng.gauss(i % 4 * spread / 2, spread) for _ in range(64)] for i in range(size)}
    vectors[1] = vectors[0]  # a tie
    odd = [(1000, [0.5] * 63), (1001, [0.5] * 65), (1002, None), (1003, [None] + [0.5] * 63), (1004, [float("nan")] * 64), (1005, [float("inf")] * 64), (1006, [])]
    df = spark.createDataFrame([*vectors.items(), *odd], "vec_id bigint, embedding array<double>").repartition(4)
    want = plain_clusters({i: [math.floor(1024 * x) for x in v] for i, v in vectors.items()}, 8, 10)
    assert {r[0]: tuple(r)[1:] for r in cluster_vectors(df).collect()} == want


def test_no_vectors_give_no_clusters(spark):
    assert cluster_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).count() == 0


def test_jobs_cover_whole_tables(spark, small_dir):
    documents = {r.doc_id: r.text or "" for r in jobs.read(spark, small_dir, "documents").collect()}
    mix = {r.doc_id: r for r in jobs.mixed_sources(spark, small_dir).collect()}
    assert {i: r["size"] for i, r in mix.items()} == {i: words(t) for i, t in documents.items()}
    for r in jobs.infilling_texts(spark, small_dir).collect():
        n, form, output, prefix, middle = plain_infilling(r.doc_id, documents[r.doc_id])
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (output, documents[r.doc_id])]
        assert [r.n, r.form, r.prefix_chars, r.middle_chars, r.output_sha256, r.restored_sha256] == [n, form, prefix, middle, *digests]
    vectors = jobs.read(spark, small_dir, "embeddings").count()
    assert jobs.vector_clusters(spark, small_dir).select("vec_id").distinct().count() == vectors
