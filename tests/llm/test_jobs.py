"""The jobs' counts and digests against plain Python over a whole small dataset."""

from __future__ import annotations

import hashlib
import re
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from rankforge.llm import jobs
from rankforge.llm.arrays import running_totals
from rankforge.llm.secrets import find_secrets

ASSIGNMENT = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


@pytest.fixture(scope="module")
def texts(spark, small_dir):
    return {r.doc_id: r.text or "" for r in jobs.read(spark, small_dir, "documents").collect()}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_secret_counts_and_digests(spark, small_dir, texts):
    rows = jobs.secret_spans(spark, small_dir).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        text = texts[r.doc_id]
        assign = [m.span() for m in ASSIGNMENT.finditer(text) if len(m[1]) >= 6]
        access = [m.span() for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        hexes = [m.span() for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
        assert (r.n_assign, r.n_access, r.n_hex) == (len(assign), len(access), len(hexes))
        kinds = (("assign", assign), ("access", access), ("hex", hexes))
        spans = sorted((start, rank, end, kind) for rank, (kind, found) in enumerate(kinds) for start, end in found)
        listed = [f"{kind}:{start}:{end}" for start, _, end, kind in spans]
        assert r.base_sha256 == sha256(",".join(listed))
        assert set(listed) <= set(r.spans.split(","))


def test_exact_duplicate_groups_and_digests(spark, small_dir, texts):
    groups: dict[str, list[int]] = {}
    for doc_id, text in texts.items():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text), []).append(doc_id)
    want = {(i, min(ids), len(ids), i == min(ids), sha256(text)) for text, ids in groups.items() for i in ids}
    rows = jobs.exact_duplicate_groups(spark, small_dir).select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
    assert len(rows) == len(texts) and {tuple(r) for r in rows} == want


def test_text_with_very_many_secrets(spark):
    """A dump of 10,000 invented keys: all are found, each in its place."""
    line = "x 0123456789abcdef01234567 "
    found = find_secrets(spark.createDataFrame([(1, line * 10_000)], "doc_id bigint, text string")).first()
    assert [(s.kind, s.start, s.end) for s in found.base] == [("hex", k * len(line) + 2, (k + 1) * len(line) - 1) for k in range(10_000)]
    assert found.added == []


def test_running_totals(spark):
    arrays = [list(range(n)) for n in (0, 1, 2, 3, 10, 101)]
    rows = spark.createDataFrame([(a,) for a in arrays], "a array<bigint>").select("a", running_totals(F.col("a")).alias("totals")).collect()
    assert len(rows) == len(arrays) and all(r.totals == list(accumulate(r.a)) for r in rows)
