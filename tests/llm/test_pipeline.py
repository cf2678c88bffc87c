"""Every stage keeps rows and columns as defined, extra columns with names used inside included."""

from __future__ import annotations

import random

import corpus_pipeline
from rankforge.llm.secrets import find_secrets
from rankforge.llm.skew import join_groups


def test_stages_keep_clashing_columns(spark, small_dir):
    """Invented rows: exact copies, a near copy, nulls, repeats and clean texts."""
    rng = random.Random(3)
    words = [f"w{rng.randrange(5000)}" for _ in range(100)]
    texts = [" ".join(words), "  ".join(words), " ".join(words[:-1] + ["other"]), None, "", "a clean text of its own"]
    rows = [(k, t, f"row {k}", "x", "y") for k, t in enumerate(texts)] + [(5, texts[5], "again", "x", "y"), (None, "no id at all", "null", None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, dropped string, Digest string, id string")
    kept = []
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies, corpus_pipeline.drop_leaks):
        docs = stage(spark, docs, small_dir)
        assert docs.columns == ["doc_id", "text", "dropped", "Digest", "id"]
        kept.append(sorted(str(r.doc_id) for r in docs.collect()))
    assert kept == [["0", "2", "3", "5", "None"], ["0", "3", "5", "None"], ["0", "3", "5", "None"]]


def test_large_groups_are_joined_like_small_ones(spark):
    rows = [("hot", k) for k in range(3000)] + [(f"k{k % 900}", k) for k in range(2000)] + [("alone", 1)]
    groups: dict = {}
    for key, _ in rows[:-1]:
        groups[key] = groups.get(key, 0) + 1
    table = spark.createDataFrame([(k, n, k[::-1]) for k, n in groups.items()], "key string, n int, value string")
    found = join_groups(spark.createDataFrame(rows, "key string, row int"), table, "key", "n")
    assert sorted(map(tuple, found.collect())) == sorted((k, r, k[::-1]) for k, r in rows[:-1])


def test_keys_in_groups_and_behind_names_are_found(spark):
    """Invented keys in the form of UUIDs and behind a lower-case name; paths and hyphenated words are none."""
    rng = random.Random(8)

    def drawn(alphabet: str, n: int) -> str:
        return "".join(rng.choices(alphabet, k=n))

    hexadecimal, letters = "0123456789abcdef", "abcdefghijklmnopqrstuvwxyz0123456789"
    keys = ["-".join(drawn(hexadecimal, n) for n in (8, 4, 4, 4, 12)) for _ in range(100)]
    keys += [f"live_key_{drawn(letters, 24)}" for _ in range(100)]
    plain = ["articles/2024-07-some-words-of-a-title", "user_name_from_table_two", "a-long-hyphenated-compound-word", "2024-01-05/2024-02-05_report"] * 25
    rows = [(k, f"see {t} there") for k, t in enumerate(keys + plain)]
    found = {r.doc_id: r.added for r in find_secrets(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert sum(bool(found[k]) for k in range(200)) >= 180
    assert not any(found[200 + k] for k in range(100))
