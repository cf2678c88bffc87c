"""Exact and near duplicates against plain Python over all pairs."""

from __future__ import annotations

import hashlib
import random
import re

from rankforge.llm.exact_duplicates import DigestIndex, deduplicate, keep_first
from rankforge.llm.near_duplicates import connected_components, least_matches, near_duplicates
from rankforge.session import scratch_path


def new_index(spark) -> DigestIndex:
    return DigestIndex(spark, scratch_path(spark, "index"), buckets=4)


def plain_groups(rows) -> list[tuple]:
    digests = [(i, hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", t or "").encode()).hexdigest()) for i, t in rows]
    groups: dict[str, list] = {}
    for i, d in digests:
        groups.setdefault(d, []).append(i)
    keep = {d: min((i for i in ids if i is not None), default=None) for d, ids in groups.items()}
    return sorted(((i, keep[d], len(groups[d]), i == keep[d], d) for i, d in digests), key=str)


def test_exact_groups_match_plain_python(spark, documents, odd_documents):
    for docs in (documents, odd_documents):
        rows = [(r.doc_id, r.text) for r in docs.collect()]
        assert sorted(map(tuple, deduplicate(docs, new_index(spark)).collect()), key=str) == plain_groups(rows)


def test_an_index_remembers_earlier_deliveries(spark, no_documents):
    index = new_index(spark)
    first = spark.createDataFrame([(5, "a b"), (7, "c")], "doc_id bigint, text string")
    second = spark.createDataFrame([(1, "a  b"), (9, "d"), (8, "d")], "doc_id bigint, text string")
    assert deduplicate(first, index).where("kept").count() == 2
    for _ in range(2):  # a rerun decides alike and adds nothing
        assert {(r.doc_id, r.keep_id, r.kept) for r in deduplicate(second, index).collect()} == {(1, 5, False), (9, 8, False), (8, 8, True)}
        assert index.table().count() == 3
    assert deduplicate(no_documents, index).count() == 0


def test_keep_first_returns_whole_rows_once(spark, odd_documents):
    kept = keep_first(odd_documents, new_index(spark))
    assert kept.columns == odd_documents.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == [0, 2, 3, 4, 5, 7, 8, 9]
    assert kept.where("doc_id is null").count() == 1


def shingles(text: str | None, size: int) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def plain_components(rows, size: int, percent: int) -> dict:
    sets = {i: shingles(t, size) for i, t in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {i: (len(sets[i]), root(i), root(i) == i) for i in ids}


def edited_copies(seed: int = 1) -> list[tuple[int, str]]:
    """Invented texts: families of copies with growing numbers of changed words, in mixed order."""
    rng = random.Random(seed)
    texts = []
    for _ in range(12):
        words = [f"w{rng.randrange(4000)}" for _ in range(rng.randint(30, 160))]
        for _ in range(rng.randint(1, 9)):
            texts.append(" ".join(words))
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = f"w{rng.randrange(4000)}"
    rng.shuffle(texts)
    return list(enumerate(texts))


def changed_copies(count: int = 150) -> list[tuple[int, str]]:
    """Invented text whose copies have up to twelve words changed each, so many are linked with few or none."""
    rng = random.Random(4)
    base = [f"w{rng.randrange(4000)}" for _ in range(140)]
    texts = []
    for k in range(count):
        words = base[: rng.choice([140, 140, 140, 136, 120])]
        for place in rng.sample(range(len(words)), k % 13):
            words[place] = f"w{rng.randrange(300)}"
        texts.append(" ".join(words))
    return list(enumerate(texts))


def test_near_groups_match_all_pairs(spark, documents):
    for rows, size in ((edited_copies(), 4), (changed_copies(), 4), ([(r.doc_id, r.text) for r in documents.collect()], 5)):
        found = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), shingle_words=size)
        assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found.collect()} == plain_components(rows, size, 80)


def test_odd_rows_have_defined_near_groups(odd_documents, no_documents):
    found = near_duplicates(odd_documents).collect()
    assert len(found) == odd_documents.count()
    groups = {r.doc_id: (r.n_shingles, r.component_id) for r in found}
    assert [groups[k] for k in (0, 1, 2, 3)] == [(0, 0), (0, 1), (0, 2), (1, 3)]
    assert groups[6] == (2, 5) and groups[8][1] == 7
    assert groups[None] == (1, None)
    assert near_duplicates(no_documents).count() == 0


def test_long_chains_become_one_component(spark):
    ids = random.Random(2).sample(range(10_000), 60)
    links = spark.createDataFrame(list(zip(ids, ids[1:])), "a bigint, b bigint")
    assert {(r.id, r.component) for r in connected_components(links).collect()} == {(i, min(ids)) for i in ids}


def test_bounds_miss_as_rarely_as_asked():
    rng = random.Random(3)
    bounds = least_matches(160, 32, 0.8, 0.01)
    missed = 0
    for _ in range(4000):
        equal = [rng.random() < 0.8 for _ in range(160)]
        missed += any(sum(equal[:n]) < least for n, least in bounds)
    assert missed < 4000 * 0.02
