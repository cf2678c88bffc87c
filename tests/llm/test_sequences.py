"""Chat formatting, packing, decontamination and the pipeline: round trips and made-up cases."""

from __future__ import annotations

import json
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rankforge.llm.chat import canonical_turns, chat_digests, escape, format_chats, unescape
from rankforge.llm import contamination
from rankforge.llm.contamination import align, find_leaks, without_leaks
from rankforge.llm.packing import binary_pieces, pack

#: Invented chat texts that spell out marks of this and other templates.
MARKS = ["<|end|>", "<|user|>hi<|end|>", "<\\|end|>", "<\\\\|", "<<|", "<|", "|>", "</s>[INST] ok [/INST]", "", "<", "a\\|b"]


def test_escaping_is_reversible_and_leaves_no_mark(spark):
    rng = random.Random(6)
    texts = MARKS + ["".join(rng.choices("<|\\>a", k=12)) for _ in range(500)]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", escape(F.col("t")).alias("e"), unescape(escape(F.col("t"))).alias("u")).collect()
    assert all(r.t == r.u and "<|" not in r.e for r in rows)


def test_layouts_give_the_same_turns(spark):
    want = [("user", "q <|end|>"), ("assistant", "a")]
    layouts = {
        "messages": {"messages": [{"role": r, "content": t} for r, t in want]},
        "conversations": {"conversations": [{"from": "human", "value": want[0][1]}, {"from": "gpt", "value": "a"}]},
        "prompt_completion": {"prompt": want[0][1], "completion": "a"},
        "instruction": {"instruction": want[0][1], "output": "a"},
    }
    rows = [(name, json.dumps(record)) for name, record in layouts.items()]
    rows += [("unknown", '{"other": 1}'), ("broken", "{"), ("null", None)]
    for r in canonical_turns(spark.createDataFrame(rows, "name string, record string")).collect():
        known = r.name in layouts
        assert (r.layout, [tuple(t) for t in r.turns]) == ((r.name, want) if known else (None, []))


def test_formatted_chats_read_back(spark):
    rng = random.Random(7)
    chats = {k: [(rng.choice(["user", "assistant", "system", "a|b> c", "end"]), rng.choice(MARKS)) for _ in range(rng.randint(1, 9))] for k in range(60)}
    rows = [(k, n, json.dumps({"role": r, "text": t})) for k, turns in chats.items() for n, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    formatted = format_chats(spark.createDataFrame(rows, "conv_id bigint, position bigint, record string"))
    for r in formatted.collect():
        learnt = [r.formatted[s.start : s.end] for s in r.loss_spans]
        assert len(learnt) == sum(role == "assistant" for role, _ in chats[r.conv_id])
    from hashlib import sha256

    for r in chat_digests(formatted).collect():
        turns, learnt = chats[r.conv_id], "".join(t for role, t in chats[r.conv_id] if role == "assistant")
        assert (r.n_turns, r.loss_chars) == (len(turns), len(learnt))
        assert r.turns_sha256 == sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
        assert r.loss_sha256 == sha256(learnt.encode()).hexdigest()


def test_pieces_are_powers_of_two_and_gapless():
    for n in (1, 2, 3, 2047, 2048, 2049, 9999):
        pieces = list(binary_pieces(n))
        assert [s for s, _ in pieces] == [0, *np.cumsum([size for _, size in pieces])[:-1]]
        assert sum(size for _, size in pieces) == n and all(size & (size - 1) == 0 and size <= 2048 for _, size in pieces)


def test_packed_tokens_are_the_documents(documents, odd_documents, no_documents):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for docs in (documents, odd_documents.where("doc_id is not null").dropDuplicates(["doc_id"])):
        found: dict[int, list] = {}
        rows = pack(docs).collect()
        assert len({r.sequence_id for r in rows}) == len(rows)
        for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
            ids = found.setdefault(r.doc_id, [])
            assert r.start == len(ids) and r.offset == 0
            ids += np.frombuffer(r.token_ids, "<u4").tolist()
        texts = {r.doc_id: r.text or "" for r in docs.collect()}
        assert found == {i: tokenizer.encode(t, add_special_tokens=False).ids + [1] for i, t in texts.items()}
    assert pack(no_documents).count() == 0


def plain_alignment(a: list, b: list) -> int:
    score, best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)], 0
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            same = 1 if a[i - 1] == b[j - 1] else -1
            score[i][j] = max(0, score[i - 1][j - 1] + same, score[i - 1][j] - 1, score[i][j - 1] - 1)
            best = max(best, score[i][j])
    return best


def test_alignment_matches_the_plain_recurrence():
    rng = np.random.default_rng(8)
    a, b = rng.integers(0, 4, (50, 12)), rng.integers(0, 4, (50, 20))
    assert align(a, b)[0].tolist() == [plain_alignment(x, y) for x, y in zip(a.tolist(), b.tolist())]


@pytest.fixture(scope="module")
def leaks(spark):
    """Invented test items and documents: whole, edited, half and no copies among other words."""
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("aeilnorst", k=rng.randint(2, 7)))
    items = [[word() for _ in range(n)] for n in (12, 25, 60, 400)]
    docs, want = [], {}
    for item, words in enumerate(items):
        for share in (0.0, 0.08, None):
            copy = [] if share is None else [word() if rng.random() < share else w for w in words if rng.random() >= share / 2]
            before = [word() for _ in range(rng.randint(0, 300))]
            text = " ".join(before + copy + [word() for _ in range(50)]).capitalize()
            want[len(docs)] = (item, len(" ".join(before)) + bool(before), share)
            docs.append((len(docs), text))
    benchmark = [(k, "? ".join([" ".join(w[:5]), " ".join(w[5:])])) for k, w in enumerate(items)]
    benchmark += [(97, None), (98, ""), (99, "two words")]
    return spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(benchmark, "item_id bigint, text string"), want


def test_whole_and_edited_copies_are_found_in_place(leaks, odd_documents, no_documents):
    docs, benchmark, want = leaks
    found = {(r.doc_id, r.item_id): r for r in find_leaks(docs, benchmark).collect()}
    assert set(found) == {(d, item) for d, (item, _, share) in want.items() if share is not None}
    for (doc, _), r in found.items():
        item, start, share = want[doc]
        if share == 0 and item < 3:  # the long item is found by one of its passages
            assert r.similarity == 1 and r.start == start
    clean = {d for d, (_, _, share) in want.items() if share is None}
    assert {r.doc_id for r in without_leaks(docs, benchmark).collect()} == clean
    assert find_leaks(odd_documents, benchmark).count() == 0
    assert without_leaks(odd_documents, benchmark).count() == odd_documents.count()
    assert find_leaks(no_documents, benchmark).count() == 0 and find_leaks(docs, benchmark.limit(0)).count() == 0


def test_a_benchmark_of_several_blocks_gives_the_same_result(leaks, monkeypatch):
    docs, benchmark, _ = leaks
    found, kept = ({tuple(r) for r in f(docs, benchmark).collect()} for f in (find_leaks, without_leaks))
    monkeypatch.setattr(contamination, "BLOCK_BYTES", 100)
    assert {tuple(r) for r in find_leaks(docs, benchmark).collect()} == found
    assert {tuple(r) for r in without_leaks(docs, benchmark).collect()} == kept


def test_copies_with_every_sixth_word_changed_are_found(spark):
    """Invented items, of which one document holds a whole copy and others edited ones."""
    items = [[f"w{n}x{k}" for k in range(n)] for n in (15, 30, 60)]
    changes = [lambda k, w: w, lambda k, w: "other" if k % 6 == 5 else w, lambda k, w: "other" if k % 5 == 4 else w]
    docs = [" ".join(["before"] * 9 + [change(k, w) for k, w in enumerate(words)] + ["after"] * 9) for words in items for change in changes]
    docs = spark.createDataFrame(list(enumerate(docs)), "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(k, " ".join(words)) for k, words in enumerate(items)], "item_id bigint, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()} == {(d, d // 3) for d in range(9)}
    assert without_leaks(docs, benchmark).count() == 0


@pytest.mark.parametrize("least", [0.5, 0.7])
def test_no_copy_is_lost_before_alignment(spark, least):
    """Invented items of few different words, and copies with words changed, added and left out at random."""
    rng = random.Random(12)
    word = lambda: f"w{int(rng.random() ** 2 * 60)}"
    items = [[word() for _ in range(rng.randint(3, 40))] for _ in range(25)]
    docs = []
    for k in range(250):
        words, edits = items[k % len(items)], rng.choice([0.1, 0.2, 0.3])
        copy = [x for w in words for x in rng.choice([[w, word()], [word()], []] if rng.random() < edits else [[w]])]
        if k % 10 == 0:  # a word added after every second one
            copy = [x for i, w in enumerate(words) for x in ([w, "added"] if i % 2 else [w])]
        docs.append([word() for _ in range(rng.randint(0, 30))] + copy + [word() for _ in range(rng.randint(0, 30))])
    want = {}
    for d, text in enumerate(docs):
        for k, words in enumerate(items):
            score = plain_alignment(words, text)
            if score >= max(least * len(words), min(len(words), 8)):
                want[d, k] = score / len(words)
    frames = [spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(rows)], f"{name} bigint, text string") for name, rows in (("doc_id", docs), ("item_id", items))]
    assert {(r.doc_id, r.item_id): r.similarity for r in find_leaks(*frames, least).collect()} == want


def test_copies_in_scripts_without_blanks_are_found(spark):
    """Invented questions, and the same among other text with another mark or one letter changed."""
    items = ["光在真空中的速度是多少？请选择正确答案。", "日本で一番高い山はどこですか。", "เมืองหลวงของประเทศไทยคืออะไร", "What’s the “largest” planet — by mass — of all?"]
    copies = [items[0].replace("？", "，").replace("正", "准"), items[1], items[2], "What's the largest planet, by mass, of all?"]
    docs = [(k, f"前文说明。{c}以下无关") for k, c in enumerate(copies)] + [(9, "这里没有任何题目，只有别的内容和一些说明文字。")]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    found = find_leaks(spark.createDataFrame(docs, "doc_id bigint, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(k, k) for k in range(4)}
    assert all(r.start == 5 for r in found)


def test_dataset_documents_that_hold_items_are_found(spark, small_dir, documents):
    items = spark.read.parquet(f"{small_dir}/benchmark.parquet")
    texts = {r.item_id: r.text for r in items.collect()}
    want = {(d.doc_id, i) for d in documents.where("text is not null").collect() for i, t in texts.items() if t and t in d.text}
    assert want <= {(r.doc_id, r.item_id) for r in find_leaks(documents, items).collect()}


def test_near_copies_are_dropped_by_their_own_text(spark):
    """Invented rows, of which two share a doc_id and one of these is a near copy of an earlier document."""
    text, other = (" ".join(f"{w}{k}" for k in range(60)) for w in "ab")
    rows = [(1, text), (2, text + " end"), (2, other), (3, other + " end"), (None, text + " more"), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert {tuple(r) for r in kept.collect()} == {rows[k] for k in (0, 2, 4, 5)}


def test_pipeline_stages(spark, small_dir, documents, odd_documents, no_documents):
    sequences = corpus_pipeline.run(spark, small_dir)
    assert 0 < sequences.select("doc_id").distinct().count() < documents.count()
    for docs in (odd_documents, no_documents):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, docs, small_dir)
            assert kept.columns == docs.columns and kept.count() <= docs.count()
