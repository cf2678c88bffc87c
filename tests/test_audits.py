"""Audits of the serving ranker against reference SQL, and against fixed values on small invented tables."""

import random

import pytest

from conftest import assert_same_rows

from rankforge.operators.calibration import calibrate
from rankforge.operators.ensemble import Ensemble, Tree
from rankforge.operators.explain import explain_scores
from rankforge.plans import audit_jobs

CASES = [
    ("calibrate_scores", audit_jobs.CALIBRATE_SCORES_SQL),
    ("query_leakage_report", audit_jobs.QUERY_LEAKAGE_REPORT_SQL),
    ("explain_rerank", audit_jobs.EXPLAIN_RERANK_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, duck, small_dir, name, sql):
    assert_same_rows(getattr(audit_jobs, name)(spark, small_dir), duck.execute(sql).fetchall(), tol=2e-9)


def levels(spark, rows):
    return [tuple(r) for r in calibrate(spark.createDataFrame(rows, "score double, hit boolean, fitted boolean")).orderBy("level").collect()]


def test_levels_of_a_few_scores(spark):
    """Invented scores: 2 and 3 fall and are pooled, and checks lie below, between and above the fitted ones."""
    fitted = [(1.0, False), (1.0, False), (2.0, True), (3.0, False), (4.0, True)]
    checks = [(0.5, True), (1.5, False), (2.5, True), (3.5, False), (9.0, True)]
    rows = [(*r, True) for r in fitted] + [(*r, False) for r in checks]
    assert levels(spark, rows) == [(1, 1.0, 1.0, 2, 0, 0.0, 2, 1), (2, 2.0, 3.0, 2, 1, 0.5, 2, 1), (3, 4.0, 4.0, 1, 1, 1.0, 1, 1)]
    assert levels(spark, [(*r, False) for r in checks]) == [] == levels(spark, [])


def test_levels_are_the_best_rising_fit(spark):
    """The probability at a score is the highest, over its starts, of the lowest mean from there on past the score."""
    rng = random.Random(4)
    rows = [(float(s), rng.random() < s / 60, True) for s in (rng.randint(0, 50) for _ in range(400))]
    scores = sorted({r[0] for r in rows})
    mean = {(a, b): sum(h for s, h, _ in rows if a <= s <= b) / sum(a <= s <= b for s, _, _ in rows) for a in scores for b in scores if a <= b}
    found = levels(spark, rows)
    for s in scores:
        best = max(min(mean[a, b] for b in scores if b >= s) for a in scores if a <= s)
        assert [p for _, low, high, _, _, p, *_ in found if low <= s <= high] == [pytest.approx(best)]
    assert sum(r[3] for r in found) == len(rows)


def node(feature=None, threshold=None, left=None, right=None, value=None):
    return {"feature": feature, "threshold": threshold, "left": left, "right": right, "value": value, "gain": None}


def test_contributions_add_up_to_the_score(spark):
    """An invented tree with a split that no training row reaches, and one without children."""
    tree = Tree({0: node("a", 1.0, 1, 2), 1: node(value=4.0), 2: node("b", 5.0, 3, 4), 3: node("a", 9.0, 5, 6), 4: node("b", 7.0, None, 77), 5: node(value=1.0), 6: node(value=3.0)})
    ensemble = Ensemble("m", [tree, Tree({0: node(value=0.5)})])
    train = spark.createDataFrame([(0.0, 0.0), (0.0, 0.0), (2.0, 9.0)], "a double, b double")
    rows = spark.createDataFrame([(1, 0.0, 0.0), (2, 5.0, 0.0), (3, 5.0, 6.0)], "id int, a double, b double")
    found = {(r.id, r.feature): r for r in explain_scores(rows, train, ensemble, ["id"], ["a", "b"]).collect()}
    base = 8 / 3 + 0.5
    assert all(r.base == pytest.approx(base) for r in found.values()) and len(found) == 6
    assert found[1, "a"].contribution == pytest.approx(4 - 8 / 3) and found[1, "b"].contribution == 0
    # the split below b has no training rows: it counts as the mean of its children, 2
    assert found[2, "b"].contribution == 2 and found[2, "a"].contribution == pytest.approx(-8 / 3 - 1)
    for r in ensemble.score(rows).collect():
        assert base + found[r.id, "a"].contribution + found[r.id, "b"].contribution == pytest.approx(r.score)


def test_text_of_a_query_is_its_most_frequent_one(spark):
    pairs = [("q", "b a"), ("q", "B, a!"), ("q", "a"), ("r", "x"), ("r", "c"), ("s", "?!")]
    texts = audit_jobs.query_texts(spark.createDataFrame(pairs, "query_id string, query string"))
    assert {tuple(r) for r in texts.select("query_id", "text").collect()} == {("q", "b a"), ("r", "c"), ("s", "")}
