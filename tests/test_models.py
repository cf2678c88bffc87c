"""Feature matrix, tree scoring, importance, model round trip and gradients against reference SQL."""

import pytest


def test_tree_with_broken_nodes_follows_sql_rules(spark):
    """Made-up trees: a split without threshold goes right; missing leaves and values add 0."""
    from rankforge.operators.ensemble import Ensemble, Tree

    def split(f, t, left, right):
        return {"feature": f, "threshold": t, "left": left, "right": right, "value": None, "gain": 1.0}

    def leaf(v):
        return {"feature": None, "threshold": None, "left": None, "right": None, "value": v, "gain": None}

    trees = [
        Tree({0: split("x", None, 1, 2), 1: leaf(1.0), 2: leaf(2.0)}),   # no threshold: right
        Tree({0: split("x", 0.5, 1, 2), 1: leaf(None), 2: leaf(4.0)}),   # leaf without value
        Tree({0: split("x", 0.5, 1, 7), 1: leaf(8.0)}),                  # missing right child
    ]
    df = spark.createDataFrame([(0.0,), (1.0,), (None,)], "x double")
    got = {r["x"]: r["score"] for r in Ensemble("m", trees).score(df).collect()}
    assert got == {0.0: 2.0 + 0.0 + 8.0, 1.0: 2.0 + 4.0 + 0.0, None: 2.0 + 4.0 + 0.0}
