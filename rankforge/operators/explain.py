"""What each feature adds to a score: the change of a tree's expected output at every step down its path.

The expectation at a node is the mean output of the training rows that pass it. Rows are counted at the
ends of the paths only, and the nodes above follow from these counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankforge.operators.ensemble import Ensemble, Tree


class PathEnds:
    """A tree whose paths' ends are numbered, so that a row's path is one number."""

    def __init__(self, tree: Tree):
        self.nodes = tree.nodes
        self.values: list[float] = []
        self.root, self.end = self._split(0, 0)

    def _split(self, node_id: int | None, depth: int) -> tuple[int | tuple, Column]:
        """The part of the tree below a node, as an end's number or (feature, left, right), and a row's end in it."""
        node = self.nodes.get(node_id)
        if node is None or node["feature"] is None:
            self.values.append(float(node["value"] or 0.0) if node else 0.0)
            return len(self.values) - 1, F.lit(len(self.values) - 1)
        if depth > 256:
            raise ValueError("tree is deeper than 256 levels")
        (left, left_end), (right, right_end) = (self._split(node[side], depth + 1) for side in ("left", "right"))
        if node["threshold"] is not None:
            right_end = F.when(F.col(node["feature"]).cast("double") <= node["threshold"], left_end).otherwise(right_end)
        return (node["feature"], left, right), right_end

    def expected(self, counts: dict[int, int]) -> tuple[float, list[dict[str, float]]]:
        """The root's expectation, and for each end what every feature on its path adds. ``counts``: training rows by end."""
        credits: dict[int, dict[str, float]] = {}

        def visit(part: int | tuple) -> tuple[int, float, list[int]]:
            if isinstance(part, int):
                credits[part] = {}
                return counts.get(part, 0), self.values[part], [part]
            feature, *sides = part
            found = [visit(side) for side in sides]
            rows = sum(n for n, _, _ in found)
            mean = sum(n * e for n, e, _ in found) / rows if rows else sum(e for _, e, _ in found) / 2
            for _, expected, ends in found:
                for end in ends:
                    credits[end][feature] = credits[end].get(feature, 0.0) + expected - mean
            return rows, mean, [end for _, _, ends in found for end in ends]

        base = visit(self.root)[1]
        return base, [credits[end] for end in range(len(self.values))]


def explain_scores(rows: DataFrame, train: DataFrame, ensemble: Ensemble, keys: list[str], names: list[str], digits: int = 9) -> DataFrame:
    """One row per row of ``rows`` and feature: keys, feature, value, contribution and base.

    The base, the expected score over ``train``, and a row's contributions add up to its score. ``keys`` identify a
    row. Both tables hold the columns ``names``, which are all that the ensemble may use.
    """
    spark, trees = rows.sparkSession, [PathEnds(t) for t in ensemble.trees]
    ends = F.posexplode(F.array(*(t.end for t in trees)).cast("array<int>")).alias("tree", "end")
    counts: dict[int, dict[int, int]] = {}
    for r in train.select(ends).groupBy("tree", "end").count().collect():  # as many rows as the model has leaves at most
        counts.setdefault(r.tree, {})[r.end] = r["count"]
    base, added = 0.0, []
    for k, tree in enumerate(trees):
        root, credits = tree.expected(counts.get(k, {}))
        base += root
        added += [(k, end, *(credit.get(n, 0.0) for n in names)) for end, credit in enumerate(credits)]
    table = spark.createDataFrame(added, ", ".join(["tree int", "end int", *(f"_add_{n} double" for n in names)]))
    summed = rows.select(*keys, F.struct(*names).alias("_values"), ends).join(table, ["tree", "end"]).groupBy(*keys).agg(
        F.first("_values").alias("_values"), *(F.sum(f"_add_{n}").alias(f"_add_{n}") for n in names))
    each = F.explode(F.array(*(
        F.struct(F.lit(n).alias("feature"), F.col(f"_values.{n}").alias("value"), F.round(f"_add_{n}", digits).alias("contribution")) for n in names)))
    return summed.select(*keys, each.alias("_e")).select(*keys, "_e.*", F.round(F.lit(base), digits).alias("base"))
