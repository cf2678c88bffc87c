"""Tree ensembles stored as node tables: scoring, importance, save and load.

An ensemble is a table ``(model, tree, node, feature, threshold, left,
right, value, gain)``: at a split node a row goes left when its feature
value is at most the threshold; a leaf holds its (already shrunk) output.
A model's score is the sum of its trees' leaf values.

Scoring compiles each tree into nested ``CASE WHEN`` expressions, so it
runs inside whole-stage code generation with no Python worker. The node
table is bounded by the model size (not by the data), which is what makes
collecting it to the driver and shipping it inside the plan safe.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankforge.schema import ALL_FEATURES, NODE_NAMES, NODE_SCHEMA

@dataclass
class Tree:
    nodes: dict  # node id -> dict(feature, threshold, left, right, value, gain)

    def expression(self, feature_col=lambda name: F.col(name).cast("double")) -> Column:
        """The tree as nested ``CASE WHEN`` expressions.

        A node without a feature is a leaf; a leaf without a value, or a
        child that does not exist, adds 0. A split without a threshold
        compares as unknown and so goes right, as SQL's ``CASE`` would.
        """
        def build(node_id, depth: int) -> Column:
            n = self.nodes.get(int(node_id)) if node_id is not None else None
            if n is None:
                return F.lit(0.0)
            if n["feature"] is None:
                return F.lit(float(n["value"]) if n["value"] is not None else 0.0)
            if depth > 256:
                raise ValueError("tree is deeper than 256 levels")
            if n["threshold"] is None:
                return build(n["right"], depth + 1)
            return F.when(
                feature_col(n["feature"]) <= F.lit(float(n["threshold"])),
                build(n["left"], depth + 1),
            ).otherwise(build(n["right"], depth + 1))
        return build(0, 0)


@dataclass
class Ensemble:
    """One model: its trees in order, parameters and feature names."""

    name: str
    trees: list[Tree]
    params: dict = field(default_factory=dict)
    feature_names: list[str] = field(default_factory=lambda: list(ALL_FEATURES))

    def score_expression(self) -> Column:
        """Sum of the trees' leaf values, added left to right, as one column expression.

        The trees are the elements of an array that ``aggregate`` sums:
        Spark compiles each array element in its own generated method, so an
        ensemble of any size stays within the JVM's method size limit and
        keeps whole-stage code generation (a plain chain of additions would
        be one method, and the optimizer merges chained projections).
        """
        if not self.trees:
            return F.lit(0.0)
        return F.aggregate(F.array(*[t.expression() for t in self.trees]), F.lit(0.0),
                           lambda acc, x: acc + x)

    def score(self, features: DataFrame, out_col: str = "score") -> DataFrame:
        """Add ``out_col``, the ensemble's score of each row."""
        return features.withColumn(out_col, self.score_expression())

    def node_rows(self) -> list[tuple]:
        rows = []
        for ti, t in enumerate(self.trees):
            for nid in sorted(t.nodes):
                n = t.nodes[nid]
                rows.append((self.name, ti, nid, n["feature"], n["threshold"], n["left"], n["right"],
                             n["value"], n["gain"]))
        return rows

    def node_table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.node_rows(), NODE_SCHEMA)


def ensembles_from_nodes(nodes: DataFrame, max_nodes: int = 2_000_000) -> dict[str, Ensemble]:
    """Collect a node table (bounded by model size) into ensembles by model name."""
    n = nodes.count()
    if n > max_nodes:
        raise ValueError(f"node table has {n} rows, more than the {max_nodes} a model may hold")
    models: dict[str, dict[int, dict]] = {}
    for r in nodes.select(*NODE_NAMES).collect():
        models.setdefault(r["model"], {}).setdefault(int(r["tree"]), {})[int(r["node"])] = {
            "feature": r["feature"], "threshold": r["threshold"], "left": r["left"],
            "right": r["right"], "value": r["value"], "gain": r["gain"],
        }
    out = {}
    for name, trees in models.items():
        out[name] = Ensemble(name, [Tree(trees[t]) for t in sorted(trees)])
    return out


def score_models(features: DataFrame, ensembles: dict[str, Ensemble], keys: list[str]) -> DataFrame:
    """One row per (model, input row): ``model``, keys and ``score``. The features are computed once for all models."""
    scores = [F.struct(F.lit(name).alias("model"), ensembles[name].score_expression().alias("score")) for name in sorted(ensembles)]
    return features.select(*keys, F.explode(F.array(*scores)).alias("_s")).select("_s.model", *keys, "_s.score")


def feature_importance(nodes: DataFrame, feature_names: list[str] = ALL_FEATURES) -> DataFrame:
    """Total split gain and split count per model and feature; unused features get 0."""
    spark = nodes.sparkSession
    splits = (
        nodes.where(F.col("feature").isNotNull())
        .groupBy("model", "feature")
        .agg(F.sum("gain").alias("gain"), F.count(F.lit(1)).alias("splits"))
    )
    names = spark.createDataFrame([(f, i) for i, f in enumerate(feature_names)], "feature string, _order int")
    grid = nodes.select("model").distinct().crossJoin(F.broadcast(names))
    return (
        grid.join(splits, ["model", "feature"], "left")
        .select(
            "model", "feature",
            F.coalesce("gain", F.lit(0.0)).alias("gain"),
            F.coalesce("splits", F.lit(0)).cast("long").alias("splits"),
            "_order",
        )
        .orderBy("model", F.col("gain").desc(), "_order")
        .drop("_order")
    )


def save_ensembles(nodes: DataFrame, path: str, params: dict | None = None,
                   feature_names: list[str] = ALL_FEATURES) -> None:
    """Write nodes, parameters and feature names as tables, replacing earlier output."""
    spark = nodes.sparkSession
    root = path.rstrip("/")
    nodes.select(*NODE_NAMES).write.mode("overwrite").partitionBy("model").parquet(f"{root}/nodes")
    models = [r["model"] for r in nodes.select("model").distinct().collect()]
    prow = [(m, json.dumps((params or {}).get(m, {}), sort_keys=True)) for m in sorted(models)]
    spark.createDataFrame(prow, "model string, params string").coalesce(1) \
        .write.mode("overwrite").parquet(f"{root}/params")
    spark.createDataFrame(list(enumerate(feature_names)), "position int, feature string").coalesce(1) \
        .write.mode("overwrite").parquet(f"{root}/features")


def load_ensemble_nodes(spark: SparkSession, path: str) -> DataFrame:
    """Read back the node table written by ``save_ensembles``, in the node schema."""
    root = path.rstrip("/")
    return spark.read.schema(NODE_SCHEMA).parquet(f"{root}/nodes").select(*NODE_NAMES)


def load_feature_names(spark: SparkSession, path: str) -> list[str]:
    rows = spark.read.parquet(f"{path.rstrip('/')}/features").orderBy("position").collect()
    return [r["feature"] for r in rows]
