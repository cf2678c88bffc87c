"""Continuous re-ranking of live candidates as they arrive, late ones included.

Requests, the ensemble and the fitted statistics are static; candidates
stream in. A stateful operator keeps each request's distinct candidates in
the state store and, for every request a micro-batch touches, emits all of
them; the sink re-ranks just those requests, so a late candidate revises
its request's scores (through ``dwell_norm``) and ranks. Exact repeats
collapse; candidates of unknown requests produce nothing. Restarts resume
from the stream checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankforge.operators.ensemble import Ensemble, ensembles_from_nodes
from rankforge.operators.features import FeatureModel
from rankforge.operators.rerank import rerank_top_k
from rankforge.plans.common import train_model
from rankforge.schema import CANDIDATE_SCHEMA
from rankforge.session import apply_recommended_conf
from rankforge.sources.outputs import output_place
from rankforge.sources.tables import delivery_name, landing_place, read_table
from rankforge.streaming.keyed_state import BYTES_PER_BATCH, VersionedTables, distinct_rows_by_key

SERVING_MODEL = "ltr_main"


def candidate_stream(spark: SparkSession, landing: str, pattern: str = "*.parquet",
                     bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
    return (
        spark.readStream.schema(CANDIDATE_SCHEMA)
        .option("pathGlobFilter", pattern)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(landing)
    )


def rerank_sink(state_root: str, requests: DataFrame, features: FeatureModel,
                ensemble: Ensemble) -> VersionedTables:
    """The foreachBatch sink that re-ranks the requests a micro-batch touched."""
    def derive(rows: DataFrame) -> dict[str, DataFrame]:
        return {"results": rerank_top_k(rows, requests, features, ensemble)}

    return VersionedTables(state_root, ["request_id"], derive)


def run_rerank(spark: SparkSession, landing: str, state_root: str, checkpoint: str,
               requests: DataFrame, features: FeatureModel, ensemble: Ensemble,
               pattern: str = "*.parquet", available_now: bool = True):
    """Start (or resume) the re-rank stream; with ``available_now`` it stops when caught up."""
    sink = rerank_sink(state_root, requests, features, ensemble)
    writer = (
        distinct_rows_by_key(candidate_stream(spark, landing, pattern), ["request_id"]).writeStream
        .outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(), sink


def rerank_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream a dataset folder's candidate files through the re-ranker; return the results so far.

    Progress and results lie in a fixed place, so a further run reads only what has landed since.
    """
    apply_recommended_conf(spark)
    ens = ensembles_from_nodes(read_table(spark, folder, "ranker_nodes"))[SERVING_MODEL]
    requests = read_table(spark, folder, "rerank_requests")
    root = output_place(spark, folder, f"rerank-stream/{delivery_name(spark, folder, 'rerank_candidates')}")
    landing, pattern = landing_place(spark, folder, "rerank_candidates")
    query, sink = run_rerank(spark, landing, f"{root}/state", f"{root}/checkpoint",
                                requests, train_model(spark, folder), ens, pattern=pattern)
    query.awaitTermination()
    return sink.current(spark, "results")
