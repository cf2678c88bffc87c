"""Streaming jobs: chunked landing, a restart in the middle, and agreement with the batch jobs."""

import tempfile
from pathlib import Path

import pyarrow.parquet as pq
from rankforge.sources.tables import read_table, table_path
from rankforge.streaming.rerank_stream import candidate_stream


def _land(table, folder: Path, name: str, parts: int, start: int):
    """Write rows start, start + parts, ... of ``table`` as one Parquet file."""
    idx = list(range(start, table.num_rows, parts))
    pq.write_table(table.take(idx), folder / name)


def test_waiting_candidates_are_taken_together(spark, small_dir):
    src = pq.read_table(table_path(small_dir, "rerank_candidates"))
    root, batches = Path(tempfile.mkdtemp(prefix="rerank-")), []
    (root / "landing").mkdir()
    for k in range(4):
        _land(src, root / "landing", f"rerank_candidates_{k}.parquet", 4, k)
    writer = candidate_stream(spark, str(root / "landing")).writeStream.foreachBatch(lambda rows, batch: batches.append(batch))
    writer.option("checkpointLocation", str(root / "checkpoint")).trigger(availableNow=True).start().awaitTermination()
    assert batches == [0]
