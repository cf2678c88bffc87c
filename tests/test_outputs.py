"""Published tables: two runs leave one copy, a stopped run leaves the old one, and streams resume."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rankforge.plans import pair_jobs
from rankforge.sources.outputs import add_version, latest_version, output_place, publish, read_published
from rankforge.streaming.rerank_stream import rerank_stream


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("job, name", [
    (pair_jobs.clean_pairs, "clean-pairs"), (pair_jobs.query_split, "splits"), (pair_jobs.write_pairs, "pairs"),
    (pair_jobs.dataset_manifest, "pairs-with-manifest"),
])
def test_two_runs_leave_one_complete_copy(spark, small_dir, job, name):
    first = rows(job(spark, small_dir))
    place = Path(output_place(spark, small_dir, name))
    files = {p.parent for p in place.rglob("*.parquet")}
    written = spark.read.option("pathGlobFilter", "*.parquet").parquet(str(place)).count()
    assert rows(job(spark, small_dir)) == first
    assert {p.parent for p in place.rglob("*.parquet")} == files
    assert spark.read.option("pathGlobFilter", "*.parquet").parquet(str(place)).count() == written > 0


def test_rejected_rows_are_published_with_their_reason(spark, small_dir):
    pair_jobs.clean_pairs(spark, small_dir)
    tagged = read_published(spark, output_place(spark, small_dir, "clean-pairs"), by="outcome")
    want = pair_jobs.quarantine_pairs(spark, small_dir)
    got = tagged.where("outcome <> 'clean'").withColumnRenamed("outcome", "reason")
    assert rows(got.select(want.columns)) == rows(want)


def test_a_stopped_run_leaves_the_old_table(spark, tmp_path):
    place = str(tmp_path / "table")
    publish(spark.range(10), place)
    broken = spark.range(1000).repartition(4).withColumn("id", F.when(F.col("id") == 999, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")))
    with pytest.raises(Exception, match="stopped"):
        publish(broken, place)
    assert rows(read_published(spark, place)) == [(k,) for k in range(10)]


def test_parts_without_new_rows_are_emptied(spark, tmp_path):
    place = str(tmp_path / "table")
    split = F.when(F.col("id") < 3, "a").otherwise("b")
    publish(spark.range(6).withColumn("split", split), place, by="split", parts=("a", "b"))
    left = publish(spark.range(2).withColumn("split", split), place, by="split", parts=("a", "b"))
    assert rows(left) == [(0, "a"), (1, "a")]
    assert publish(spark.range(0), place + "-whole").count() == 0


def test_an_unfinished_version_is_not_in_service(spark, tmp_path):
    place = str(tmp_path / "models")
    assert latest_version(spark, place) is None
    first = add_version(spark, place, spark.range(3).write.parquet)

    def stopped(path):
        spark.range(5).write.parquet(path)
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        add_version(spark, place, stopped)
    assert latest_version(spark, place) == first
    assert add_version(spark, place, spark.range(4).write.parquet) == latest_version(spark, place) != first
