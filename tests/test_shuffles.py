"""What jobs move between tasks: numbers, not the terms of each text."""

import pytest

from rankforge.operators.cleaning import tag_pairs
from rankforge.plans import text_jobs
from rankforge.plans.common import raw_pairs


def test_rows_stay_where_they_are_for_the_weights_of_their_query(spark, small_dir, large_lookups):
    plan = text_jobs.idf_weighted_overlap(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan


@pytest.fixture
def large_lookups(spark):
    """Every table counts as too large for Spark to send it to all executors by itself."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_cleaning_leaves_texts_where_they_are(spark, small_dir, large_lookups):
    plan = tag_pairs(raw_pairs(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin [_key") == 2 and "SortMergeJoin" not in plan
