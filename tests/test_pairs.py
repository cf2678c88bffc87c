"""Pair-table jobs against their DuckDB reference SQL on the smallest dataset."""

import pyarrow.parquet as pq
import pytest

from conftest import assert_same_rows
from rankforge.plans import pair_jobs

CASES = [
    ("clean_pairs", pair_jobs.CLEAN_PAIRS_SQL),
    ("quarantine_pairs", pair_jobs.QUARANTINE_PAIRS_SQL),
    ("query_split", pair_jobs.QUERY_SPLIT_SQL),
    ("split_profile", pair_jobs.SPLIT_PROFILE_SQL),
    ("dataset_profile", pair_jobs.DATASET_PROFILE_SQL),
    ("label_distribution", pair_jobs.LABEL_DISTRIBUTION_SQL),
    ("group_sizes", pair_jobs.GROUP_SIZES_SQL),
    ("full_text", pair_jobs.FULL_TEXT_SQL),
    ("tokenize_fields", pair_jobs.TOKENIZE_FIELDS_SQL),
    ("query_bigrams", pair_jobs.QUERY_BIGRAMS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, duck, small_dir, name, sql):
    assert_same_rows(getattr(pair_jobs, name)(spark, small_dir), duck.execute(sql).fetchall())


def test_clean_and_quarantine_cover_distinct_rows(spark, small_dir):
    clean = pair_jobs.clean_pairs(spark, small_dir)
    quarantined = pair_jobs.quarantine_pairs(spark, small_dir)
    raw = pair_jobs.raw_pairs(spark, small_dir)
    from rankforge.operators.cleaning import nan_to_null

    distinct = nan_to_null(raw).distinct().count()
    assert clean.count() + quarantined.count() == distinct
    assert clean.select("query_id", "doc_id").distinct().count() == clean.count()


def test_written_pairs_round_trip(spark, small_dir):
    written = pair_jobs.write_pairs(spark, small_dir)
    assert_same_rows(written, pair_jobs.clean_pairs(spark, small_dir).collect())
    manifest = pair_jobs.dataset_manifest(spark, small_dir).first()
    assert manifest["num_pairs"] == written.count()
    assert manifest["num_chunks"] >= 1
    assert list(manifest["rel_labels"]) == [0, 1, 2, 3, 4]


def test_a_changed_dataset_gives_new_counts_and_statistics(spark, small_dir, tmp_path):
    from rankforge.plans.common import all_pairs_model

    folder = str(tmp_path)
    pairs = spark.read.parquet(f"{small_dir}/judged_pairs.parquet")
    found = []
    for share in ("crc32(doc_id) % 2 = 0", "crc32(doc_id) % 4 = 0"):
        pairs.where(share).write.mode("overwrite").parquet(f"{folder}/judged_pairs.parquet")
        count = pair_jobs.clean_pairs(spark, folder).count()
        assert pair_jobs.dataset_profile(spark, folder).first()[0] == count
        found.append((count, all_pairs_model(spark, folder).stats.n_terms))
    assert found[0][0] > found[1][0] and found[0][1] > found[1][1]


def test_a_delivery_is_judged_by_its_first_chunks(spark, small_dir, tmp_path):
    pairs = spark.read.parquet(f"{small_dir}/judged_pairs.parquet")
    chunks = [pairs.where(f"crc32(doc_id) % 2 = {k}") for k in (0, 1)]
    delivery = tmp_path / "judged_pairs.parquet"
    delivery.mkdir()
    for k, chunk in enumerate(chunks):
        pq.write_table(chunk.toArrow(), delivery / f"chunk_{k}.parquet")
    from rankforge.operators import cleaning

    for most, rows in ((1, chunks[0]), (2, pairs), (None, pairs)):
        assert pair_jobs.quarantine_pairs(spark, str(tmp_path), most).count() == cleaning.quarantine_pairs(rows).count()
    assert pair_jobs.quarantine_pairs(spark, str(tmp_path), 0).count() == 0


def test_cleaning_moves_only_repeated_keys(spark, small_dir):
    """Rows of keys that came once are judged where they lie."""
    from rankforge.operators import cleaning

    plan = cleaning.clean_pairs(pair_jobs.raw_pairs(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    single = next(line for line in plan.splitlines() if "LeftAnti" in line)
    assert "BroadcastHashJoin" in single


def test_repeated_keys_are_judged_together(spark, small_dir):
    """Keys without an id too: an exact repeat stays once, differing grades are a conflict."""
    from rankforge.operators import cleaning

    one = pair_jobs.raw_pairs(spark, small_dir).where("relevance = 2").limit(1)
    keys = [("a", "x", 1), ("a", "x", 1), ("a", "y", 1), ("a", "y", 2), (None, "z", 3), (None, "z", 4), (None, None, 0), (None, None, 0), ("b", "x", 9)]
    made = spark.createDataFrame(keys, "query_id string, doc_id string, relevance int")
    rows = made.join(one.drop("query_id", "doc_id", "relevance")).select(one.columns)
    found = sorted((str(r.query_id), str(r.doc_id), r.relevance, r.outcome) for r in cleaning.tag_pairs(rows).collect())
    assert found == [("None", "None", 0, "clean"), ("None", "z", 3, "conflict"), ("None", "z", 4, "conflict"), ("a", "x", 1, "clean"),
                     ("a", "y", 1, "conflict"), ("a", "y", 2, "conflict"), ("b", "x", 9, "bad_grade")]


def test_negative_zero_becomes_zero(spark, small_dir):
    """In single rows as in repeated ones, which grouping normalizes."""
    from pyspark.sql import functions as F

    from rankforge.operators import cleaning

    one = pair_jobs.raw_pairs(spark, small_dir).where("relevance = 2").limit(1).withColumn("ctr", F.lit(-0.0))
    two = one.withColumn("doc_id", F.lit("again"))
    found = cleaning.clean_pairs(one.union(two).union(two)).select(F.col("ctr").cast("string")).collect()
    assert [r.ctr for r in found] == ["0.0", "0.0"]
