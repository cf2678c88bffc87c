"""Jobs over a dataset folder: each takes (spark, folder) and returns a DataFrame over the whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankforge.llm.centroids import cluster_vectors
from rankforge.llm.contamination import find_leaks
from rankforge.llm.exact_duplicates import deduplicate, single_delivery_index
from rankforge.llm.infilling import fill_in_middle, restored
from rankforge.llm.mixing import document_sizes, source_cuts, take
from rankforge.llm.near_duplicates import near_duplicates
from rankforge.llm.packing import pack
from rankforge.llm.personal_data import find_personal_data, train_tagger
from rankforge.llm.personal_data import KINDS as PERSONAL_KINDS
from rankforge.llm.quality import score_quality, train_quality_model
from rankforge.llm.secrets import find_secrets, in_order
from rankforge.llm.toxicity import score_toxicity, train_toxicity_model
from rankforge.llm.url_filter import judge_urls, label_by_host_words, train_url_model


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _of_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def _count(kind: str) -> Column:
    return F.size(_of_kind(F.col("base"), kind)).cast("bigint").alias(f"n_{kind}")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts and digest of those the patterns find, and all spans."""
    found = find_secrets(read(spark, folder, "documents"))
    return found.select(
        "doc_id",
        *map(_count, ("assign", "access", "hex")),
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(in_order(F.concat("base", "added"))).alias("spans"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and digest of what the patterns find, and all spans."""
    docs = read(spark, folder, "documents")
    found = find_personal_data(docs, train_tagger(docs))
    return found.select(
        "doc_id",
        *map(_count, PERSONAL_KINDS),
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(F.concat(*(F.array_sort(_of_kind(F.concat("base", "added"), k)) for k in PERSONAL_KINDS))).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a test item, whole or edited, with the item and the place."""
    return find_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of every document whose sets of four-word shingles are alike by 80 % or more."""
    return near_duplicates(read(spark, folder, "documents"), shingle_words=4)


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of every document whose text is the same but for blanks, against an empty index."""
    docs = read(spark, folder, "documents")
    with single_delivery_index(docs) as index:
        return deduplicate(docs, index)


def _training_labels(spark: SparkSession, folder: str, column: str, held_out: Column) -> DataFrame:
    return read(spark, folder, "labels").where(~held_out).select("doc_id", F.col(column).alias("label"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, by a model that has not seen the labels of a fifth of them."""
    docs, held_out = read(spark, folder, "documents"), F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_toxicity_model(docs, _training_labels(spark, folder, "toxic", held_out))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, by a model that has not seen the labels of a quarter of them."""
    docs, held_out = read(spark, folder, "documents"), F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train_quality_model(docs, _training_labels(spark, folder, "quality", held_out))
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to crawl every page's URL: by the longest fitting rule, else by the model."""
    pages = read(spark, folder, "pages")
    return judge_urls(pages, train_url_model(label_by_host_words(pages)))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens in sequences of power-of-two length, with a checksum in place of the ids."""
    pieces = pack(read(spark, folder, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


#: Weights of the sources in the order of their names, over and over.
SOURCE_WEIGHTS = (5, 2, 1)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix takes that has as many words as all documents, its sources in set proportions."""
    docs = read(spark, folder, "documents")
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1  # one row per source
    weights = docs.select("source").distinct().select("source", F.lit(list(SOURCE_WEIGHTS))[place % len(SOURCE_WEIGHTS)].alias("weight"))
    sizes = document_sizes(docs)
    return take(sizes, source_cuts(sizes, weights)).select("doc_id", "size", "source_size", "target", "taken")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding, by exact k-means with eight centroids."""
    return cluster_vectors(read(spark, folder, "embeddings"))


def infilling_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle text, by its digest and that of the text rebuilt from it."""
    texts = fill_in_middle(read(spark, folder, "documents"))
    return texts.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(restored("form", "output"), 256).alias("restored_sha256")
    )
