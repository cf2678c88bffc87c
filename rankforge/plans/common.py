"""Inputs shared by the jobs of one session: clean pairs and the train-split fit.

Several jobs read the clean pairs and the statistics fitted on the train
split. Both are computed once per session and state of the dataset's files and kept in the
shared checkpoint folder, so later jobs scan Parquet with column pruning
instead of repeating the cleaning shuffles and the vocabulary aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankforge.operators.cleaning import staged_clean_pairs
from rankforge.operators.features import FeatureModel
from rankforge.operators.split import split_frame
from rankforge.session import apply_recommended_conf
from rankforge.sources.tables import read_table, table_version

_FITS: dict[tuple[str, str], FeatureModel] = {}


def raw_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "judged_pairs")


def pairs_key(spark: SparkSession, folder: str) -> str:
    """Names what was computed from a folder's judged pairs; a changed or added file gives another name."""
    return f"{folder}#{table_version(spark, folder, 'judged_pairs')}"


def clean(spark: SparkSession, folder: str) -> DataFrame:
    """The clean pairs of a dataset folder."""
    apply_recommended_conf(spark)
    return staged_clean_pairs(spark, raw_pairs(spark, folder), pairs_key(spark, folder))


def split_pairs(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return split_frame(clean(spark, folder), name)


def train_model(spark: SparkSession, folder: str) -> FeatureModel:
    """Corpus statistics fitted on the clean train split."""
    key = (spark.sparkContext.applicationId, pairs_key(spark, folder))
    model = _FITS.get(key)
    if model is None:
        model = FeatureModel.fit(split_pairs(spark, folder, "train"))
        _FITS[key] = model
    return model


def all_pairs_model(spark: SparkSession, folder: str) -> FeatureModel:
    """Corpus statistics fitted on all clean pairs."""
    key = (spark.sparkContext.applicationId, pairs_key(spark, folder) + "#all")
    model = _FITS.get(key)
    if model is None:
        model = FeatureModel.fit(clean(spark, folder))
        _FITS[key] = model
    return model
