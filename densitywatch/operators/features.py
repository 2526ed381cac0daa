"""Feature preparation: numeric encoding, powers, labelled vectors, feature selection, filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from densitywatch.functions import codes
from densitywatch.functions.powers import EXPONENTS, FEATURES, NUMERIC_FEATURES, kept_positions, powered


def raw_feature_columns(df: DataFrame) -> DataFrame:
    """The nine numeric fields of clean transactions as doubles (type and accounts encoded)."""
    return df.select(
        "txn_id",
        F.col("step").cast("double").alias("step"),
        codes.type_code("txn_type").cast("double").alias("type_code"),
        F.col("amount").cast("double").alias("amount"),
        codes.account_code("name_orig").alias("name_orig"),
        F.col("old_balance_orig").cast("double").alias("old_balance_orig"),
        F.col("new_balance_orig").cast("double").alias("new_balance_orig"),
        codes.account_code("name_dest").alias("name_dest"),
        F.col("old_balance_dest").cast("double").alias("old_balance_dest"),
        F.col("new_balance_dest").cast("double").alias("new_balance_dest"),
        F.col("is_fraud"),
    )


def power_transform(clean: DataFrame) -> DataFrame:
    """Each of the nine fields raised to its fixed exponent; the label is kept unchanged."""
    raw = raw_feature_columns(clean)
    return raw.select("txn_id", *[powered(f, e).alias(f) for f, e in zip(FEATURES, EXPONENTS)], "is_fraud")


def assemble_labeled_features(powered_rows: DataFrame) -> DataFrame:
    """``label`` (the fraud flag as a double) and ``features``, the nine values in field order."""
    return powered_rows.select(
        "txn_id", F.col("is_fraud").cast("double").alias("label"), F.array(*FEATURES).alias("features")
    )


def select_features(assembled: DataFrame, skip: Sequence[int]) -> DataFrame:
    """Drop the skipped positions from ``features``, keeping the rest in order; bad skip lists raise."""
    kept = kept_positions(list(skip))
    return assembled.select(
        "txn_id", "label", F.array(*[F.col("features")[p] for p in kept]).alias("features")
    )


def numeric_layout(clean: DataFrame) -> DataFrame:
    """The all-numeric layout: the record without its type, every value a double."""
    return clean.select(
        "txn_id",
        F.col("step").cast("double").alias("step"),
        F.col("amount").cast("double").alias("amount"),
        codes.account_code("name_orig").alias("name_orig"),
        F.col("old_balance_orig").cast("double").alias("old_balance_orig"),
        F.col("new_balance_orig").cast("double").alias("new_balance_orig"),
        codes.account_code("name_dest").alias("name_dest"),
        F.col("old_balance_dest").cast("double").alias("old_balance_dest"),
        F.col("new_balance_dest").cast("double").alias("new_balance_dest"),
        F.col("is_fraud").cast("double").alias("is_fraud"),
        F.col("is_flagged_fraud").cast("double").alias("is_flagged_fraud"),
    )


def filter_by_label(df: DataFrame, label: int, column: str = "is_fraud") -> DataFrame:
    """Rows whose label equals ``label``; any value other than 0 or 1 selects nothing."""
    if label not in (0, 1):
        return df.filter(F.lit(False))
    return df.filter(F.col(column) == label)


def class_counts(clean: DataFrame) -> DataFrame:
    """Normal, fraud and all rows per type plus an ALL row, in one aggregation (rollup)."""
    agg = clean.rollup("txn_type").agg(
        F.count_if(F.col("is_fraud") == 0).alias("normal"),
        F.count_if(F.col("is_fraud") == 1).alias("fraud"),
        F.count(F.lit(1)).alias("rows"),
        F.grouping("txn_type").alias("_total"),
    )
    return agg.select(
        F.when(F.col("_total") == 1, F.lit("ALL")).otherwise(F.col("txn_type")).alias("txn_type"),
        "normal",
        "fraud",
        "rows",
    )


__all__ = [
    "NUMERIC_FEATURES",
    "assemble_labeled_features",
    "class_counts",
    "filter_by_label",
    "numeric_layout",
    "power_transform",
    "raw_feature_columns",
    "select_features",
]
