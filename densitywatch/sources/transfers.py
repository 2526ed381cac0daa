"""Validation, quarantine and de-duplication of delivered transaction records.

Records may be delivered more than once; copies share a ``txn_id`` and all
values, so validity can be judged before de-duplicating, and de-duplication
can run on just the columns a job needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from densitywatch.functions.codes import RECORD_TYPES, TYPE_CODES, clean_type, is_account, type_code

AMOUNT_COLUMNS = ["amount", "old_balance_orig", "new_balance_orig", "old_balance_dest", "new_balance_dest"]
TRANSFER_COLUMNS = [
    "txn_id",
    "step",
    "txn_type",
    "amount",
    "name_orig",
    "old_balance_orig",
    "new_balance_orig",
    "name_dest",
    "old_balance_dest",
    "new_balance_dest",
    "is_fraud",
    "is_flagged_fraud",
    "ts",
    "loaded_at",
]

# Validation rules in the order they are checked; a record's reason is the first it breaks.
REASONS = ["type", "label", "missing", "negative", "account"]


def rejection_reason() -> Column:
    """The first rule a raw transfer breaks, or null when the record is valid."""
    t = clean_type("txn_type")
    missing = F.lit(False)
    negative = F.lit(False)
    for c in AMOUNT_COLUMNS:
        missing = missing | F.col(c).isNull() | F.isnan(F.col(c))
        negative = negative | (F.col(c) < 0)
    account_ok = F.coalesce(is_account("name_orig") & is_account("name_dest"), F.lit(False))
    return (
        F.when(t.isNull() | ~t.isin(RECORD_TYPES), F.lit("type"))
        .when(F.col("is_fraud").isNull() | ~F.col("is_fraud").isin(0, 1), F.lit("label"))
        .when(missing, F.lit("missing"))
        .when(negative, F.lit("negative"))
        .when(~account_ok, F.lit("account"))
    )


def with_reason(transfers: DataFrame) -> DataFrame:
    return transfers.withColumn("reason", rejection_reason())


def valid_rows(transfers: DataFrame) -> DataFrame:
    """Valid raw records with ``txn_type`` cleaned; copies are still present."""
    return transfers.filter(rejection_reason().isNull()).withColumn("txn_type", clean_type("txn_type"))


def clean_transfers(transfers: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per valid ``txn_id`` with the type cleaned and other values unchanged.

    ``columns`` narrows the output (``txn_id`` is always kept) before copies
    are dropped, so the de-duplicating shuffle moves only what the caller uses.
    Copies are equal in every column, so the shuffle is a hash aggregation with a map-side part,
    which removes most copies before any data moves.
    """
    cols = TRANSFER_COLUMNS if columns is None else ["txn_id"] + [c for c in columns if c != "txn_id"]
    return valid_rows(transfers).select(*cols).distinct()


def clean_type_codes(transfers: DataFrame, columns: list[str] = ()) -> DataFrame:
    """``txn_id``, the type code, ``is_fraud`` and ``columns`` of each valid record, one row per id.

    The type travels as its integer code, so with numeric ``columns`` the
    de-duplication is a hash aggregation with fixed-width buffers; use
    :func:`type_name` to turn the code back into the name.
    """
    return (
        valid_rows(transfers)
        .select("txn_id", type_code("txn_type").alias("type_code"), "is_fraud", *columns)
        .dropDuplicates(["txn_id"])
    )


def type_name(code: Column | str) -> Column:
    """The record type name of a type code."""
    c = F.col(code) if isinstance(code, str) else code
    pairs = []
    for t in RECORD_TYPES:
        pairs += [F.lit(TYPE_CODES[t]), F.lit(t)]
    return F.create_map(*pairs)[c]


def validate_transfers(transfers: DataFrame) -> DataFrame:
    """One row per invalid ``txn_id`` with the first rule its record breaks (``txn_id``, ``reason``).

    Copies of a record share every value and so their reason; a distinct
    over the two columns (grouping keys only, hash aggregated) keeps one.
    """
    return with_reason(transfers).filter(F.col("reason").isNotNull()).select("txn_id", "reason").distinct()


def typed_rows(clean: DataFrame, types: list[str]) -> DataFrame:
    """Clean rows whose type is in ``types`` (exact names); a list holding ALL keeps every row."""
    if "ALL" in types:
        return clean
    return clean.filter(F.col("txn_type").isin(list(types)))
