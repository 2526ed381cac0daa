"""Declared schemas of the tables the jobs read; nothing is inferred."""

from pyspark.sql import types as T

TRANSFERS = T.StructType(
    [
        T.StructField("txn_id", T.LongType()),
        T.StructField("step", T.IntegerType()),
        T.StructField("txn_type", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("name_orig", T.StringType()),
        T.StructField("old_balance_orig", T.DoubleType()),
        T.StructField("new_balance_orig", T.DoubleType()),
        T.StructField("name_dest", T.StringType()),
        T.StructField("old_balance_dest", T.DoubleType()),
        T.StructField("new_balance_dest", T.DoubleType()),
        T.StructField("is_fraud", T.IntegerType()),
        T.StructField("is_flagged_fraud", T.IntegerType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

FEED_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

PROTO_ROWS = T.StructType(
    [T.StructField("row_id", T.LongType())]
    + [
        T.StructField(c, T.DoubleType())
        for c in (
            "step",
            "amount",
            "name_orig",
            "old_balance_orig",
            "new_balance_orig",
            "name_dest",
            "old_balance_dest",
            "new_balance_dest",
            "is_fraud",
            "is_flagged_fraud",
        )
    ]
)

TXN_TYPES = T.StructType(
    [T.StructField("type_code", T.IntegerType()), T.StructField("type_name", T.StringType())]
)

RUN_CONFIGS = T.StructType(
    [
        T.StructField("config_id", T.IntegerType()),
        T.StructField("label", T.StringType()),
        T.StructField("txn_types", T.ArrayType(T.StringType())),
        T.StructField("skip_features", T.ArrayType(T.IntegerType())),
        T.StructField("train_normal_pct", T.IntegerType()),
        T.StructField("train_fraud_pct", T.IntegerType()),
        T.StructField("cross_normal_pct", T.IntegerType()),
        T.StructField("cross_fraud_pct", T.IntegerType()),
        T.StructField("test_normal_pct", T.IntegerType()),
        T.StructField("test_fraud_pct", T.IntegerType()),
        T.StructField("runs", T.IntegerType()),
        T.StructField("gaussian_powers", T.BooleanType()),
        T.StructField("backend", T.StringType()),
        T.StructField("split_salt", T.LongType()),
    ]
)

# Parsed transaction record as the CSV feed delivers it (no id, no times).
FEED_RECORD_FIELDS = [
    ("step", T.IntegerType()),
    ("txn_type", T.StringType()),
    ("amount", T.DoubleType()),
    ("name_orig", T.StringType()),
    ("old_balance_orig", T.DoubleType()),
    ("new_balance_orig", T.DoubleType()),
    ("name_dest", T.StringType()),
    ("old_balance_dest", T.DoubleType()),
    ("new_balance_dest", T.DoubleType()),
    ("is_fraud", T.IntegerType()),
    ("is_flagged_fraud", T.IntegerType()),
]

TABLE_SCHEMAS = {
    "transfers": TRANSFERS,
    "feed_lines": FEED_LINES,
    "proto_rows": PROTO_ROWS,
    "txn_types": TXN_TYPES,
    "run_configs": RUN_CONFIGS,
}
