"""Column expressions that turn transaction text fields into numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Transaction type names and their numeric codes; ALL (0) is the wildcard of a
# type list, never the type of a record.
TYPE_CODES = {"ALL": 0, "PAYMENT": 1, "TRANSFER": 2, "CASH_OUT": 3, "DEBIT": 4, "CASH_IN": 5}
RECORD_TYPES = ["PAYMENT", "TRANSFER", "CASH_OUT", "DEBIT", "CASH_IN"]

# An account name: C (customer) or M (merchant) followed by ASCII digits.
ACCOUNT_PATTERN = r"^[CM][0-9]+\z"


# ASCII white space removed around type names: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"


def clean_type(col: Column | str) -> Column:
    """Type name with surrounding white space removed, upper-cased."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.btrim(c, F.lit(WHITE_SPACE)))


def type_code(col: Column | str, strict: bool = False) -> Column:
    """Numeric code of a cleaned record type name; null for ALL, null and unknown names.

    With ``strict`` an unknown or missing name fails the job, as a loader that
    trusts its input would.
    """
    name = clean_type(col)
    pairs = []
    for t in RECORD_TYPES:
        pairs += [F.lit(t), F.lit(TYPE_CODES[t])]
    code = F.try_element_at(F.create_map(*pairs), name)
    if strict:
        code = F.when(code.isNotNull(), code).otherwise(
            F.raise_error(F.concat(F.lit("unknown transaction type: "), F.coalesce(name, F.lit("null"))))
        )
    return code.cast("int")


def is_account(col: Column | str) -> Column:
    """True when the text is C or M followed by digits only (null for null)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(ACCOUNT_PATTERN)


def account_code(col: Column | str) -> Column:
    """Account name as a number: the leading C becomes 1 and M becomes 2 (C101 -> 1101.0)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(c, "CM", "12").cast("double")
