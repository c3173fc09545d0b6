"""Label vocabulary of the study and the expressions that clean raw label text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label attributes, in the column order of the merged case table.
ATTRIBUTES = [
    "died_within_5_years",
    "msi_status",
    "kras_status",
    "ras_status",
    "nras_status",
    "braf_status",
]

# The outcome column and the five marker columns.
TARGET = "died_within_5_years"
MARKERS = ["msi_status", "kras_status", "ras_status", "nras_status", "braf_status"]

# Attributes whose clean values are integers (0/1); the others stay text.
INTEGER_ATTRIBUTES = ["died_within_5_years", "msi_status"]

# Valid clean values per attribute (after trimming and upper-casing).
# FAIL is a real category of braf_status, not a missing value.
VALID_LABELS = {
    "died_within_5_years": ["0", "1"],
    "msi_status": ["0", "1"],
    "kras_status": ["M", "WT"],
    "ras_status": ["M", "WT"],
    "nras_status": ["M", "WT"],
    "braf_status": ["M", "WT", "FAIL"],
}

# Clean label texts that mean "no value" (SQL null means the same).
MISSING_TOKENS = ["", "NA", "N/A", "NULL"]

# Shards in priority order: when a case has several rows for one attribute,
# the row of the earliest shard wins, then the lowest shard_row_id.
SHARD_ORDER = ["train", "validate", "test"]

# Codes of the clean values inside a packed winner key (0 is "missing").
VALUE_CODES = ["0", "1", "M", "WT", "FAIL"]

# Bit layout of the packed winner key: shard priority, row id, value code.
# Comparing packed keys compares (shard, shard_row_id, value) in that order.
ROW_ID_BITS = 58
CODE_BITS = 3
MAX_ROW_ID = (1 << ROW_ID_BITS) - 1

# ASCII white space and the no-break space.
WHITE_SPACE = " \t\n\x0b\f\r\u00a0"

# Quarantine reasons.
MISSING_CASE_ID = "missing_case_id"
INVALID_LABEL = "invalid_label"


def trimmed(text: Column) -> Column:
    """Without the white space around it."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def clean_text(label: Column) -> Column:
    """Trim surrounding white space and upper-case."""
    return F.upper(trimmed(label))


def is_missing(clean: Column) -> Column:
    """True when a clean label means "no value"."""
    return clean.isNull() | clean.isin(MISSING_TOKENS)


def is_valid(attribute: Column, clean: Column) -> Column:
    """True when ``clean`` is a valid value of ``attribute``; false otherwise."""
    expr = None
    for name, values in VALID_LABELS.items():
        test = (attribute == F.lit(name)) & clean.isin(values)
        expr = test if expr is None else (expr | test)
    return F.coalesce(expr, F.lit(False))


def shard_number(shard: Column) -> Column:
    """Priority of a shard name: 0 for train, 1 for validate, 2 for test."""
    expr = F
    for i, name in enumerate(SHARD_ORDER):
        expr = expr.when(shard == F.lit(name), F.lit(i))
    return expr


def shard_name(shard_no: Column) -> Column:
    expr = F
    for i, name in enumerate(SHARD_ORDER):
        expr = expr.when(shard_no == F.lit(i), F.lit(name))
    return expr


def case_id_missing(case_id: Column) -> Column:
    return case_id.isNull() | (trimmed(case_id) == F.lit(""))


def reject_reason(case_id: Column, attribute: Column, label: Column) -> Column:
    """Why a raw label row must be rejected, or null for a good row."""
    clean = clean_text(label)
    return (F.when(case_id_missing(case_id), F.lit(MISSING_CASE_ID))
            .when(~is_missing(clean) & ~is_valid(attribute, clean), F.lit(INVALID_LABEL)))


def clean_value(label: Column) -> Column:
    """The clean label, or null when it means "no value"."""
    clean = clean_text(label)
    return F.when(~is_missing(clean), clean)


def value_code(value: Column) -> Column:
    """0 for a missing value, else 1 + position in ``VALUE_CODES``."""
    expr = F.when(value.isNull(), F.lit(0))
    for i, v in enumerate(VALUE_CODES):
        expr = expr.when(value == F.lit(v), F.lit(i + 1))
    return expr


def code_value(code: Column) -> Column:
    expr = F
    for i, v in enumerate(VALUE_CODES):
        expr = expr.when(code == F.lit(i + 1), F.lit(v))
    return expr


def packed_key(shard_no: Column, shard_row_id: Column, value: Column) -> Column:
    """One BIGINT ordering rows like (shard_no, shard_row_id, value code), so
    "first good row" is a plain ``min`` with a fixed-width buffer. Fails on a
    row id above ``MAX_ROW_ID``."""
    row_id = F.when((shard_row_id >= 0) & (shard_row_id <= F.lit(MAX_ROW_ID)), shard_row_id) \
        .otherwise(F.raise_error(F.lit(f"shard_row_id outside 0..{MAX_ROW_ID}")).cast("long"))
    return (F.shiftleft(shard_no.cast("long"), ROW_ID_BITS + CODE_BITS)
            + F.shiftleft(row_id.cast("long"), CODE_BITS) + value_code(value).cast("long"))


def key_shard_no(key: Column) -> Column:
    return F.shiftright(key, ROW_ID_BITS + CODE_BITS).cast("int")


def key_row_id(key: Column) -> Column:
    return F.shiftright(key, CODE_BITS).bitwiseAND(F.lit(MAX_ROW_ID))


def key_value(key: Column) -> Column:
    return code_value(key.bitwiseAND(F.lit((1 << CODE_BITS) - 1)))
