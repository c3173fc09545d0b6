"""Merge per-attribute label rows into one wide case table.

Raw label rows carry ``(attribute, shard, shard_row_id, case_id, label)``.
For every ``(attribute, case_id)`` the first good row wins, ordered by shard
(train, validate, test) then ``shard_row_id``; a missing value wins when it
comes first. Bad rows (no case id, or a label that is neither missing nor
valid) are quarantined and never win.

Scale notes. The winner of a key is the minimum of one BIGINT packing
(shard, shard_row_id, value code): a hash aggregate with a fixed-width buffer
that Spark combines map-side, so a hot key (one control case holds a tenth of
all rows) is reduced to one row per map task before the shuffle, and exact
copies need no separate de-duplication. The six-way full
outer merge on ``case_id`` is expressed as one ``groupBy(case_id)`` with one
conditional winner per attribute: the same result as chained full outer
joins, with one shuffle instead of six.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prognos.functions import labels as L

# Columns of the public case table, in order.
COHORT_COLUMNS = ["case_id"] + L.ATTRIBUTES


def source_column(attribute: str) -> str:
    """Name of the provenance column kept for one attribute."""
    return f"_src_{attribute}"


def tag_label_rows(shards: DataFrame) -> DataFrame:
    """Add ``reason`` (null for good rows), ``value`` (clean label or null)
    and ``shard_no`` (shard priority) to raw label rows."""
    return shards.withColumns({
        "reason": L.reject_reason(F.col("case_id"), F.col("attribute"), F.col("label")),
        "value": L.clean_value(F.col("label")),
        "shard_no": L.shard_number(F.col("shard")),
    })


def good_rows(tagged: DataFrame) -> DataFrame:
    """Only the rows the merge may use."""
    return tagged.where(F.col("reason").isNull())


def quarantine_rows(tagged: DataFrame) -> DataFrame:
    """One row per distinct bad label row, raw text kept, with its reason.

    Copies share ``shard_row_id``, so de-duplicating on it keeps one of each;
    only the (small) set of bad rows is shuffled.
    """
    return (tagged.where(F.col("reason").isNotNull())
            .select("shard_row_id", "attribute", "shard", "case_id", "label", "reason")
            .dropDuplicates(["shard_row_id"]))


def _winner() -> Column:
    """The packed key whose minimum picks a key's first good row."""
    return L.packed_key(F.col("shard_no"), F.col("shard_row_id"), F.col("value"))


def kept_labels(tagged: DataFrame) -> DataFrame:
    """Long form: the kept clean value of each ``(attribute, case_id)``.

    Columns: attribute, case_id, value, shard, shard_row_id.
    """
    won = (good_rows(tagged)
           .groupBy("attribute", "case_id")
           .agg(F.min(_winner()).alias("w")))
    return won.select(
        "attribute", "case_id",
        L.key_value(F.col("w")).alias("value"),
        L.shard_name(L.key_shard_no(F.col("w"))).alias("shard"),
        L.key_row_id(F.col("w")).alias("shard_row_id"),
    )


def label_conflicts(tagged: DataFrame) -> DataFrame:
    """Keys whose distinct good rows disagree, with the value the merge keeps.

    ``n_rows`` counts distinct good rows, ``n_values`` distinct clean values
    (missing counts as one value), ``kept`` the winning value.
    Two values of one key show in the extremes of its value codes, a small hash
    aggregate. Row ids are told apart only for the keys found there, by
    ``(attribute, case_id, value)`` and then by ``(attribute, case_id)``.
    """
    good, code = good_rows(tagged), L.value_code(F.col("value"))
    disagreeing = (good.groupBy("attribute", "case_id")
                   .agg(F.min(code).alias("least"), F.max(code).alias("most"))
                   .where("least < most").select("attribute", "case_id"))
    good = good.join(disagreeing, ["attribute", "case_id"], "left_semi")
    per_value = (good
                 .groupBy("attribute", "case_id", "value")
                 .agg(F.count_distinct("shard_row_id").alias("n_rows"),
                      F.min(_winner()).alias("w")))
    per_key = (per_value
               .groupBy("attribute", "case_id")
               .agg(F.sum("n_rows").cast("bigint").alias("n_rows"),
                    F.count(F.lit(1)).cast("bigint").alias("n_values"),
                    F.min("w").alias("w")))
    return (per_key.where(F.col("n_values") >= 2)
            .select("attribute", "case_id", "n_rows", "n_values",
                    L.key_value(F.col("w")).alias("kept")))


def merge_wide(good: DataFrame) -> DataFrame:
    """One row per case id with, per attribute, the packed key of the winning
    row in ``_src_<attribute>`` (shard, row id and value); null when the case
    has no good row for that attribute."""
    aggs = [
        F.min(F.when(F.col("attribute") == F.lit(a), _winner())).alias(source_column(a))
        for a in L.ATTRIBUTES
    ]
    return good.groupBy("case_id").agg(*aggs)


def public_cohort(wide: DataFrame) -> DataFrame:
    """The case table users see: clean values with integer outcome and MSI."""
    cols = [F.col("case_id")]
    for a in L.ATTRIBUTES:
        value = L.key_value(F.col(source_column(a)))
        if a in L.INTEGER_ATTRIBUTES:
            value = value.cast("int")
        cols.append(value.alias(a))
    return wide.select(*cols)


def merge_cohort(shards: DataFrame) -> DataFrame:
    """Raw label rows to the public case table (unsorted)."""
    return public_cohort(merge_wide(good_rows(tag_label_rows(shards))))


def upsert_wide(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch's wide winners into a stored wide table.

    Both sides carry packed provenance keys. Per attribute the earlier row (by
    shard, then ``shard_row_id``) wins, so applying a batch twice, or batches
    in any order, gives the same table as one merge over all rows.
    """
    s, b = stored.alias("s"), batch.alias("b")
    joined = s.join(b, F.col("s.case_id") == F.col("b.case_id"), "full")
    cols = [F.coalesce(F.col("s.case_id"), F.col("b.case_id")).alias("case_id")]
    for a in L.ATTRIBUTES:
        c = source_column(a)
        cols.append(F.least(F.col(f"s.{c}"), F.col(f"b.{c}")).alias(c))
    return joined.select(*cols)


def sorted_cohort(cohort: DataFrame) -> DataFrame:
    """Ascending by case id, compared as UTF-8 bytes (T1 < T10 < T2)."""
    return cohort.orderBy(F.col("case_id").asc())


def build_report(cohort: DataFrame) -> dict:
    """Shape, missing counts and outcome distribution of a built table, as the
    build job prints them. Two small aggregates over the table."""
    counts = cohort.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in cohort.columns],
    ).first().asDict()
    n_rows = counts.pop("n_rows")
    outcome = {row[0]: row[1] for row in
               cohort.groupBy(L.TARGET).count().collect()}
    return {"shape": (n_rows, len(cohort.columns)), "null_counts": counts,
            "outcome_counts": outcome}
