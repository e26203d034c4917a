"""The source table's insert path: generated keys, default time and table rules.

``fill_generated_columns`` reproduces an auto-increment key: rows are taken in
arrival order with a counter starting at the table's greatest key; a row with
its own key raises the counter to it, a keyless row takes counter + 1. In
closed form the key of keyless row i is ``N(i) + max(K_j - N(j))`` over the
start and the keyed rows j before i, where N counts keyless rows. Both running
values come from one ordered pass per bucket of arrival numbers; a small
summary, one row per bucket, carries them from bucket to bucket.

``check_constraints`` lists every violated rule per row: nulls in required
columns, text over its length limit and duplicate keys (against the stored
table or an earlier incoming row).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changelake.operators.ordered import ROWS_PER_BUCKET, with_bucket
from changelake.spec import TableSpec


def fill_generated_columns(incoming: DataFrame, spec: TableSpec, order_by: str, last_key: int, now: datetime) -> DataFrame:
    """Fill null keys the way an auto-increment column does and, where rows come without an ordering time, stamp `now`.

    An ordering time that the rows bring stays as it is, nulls included: a default fills an omitted column only.
    """
    key = spec.key
    keyless = F.col(key).isNull()
    so_far = Window.partitionBy("_bucket").orderBy(order_by).rowsBetween(Window.unboundedPreceding, 0)
    # Within the bucket: _n counts keyless rows, _best is the greatest K_j - N(j).
    scanned = with_bucket(incoming, order_by, ROWS_PER_BUCKET).withColumn("_n", F.count_if(keyless).over(so_far))
    scanned = scanned.withColumn("_best", F.max(F.col(key).cast("bigint") - F.col("_n")).over(so_far))

    # What earlier buckets add: _before keyless rows, and _floor, their greatest K_j - N(j) over all rows.
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = scanned.groupBy("_bucket").agg(F.max("_n").alias("_count"), F.max("_best").alias("_top"))
    carry = carry.withColumn("_before", F.coalesce(F.sum("_count").over(earlier), F.lit(0)))
    carry = carry.withColumn("_floor", F.max(F.col("_top") - F.col("_before")).over(earlier)).drop("_count", "_top")
    scanned = scanned.join(carry, "_bucket")
    best = F.greatest(F.lit(last_key).cast("bigint"), F.col("_floor"), F.col("_best") - F.col("_before"))
    generated = F.when(keyless, F.col("_n") + F.col("_before") + best).otherwise(F.col(key).cast("bigint"))
    out = scanned.withColumn(key, generated).select(*incoming.columns)
    if spec.ordering in incoming.columns:
        return out
    return out.withColumn(spec.ordering, F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz"))


def check_constraints(rows: DataFrame, spec: TableSpec, order_by: str, existing: DataFrame) -> DataFrame:
    """Add ``violations``: codes of every broken rule, in a fixed order (empty when none).

    Codes: ``null_<col>`` per required non-key column, ``<col>_too_long`` for text
    over its limit (counted in Unicode code points), and ``duplicate_key``
    when the key is already stored or an earlier row (by ``order_by``) has it.
    Each key's first row is found with a grouped minimum and marked by a join on key and
    order, so the rows of a key that is repeated very often spread over all tasks.
    """
    key = spec.key
    first = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(order_by).alias(order_by))
    stored = existing.select(F.col(key).cast("bigint").alias(key)).distinct().withColumn("_stored", F.lit(True))
    first = first.join(stored, key, "left").select(key, order_by, F.col("_stored").isNotNull().alias("_taken"))
    j = rows.join(first, [key, order_by], "left")
    codes = []
    for f in spec.fields:
        if f.required and f.name != key:
            codes.append(F.when(F.col(f.name).isNull(), F.lit(f"null_{f.name}")))
    for f in spec.fields:
        if f.max_length is not None:
            codes.append(F.when(F.char_length(f.name) > f.max_length, F.lit(f"{f.name}_too_long")))
    dup = F.col(key).isNotNull() & F.coalesce("_taken", F.lit(True))
    codes.append(F.when(dup, F.lit("duplicate_key")))
    return j.withColumn("violations", F.array_compact(F.array(*codes))).select(*rows.columns, "violations")
