"""Exact order statistics without gathering a group into one task.

Spark's exact `percentile` keeps every distinct value of a group in one
aggregation buffer, so a large group (the all-countries row, or a country
holding a third of the stays) would land whole on one reducer.  Here the median
is found in two passes: a histogram of unit-wide buckets locates the bucket
holding the middle positions, then only that bucket's distinct values are
ranked, weighted by their counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_median(df: DataFrame, group: str, value: str, bucket_width: float = 1.0) -> DataFrame:
    """Linearly interpolated median of `value` per `group` (as `percentile(value, 0.5)`).

    Returns columns (group, median).  Groups whose values are all NULL are absent.
    """
    v = df.select(F.col(group).alias("_g"), F.col(value).cast("double").alias("_v")).filter(
        F.col("_v").isNotNull()
    )
    v = v.withColumn("_b", F.floor(F.col("_v") / F.lit(bucket_width)))
    hist = v.groupBy("_g", "_b").agg(F.count(F.lit(1)).alias("_nb"))
    running = Window.partitionBy("_g").orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("_cum", F.sum("_nb").over(running)).withColumn(
        "_n", F.sum("_nb").over(Window.partitionBy("_g"))
    )
    start = F.col("_cum") - F.col("_nb")
    lo = F.floor((F.col("_n") - 1) / 2)
    hi = F.ceil((F.col("_n") - 1) / 2)

    def in_bucket(pos):
        return (pos >= start) & (pos < F.col("_cum"))

    targets = hist.select(
        "_g",
        "_b",
        F.when(in_bucket(lo), lo - start).alias("_lo_at"),
        F.when(in_bucket(hi), hi - start).alias("_hi_at"),
    ).filter(F.col("_lo_at").isNotNull() | F.col("_hi_at").isNotNull())
    # At most two buckets per group qualify, so the target list is as small as the
    # group list; adaptive execution broadcasts it once its measured size allows.
    # Inside a target bucket rows collapse to (value, count) before ranking, so
    # repeated values never pile up in one task: the window sees one row per
    # distinct value.
    picked = v.join(targets, ["_g", "_b"], "inner")
    vals = picked.groupBy("_g", "_b", "_lo_at", "_hi_at", "_v").agg(F.count(F.lit(1)).alias("_c"))
    upto = Window.partitionBy("_g", "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    vals = vals.withColumn("_end", F.sum("_c").over(upto)).withColumn("_start", F.col("_end") - F.col("_c"))

    def holds(pos):
        return (pos >= F.col("_start")) & (pos < F.col("_end"))

    return vals.groupBy("_g").agg(
        F.max(F.when(holds(F.col("_lo_at")), F.col("_v"))).alias("_vlo"),
        F.max(F.when(holds(F.col("_hi_at")), F.col("_v"))).alias("_vhi"),
    ).select(F.col("_g").alias(group), ((F.col("_vlo") + F.col("_vhi")) / 2).alias("median"))
