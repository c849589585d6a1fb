"""Keyed merge of incoming rows into a table, with a rule per column.

Plain Parquet has no MERGE, so an upsert returns the merged table as a new
DataFrame (written to a new location by the caller) together with what
happened to each key.  The incoming side is first reduced to one row per key
(`max_by` on its input order, a partial aggregate), then full-outer-joined
with the target on the key, so each key is decided once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Column rules: overwrite with the new value; keep the old one unless it is NULL;
# take the new one unless it is NULL; the smaller of the two; boolean OR.
OVERWRITE = "overwrite"
KEEP_OLD = "keep_old"
TAKE_NEW = "take_new"
LEAST = "least"
ANY = "or"


def _rule(rule: str, old: Column, new: Column) -> Column:
    if rule == OVERWRITE:
        return new
    if rule == KEEP_OLD:
        return F.coalesce(old, new)
    if rule == TAKE_NEW:
        return F.coalesce(new, old)
    if rule == LEAST:
        return F.least(old, new)
    if rule == ANY:
        return F.coalesce(old, F.lit(False)) | F.coalesce(new, F.lit(False))
    raise ValueError(f"unknown rule {rule!r}")


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: list[str],
    rules: dict[str, str],
    order: str | None = None,
    stamp: str | None = "updated_at",
    now=None,
) -> tuple[DataFrame, DataFrame]:
    """(merged table, per-key outcome) after merging `source` into `target` on `keys`.

    Columns not named in `rules` keep the target's value (or the source's for a
    new key).  `order` names a source column giving input order; the last row
    per key wins.  Updated and inserted rows get `stamp` set to `now`.
    Outcomes are `inserted`, `updated` (some ruled column changed) or
    `unchanged`.
    """
    cols = [c for c in source.columns if c not in keys]
    if order is not None:
        src = source.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col(order)).alias("_s")).select(*keys, "_s.*")
    else:
        src = source.dropDuplicates(keys)
    s = src.select(*keys, *[F.col(c).alias(f"_n_{c}") for c in cols], F.lit(True).alias("_in_s"))
    t = target.withColumn("_in_t", F.lit(True))
    j = t.join(s, keys, "full_outer")
    is_new = F.col("_in_t").isNull()
    out = j
    changed = F.lit(False)
    for c in target.columns:
        if c in keys:
            continue
        if c in cols:
            ruled = _rule(rules[c], F.col(c), F.col(f"_n_{c}")) if c in rules else F.col(c)
            merged = F.when(is_new, F.col(f"_n_{c}")).when(F.col("_in_s").isNull(), F.col(c)).otherwise(ruled)
            changed = changed | (F.col("_in_s").isNotNull() & ~is_new & ~merged.eqNullSafe(F.col(c)))
            out = out.withColumn(f"_m_{c}", merged)
        else:
            out = out.withColumn(f"_m_{c}", F.col(c))
    outcome = F.when(is_new, "inserted").when(F.col("_in_s").isNull(), None).when(changed, "updated").otherwise("unchanged")
    out = out.withColumn("_outcome", outcome)
    if stamp is not None and stamp in target.columns and now is not None:
        out = out.withColumn(
            f"_m_{stamp}",
            F.when(F.col("_outcome").isin("inserted", "updated"), F.lit(now).cast("timestamp")).otherwise(F.col(f"_m_{stamp}")),
        )
    merged = out.select(*[F.col(k) for k in keys], *[F.col(f"_m_{c}").alias(c) for c in target.columns if c not in keys])
    merged = merged.select(*target.columns)
    outcomes = out.filter(F.col("_outcome").isNotNull()).select(*keys, F.col("_outcome").alias("outcome"))
    return merged, outcomes
