"""Jobs over the company ledger, the property tier history and pricing decisions.

The ledger is not part of the warehouse folders: a deployment that lands it calls
the functions with its own readers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayledger.functions.money import is_live
from stayledger.sources.tables import Tables

#: A block of days holds BLOCK blocks of the level below; the largest ones reach beyond the year 9999.
BLOCK, LEVELS = 8, 8


def company_pnl_monthly(pnl: DataFrame, accounts: DataFrame) -> DataFrame:
    """Ledger by entity, year, month, management category and account class.

    revenue is credit minus debit on REVENUE accounts and expense is debit
    minus credit on EXPENSE accounts (NULL when the group has none); balance
    sums the balances.  The chart of accounts is a small dimension, so the
    join is a broadcast and the aggregation partial.
    """
    acc = accounts.select("account_code", "account_type", "management_category", "account_class")
    j = pnl.join(acc, "account_code")
    return j.groupBy("entity_id", "year", "month", "management_category", "account_class").agg(
        F.sum(F.when(F.col("account_type") == "REVENUE", F.col("movement_credit") - F.col("movement_debit"))).alias("revenue"),
        F.sum(F.when(F.col("account_type") == "EXPENSE", F.col("movement_debit") - F.col("movement_credit"))).alias("expense"),
        F.sum("balance").alias("balance"),
    )


def as_of_interval(facts: DataFrame, fact_key: str, fact_date: str, dim: DataFrame, dim_key: str,
                   value_cols: list[str], id_col: str = "id") -> DataFrame:
    """For each fact, the dimension row in force on its date: from <= date <= to (NULL `to`
    is open), latest start wins, then greatest id.  Facts without one get NULLs."""
    d = dim.select(F.col(dim_key).alias("_dk"), F.col("effective_from").alias("_from"),
                   F.col("effective_to").alias("_to"), F.col(id_col).alias("_did"), *value_cols)
    cond = (
        (facts[fact_key] == d["_dk"])
        & (d["_from"] <= facts[fact_date])
        & (d["_to"].isNull() | (facts[fact_date] <= d["_to"]))
    )
    keys = [c for c in facts.columns]
    j = facts.join(d, cond, "left")
    best = j.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.when(F.col("_did").isNotNull(), F.struct("_from", "_did"))).alias("_v")
    )
    return best.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def tier_as_of(cur: DataFrame, tier_history: DataFrame) -> DataFrame:
    """The tier in force for each stay's property at check-in (both ends inclusive)."""
    stays = cur.select("reservation_id", "property_id", "checkin_date")
    return as_of_interval(stays, "property_id", "checkin_date", tier_history, "property_id", ["tier"])


def day_number(date: Column) -> Column:
    return F.datediff(date, F.lit("0001-01-01").cast("date"))


def every_stay() -> Column:
    return F.struct(F.lit(-1).alias("level"), F.lit(0).cast("bigint").alias("block"))


def blocks_of_day(day: Column) -> Column:
    """The block of each level that holds the day, and one block of all stays."""
    levels = [F.struct(F.lit(n).alias("level"), F.floor(day / BLOCK**n).alias("block")) for n in range(LEVELS)]
    return F.when(day.isNull(), F.array(every_stay())).otherwise(F.array(every_stay(), *levels))


def blocks_of_range(first: Column, last: Column) -> Column:
    """The fewest blocks that cover the days from `first` to `last` exactly; with both open, the block of all stays."""
    low, end = F.coalesce(day_number(first), F.lit(0)), F.coalesce(day_number(last) + 1, F.lit(BLOCK**LEVELS))

    def between(start: Column, stop: Column, level: int) -> Column:
        numbers = F.when(start < stop, F.sequence(start, stop - 1)).otherwise(F.array().cast("array<bigint>"))
        return F.transform(numbers, lambda n: F.struct(F.lit(level).alias("level"), n.alias("block")))

    parts = []
    for level in range(LEVELS):
        start, stop = F.ceil(low / BLOCK**level), F.floor(end / BLOCK**level)
        if level + 1 < LEVELS:  # what larger blocks cover is left to them
            inner = F.least(stop, F.ceil(low / BLOCK ** (level + 1)) * BLOCK)
            outer = F.greatest(inner, F.floor(end / BLOCK ** (level + 1)) * BLOCK)
            parts += [between(start, inner, level), between(outer, stop, level)]
        else:
            parts.append(between(start, stop, level))
    return F.when(first.isNull() & last.isNull(), F.array(every_stay())).otherwise(F.concat(*parts))


def pricing_outcomes(decisions: DataFrame, cur: DataFrame, measured_at: dt.datetime) -> DataFrame:
    """Per pricing decision: live stays of its property booked after the decision and by
    `measured_at`, with check-in inside the decision's date range (open ends unbounded).

    A busy property has too many decisions and stays to pair them.  Days are grouped into
    blocks of several sizes; a decision reads, from each block that its range is made of,
    the running totals of the stays booked after it.
    """
    m = F.lit(measured_at).cast("timestamp")
    live = cur.filter(is_live(F.col("status")) & (F.col("booked_at") <= m) & F.col("property_id").isNotNull()).select(
        "property_id", F.explode(blocks_of_day(day_number(F.col("checkin_date")))).alias("place"), F.col("booked_at").alias("at"),
        F.lit(False).alias("asks"), F.lit(None).cast(decisions.schema["id"].dataType).alias("id"), F.lit(1).alias("stays"), "gross_total",
    )
    asked = decisions.filter(F.col("property_id").isNotNull() & F.col("decision_at").isNotNull()).select(
        "property_id", F.explode(blocks_of_range(F.col("date_range_from"), F.col("date_range_to"))).alias("place"),
        F.col("decision_at").alias("at"), F.lit(True).alias("asks"), "id", F.lit(0).alias("stays"),
        F.lit(None).cast(cur.schema["gross_total"].dataType).alias("gross_total"),
    )
    later = Window.partitionBy("property_id", "place").orderBy(F.desc("at"), F.desc("asks")).rowsBetween(Window.unboundedPreceding, 0)
    found = live.unionByName(asked).select(
        "asks", "id", F.sum("stays").over(later).alias("stays"), F.sum("gross_total").over(later).alias("gross")
    ).filter("asks").drop("asks")
    none = decisions.select("id", F.lit(0).cast("bigint").alias("stays"), F.lit(None).cast(found.schema["gross"].dataType).alias("gross"))
    return none.unionByName(found).groupBy("id").agg(
        F.sum("stays").cast("int").alias("reservations_after_decision"),
        F.coalesce(F.sum("gross"), F.lit(0)).cast("decimal(18,2)").alias("revenue_after_decision"),
    ).select(F.col("id").alias("decision_id"), "reservations_after_decision", "revenue_after_decision",
             m.alias("outcome_measured_at"))


def run_tier_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tier of each stay's property at check-in, from the tier history."""
    t = Tables(spark, base_dir)
    return tier_as_of(t.current, t.property_tier_history)


def run_pricing_outcomes(spark: SparkSession, base_dir: str, measured_at: dt.datetime = dt.datetime(2026, 4, 28)) -> DataFrame:
    """What every logged pricing decision brought in by `measured_at`."""
    t = Tables(spark, base_dir)
    return pricing_outcomes(t.pricing_decisions, t.current, measured_at)
