"""Data-quality checks: the master schema's rules as one violations job.

A relational database enforces these rules on write; Parquet does not, so
they run as a job after each load.  Every rule is a filter, an anti join or a
grouped count producing (table_name, rule, record_id) rows, and the rules are
unioned into one result, so one pass reports everything at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.sources.tables import Tables

STATE_STATUSES = ("PENDING", "CONFIRMED", "CANCELLED", "COMPLETED", "NO_SHOW")
SHARE_TOLERANCE = "0.0001"


def _violations(df: DataFrame, table: str, rule: str, cond: Column | None = None, key: str = "id") -> DataFrame:
    d = df if cond is None else df.filter(cond)
    return d.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.col(key).cast("string").alias("record_id"))


def check_constraints(
    reservations: DataFrame,
    states: DataFrame,
    properties: DataFrame,
    contracts: DataFrame,
    budget_lines: DataFrame,
    cleanings: DataFrame,
) -> DataFrame:
    """Every (table, rule, record) that breaks a master-schema rule; NULLs pass domain rules."""
    prop_ids = properties.select(F.col("id").alias("_pid"))
    res_ids = reservations.select(F.col("id").alias("_rid"))
    parts = [
        _violations(states, "reservation_states", "status_domain", ~F.col("status").isin(*STATE_STATUSES)),
        _violations(states, "reservation_states", "date_order", F.col("checkout_date") <= F.col("checkin_date")),
        _violations(
            states.join(res_ids, states["reservation_id"] == res_ids["_rid"], "left_anti"),
            "reservation_states",
            "orphan",
        ),
    ]
    open_counts = states.filter(F.col("effective_to").isNull()).groupBy("reservation_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    one_open = reservations.join(open_counts, reservations["id"] == open_counts["reservation_id"], "left")
    parts.append(
        _violations(one_open, "reservations", "one_open_state", F.coalesce(F.col("_n"), F.lit(0)) != 1, key="id")
    )
    dup_keys = (
        reservations.groupBy("source_system", "source_id").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    )
    parts.append(
        _violations(reservations.join(dup_keys, ["source_system", "source_id"], "left_semi"), "reservations", "source_key")
    )
    parts.append(
        _violations(
            reservations.filter(F.col("property_id").isNotNull()).join(
                prop_ids, reservations["property_id"] == prop_ids["_pid"], "left_anti"
            ),
            "reservations",
            "property_ref",
        )
    )
    share = F.abs(F.col("pa_commission_pct") + F.col("owner_commission_pct") - F.lit(1)) > F.lit(SHARE_TOLERANCE).cast(
        "decimal(5,4)"
    )
    parts.append(_violations(contracts, "owner_contracts", "share_sum", share))
    parts.append(_violations(budget_lines, "budget_lines_property", "month_range", ~F.col("month").between(1, 12)))
    parts.append(
        _violations(
            budget_lines,
            "budget_lines_property",
            "no_target",
            F.col("property_id").isNull() & F.col("placeholder_label").isNull(),
        )
    )
    parts.append(
        _violations(
            cleanings.filter(F.col("property_id").isNotNull()).join(
                prop_ids, cleanings["property_id"] == prop_ids["_pid"], "left_anti"
            ),
            "cleanings",
            "property_ref",
        )
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def run_check_constraints(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return check_constraints(
        t.reservations, t.reservation_states, t.properties, t.owner_contracts, t.budget_lines_property, t.cleanings
    )


CHECK_CONSTRAINTS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'reservation_states' AS table_name, 'status_domain' AS rule, CAST(id AS VARCHAR) AS record_id FROM reservation_states
   WHERE status NOT IN ('PENDING','CONFIRMED','CANCELLED','COMPLETED','NO_SHOW')
  UNION ALL SELECT 'reservation_states', 'date_order', CAST(id AS VARCHAR) FROM reservation_states WHERE checkout_date <= checkin_date
  UNION ALL SELECT 'reservation_states', 'orphan', CAST(id AS VARCHAR) FROM reservation_states s
   WHERE NOT EXISTS (SELECT 1 FROM reservations r WHERE r.id = s.reservation_id)
  UNION ALL SELECT 'reservations', 'one_open_state', r.id FROM reservations r
   WHERE (SELECT count(*) FROM reservation_states s WHERE s.reservation_id = r.id AND s.effective_to IS NULL) <> 1
  UNION ALL SELECT 'reservations', 'source_key', r.id FROM reservations r
   WHERE (SELECT count(*) FROM reservations x WHERE x.source_system = r.source_system AND x.source_id = r.source_id) > 1
  UNION ALL SELECT 'reservations', 'property_ref', r.id FROM reservations r
   WHERE r.property_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM properties p WHERE p.id = r.property_id)
  UNION ALL SELECT 'owner_contracts', 'share_sum', id FROM owner_contracts
   WHERE abs(pa_commission_pct + owner_commission_pct - 1) > 0.0001
  UNION ALL SELECT 'budget_lines_property', 'month_range', CAST(id AS VARCHAR) FROM budget_lines_property WHERE month NOT BETWEEN 1 AND 12
  UNION ALL SELECT 'budget_lines_property', 'no_target', CAST(id AS VARCHAR) FROM budget_lines_property
   WHERE property_id IS NULL AND placeholder_label IS NULL
  UNION ALL SELECT 'cleanings', 'property_ref', CAST(id AS VARCHAR) FROM cleanings c
   WHERE c.property_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM properties p WHERE p.id = c.property_id)
) v
"""
