"""Analytical views over current stays: the manager's standing revenue questions.

Each view is a DataFrame function over current stays and dimensions, plus a
`run_*` entry that reads the tables from a warehouse folder.  Aggregation
happens before any dimension join, so joins never fan out and the hot
property is combined map-side rather than shuffled row by row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.functions.money import to_money, zero_if_null
from stayledger.operators.current import CURRENT_STAYS_FULL_SQL, current_stays, live
from stayledger.plans import sqltext as q
from stayledger.sources.tables import Tables

DEFAULT_AS_OF = dt.date(2026, 4, 28)


def _as_of(value) -> dt.date:
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, str):
        return dt.date.fromisoformat(value)
    return value


def lead_time_days(checkin_date, booked_at):
    """Fractional days from the booking time to check-in midnight UTC (negative when booked later)."""
    micros = F.unix_micros(F.to_timestamp(checkin_date)) - F.unix_micros(booked_at)
    return (micros / F.lit(86_400_000_000.0)).cast("double")


# ---------------------------------------------------------------- current_stays


def run_current_stays(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return current_stays(t.reservations, t.reservation_states)


CURRENT_STAYS_REFERENCE_SQL = f"""
SELECT reservation_id, state_id, source_system, source_id, property_id, guest_id, channel, booked_at,
       status, checkin_date, checkout_date, nights, gross_total, pa_revenue_gross, owner_share
FROM ({CURRENT_STAYS_FULL_SQL}) c
"""

# ---------------------------------------------------------------- stay_measures


def stay_measures(cur: DataFrame) -> DataFrame:
    """Nights, party size (babies excluded) and lead time for every current stay."""
    return cur.select(
        "reservation_id",
        F.datediff("checkout_date", "checkin_date").cast("int").alias("nights"),
        (zero_if_null(F.col("adults")) + zero_if_null(F.col("children"))).cast("int").alias("pax"),
        lead_time_days(F.col("checkin_date"), F.col("booked_at")).alias("lead_time_days"),
    )


def run_stay_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    return stay_measures(Tables(spark, base_dir).current)


STAY_MEASURES_SQL = f"""
SELECT reservation_id,
       CAST(checkout_date - checkin_date AS INTEGER) AS nights,
       CAST(COALESCE(adults, 0) + COALESCE(children, 0) AS INTEGER) AS pax,
       (epoch_us(CAST(checkin_date AS TIMESTAMPTZ)) - epoch_us(booked_at)) / 86400000000.0 AS lead_time_days
FROM ({CURRENT_STAYS_FULL_SQL}) c
"""

# ---------------------------------------------------------------- reservation_current


def reservation_current(cur: DataFrame, properties: DataFrame) -> DataFrame:
    """Every current stay with its property's name, region, tier and owner."""
    props = properties.select(
        F.col("id").alias("property_id"),
        F.col("display_name").alias("property_name"),
        "region",
        "current_tier",
        "owner_id",
    )
    return cur.join(props, "property_id", "left").select(
        "reservation_id", "source_system", "property_id", "property_name", "region", "current_tier",
        "owner_id", "channel", "status", "checkin_date", "checkout_date", "nights", "gross_total",
        "pa_revenue_gross", "owner_share",
        lead_time_days(F.col("checkin_date"), F.col("booked_at")).alias("lead_time_days"),
    )


def run_reservation_current(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return reservation_current(t.current, t.properties)


RESERVATION_CURRENT_SQL = f"""
SELECT c.reservation_id, c.source_system, c.property_id, p.display_name AS property_name, p.region,
       p.current_tier, p.owner_id, c.channel, c.status, c.checkin_date, c.checkout_date, c.nights,
       c.gross_total, c.pa_revenue_gross, c.owner_share,
       (epoch_us(CAST(c.checkin_date AS TIMESTAMPTZ)) - epoch_us(c.booked_at)) / 86400000000.0 AS lead_time_days
FROM ({CURRENT_STAYS_FULL_SQL}) c LEFT JOIN properties p ON p.id = c.property_id
"""

# ---------------------------------------------------------------- reservation_margin


def reservation_margin(cur: DataFrame, cleanings: DataFrame) -> DataFrame:
    """Manager revenue less linked cleaning and laundry cost per current stay."""
    cost = (
        cleanings.filter(F.col("reservation_id").isNotNull())
        .groupBy("reservation_id")
        .agg(F.sum(zero_if_null(F.col("cost_gross"))).alias("cleaning_cost"))
    )
    out = cur.select("reservation_id", "gross_total", "pa_revenue_gross").join(cost, "reservation_id", "left")
    cleaning = zero_if_null(F.col("cleaning_cost")).cast("decimal(12,2)")
    laundry = F.lit(0).cast("decimal(12,2)")
    margin = (zero_if_null(F.col("pa_revenue_gross")) - cleaning - laundry).cast("decimal(12,2)")
    return out.select(
        "reservation_id",
        "gross_total",
        "pa_revenue_gross",
        cleaning.alias("cleaning_cost"),
        laundry.alias("laundry_cost"),
        margin.alias("margin"),
        F.when(F.col("gross_total") > 0, margin / F.col("gross_total")).cast("double").alias("margin_pct"),
    )


def run_reservation_margin(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return reservation_margin(t.current, t.cleanings)


RESERVATION_MARGIN_SQL = f"""
WITH cost AS (
    SELECT reservation_id, SUM(COALESCE(cost_gross, 0)) AS cleaning_cost
    FROM cleanings WHERE reservation_id IS NOT NULL GROUP BY reservation_id
)
SELECT c.reservation_id, c.gross_total, c.pa_revenue_gross,
       CAST(COALESCE(k.cleaning_cost, 0) AS DECIMAL(12,2)) AS cleaning_cost,
       CAST(0 AS DECIMAL(12,2)) AS laundry_cost,
       CAST(COALESCE(c.pa_revenue_gross, 0) - COALESCE(k.cleaning_cost, 0) AS DECIMAL(12,2)) AS margin,
       CASE WHEN c.gross_total > 0
            THEN CAST(COALESCE(c.pa_revenue_gross, 0) - COALESCE(k.cleaning_cost, 0) AS DOUBLE) / CAST(c.gross_total AS DOUBLE)
       END AS margin_pct
FROM ({CURRENT_STAYS_FULL_SQL}) c LEFT JOIN cost k USING (reservation_id)
"""

# ---------------------------------------------------------------- otb_vs_stly


def otb_vs_stly(cur: DataFrame, as_of=None, statuses=("CONFIRMED",)) -> DataFrame:
    """On-the-books this year vs the same time last year, plus future business (one row).

    One conditional aggregate replaces five scans.  STLY uses today's states.
    """
    day = _as_of(as_of)
    as_of_ts = F.to_timestamp(F.lit(day))
    ly_ts = F.to_timestamp(F.add_months(F.lit(day), -12))
    year = F.year("checkin_date")
    gross = zero_if_null(F.col("gross_total"))
    otb = (F.col("booked_at") < as_of_ts) & (year == day.year)
    stly = (F.col("booked_at") < ly_ts) & (year == day.year - 1)
    bob = F.col("checkin_date") > F.lit(day)
    s = cur.filter(F.col("status").isin(*statuses))
    return s.agg(
        to_money(zero_if_null(F.sum(F.when(otb, gross)))).alias("otb_gross"),
        F.count_if(otb).cast("bigint").alias("otb_count"),
        to_money(zero_if_null(F.sum(F.when(stly, gross)))).alias("stly_gross"),
        F.count_if(stly).cast("bigint").alias("stly_count"),
        to_money(zero_if_null(F.sum(F.when(bob, gross)))).alias("bob_gross"),
    ).select(F.lit(day).alias("as_of"), "*")


def run_otb_vs_stly(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    return otb_vs_stly(Tables(spark, base_dir).current, as_of)


OTB_VS_STLY_SQL = f"""
SELECT DATE '2026-04-28' AS as_of,
  CAST(COALESCE(SUM(COALESCE(gross_total,0)) FILTER (WHERE booked_at < TIMESTAMPTZ '2026-04-28 00:00:00+00' AND year(checkin_date) = 2026), 0) AS DECIMAL(14,2)) AS otb_gross,
  COUNT(*) FILTER (WHERE booked_at < TIMESTAMPTZ '2026-04-28 00:00:00+00' AND year(checkin_date) = 2026) AS otb_count,
  CAST(COALESCE(SUM(COALESCE(gross_total,0)) FILTER (WHERE booked_at < TIMESTAMPTZ '2025-04-28 00:00:00+00' AND year(checkin_date) = 2025), 0) AS DECIMAL(14,2)) AS stly_gross,
  COUNT(*) FILTER (WHERE booked_at < TIMESTAMPTZ '2025-04-28 00:00:00+00' AND year(checkin_date) = 2025) AS stly_count,
  CAST(COALESCE(SUM(COALESCE(gross_total,0)) FILTER (WHERE checkin_date > DATE '2026-04-28'), 0) AS DECIMAL(14,2)) AS bob_gross
FROM ({CURRENT_STAYS_FULL_SQL}) c WHERE status = 'CONFIRMED'
"""

# ---------------------------------------------------------------- property_performance_monthly


def property_performance_monthly(cur: DataFrame) -> DataFrame:
    """Live stays per property and check-in month; stays are not prorated across months."""
    g = live(cur).groupBy(
        "property_id",
        F.year("checkin_date").alias("year"),
        F.month("checkin_date").alias("month"),
    ).agg(
        F.count(F.lit(1)).alias("stays"),
        F.sum(zero_if_null(F.col("nights"))).cast("bigint").alias("nights"),
        F.sum(zero_if_null(F.col("gross_total"))).cast("decimal(14,2)").alias("gross"),
        F.sum(zero_if_null(F.col("pa_revenue_gross"))).cast("decimal(14,2)").alias("pa_revenue"),
        F.sum(zero_if_null(F.col("owner_share"))).cast("decimal(14,2)").alias("owner_share"),
    )
    return g.select(
        "property_id", "year", "month", "stays", "nights", "gross", "pa_revenue", "owner_share",
        F.when(F.col("nights") > 0, F.col("gross") / F.col("nights")).cast("double").alias("adr"),
        (F.col("nights") / F.col("stays")).cast("double").alias("los"),
    )


def run_property_performance_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    return property_performance_monthly(Tables(spark, base_dir).current)


PROPERTY_PERFORMANCE_MONTHLY_SQL = f"""
SELECT property_id, CAST(year(checkin_date) AS INTEGER) AS year, CAST(month(checkin_date) AS INTEGER) AS month,
       COUNT(*) AS stays, CAST(SUM(COALESCE(nights,0)) AS BIGINT) AS nights,
       CAST(SUM(COALESCE(gross_total,0)) AS DECIMAL(14,2)) AS gross,
       CAST(SUM(COALESCE(pa_revenue_gross,0)) AS DECIMAL(14,2)) AS pa_revenue,
       CAST(SUM(COALESCE(owner_share,0)) AS DECIMAL(14,2)) AS owner_share,
       CASE WHEN SUM(COALESCE(nights,0)) > 0 THEN CAST(SUM(COALESCE(gross_total,0)) AS DOUBLE) / SUM(COALESCE(nights,0)) END AS adr,
       CAST(SUM(COALESCE(nights,0)) AS DOUBLE) / COUNT(*) AS los
FROM ({CURRENT_STAYS_FULL_SQL}) c WHERE {q.LIVE}
GROUP BY 1, 2, 3
"""

# ---------------------------------------------------------------- budget_vs_actual


def budget_vs_actual(budgets: DataFrame, lines: DataFrame, cur: DataFrame) -> DataFrame:
    """Approved property budget lines against live gross of the same property, year and month."""
    approved = budgets.filter(F.col("status") == "APPROVED").select(F.col("id").alias("budget_id"))
    actual = (
        live(cur)
        .groupBy("property_id", F.year("checkin_date").alias("year"), F.month("checkin_date").alias("month"))
        .agg(F.sum("gross_total").alias("actual_sum"))
    )
    l = lines.join(approved, "budget_id", "left_semi")
    out = l.join(actual, ["property_id", "year", "month"], "left")
    act = zero_if_null(F.col("actual_sum")).cast("decimal(14,2)")
    bud = F.col("revenue_amount")
    variance = (act - zero_if_null(bud)).cast("decimal(14,2)")
    return out.select(
        F.col("id").alias("line_id"),
        "budget_id",
        "property_id",
        "placeholder_label",
        "year",
        "month",
        bud.cast("decimal(10,2)").alias("budget"),
        act.alias("actual"),
        variance.alias("variance"),
        F.when(bud > 0, variance / bud).cast("double").alias("variance_pct"),
        "margin_amount",
    )


def run_budget_vs_actual(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return budget_vs_actual(t.budgets, t.budget_lines_property, t.current)


BUDGET_VS_ACTUAL_SQL = f"""
WITH act AS (
    SELECT property_id, year(checkin_date) AS year, month(checkin_date) AS month, SUM(gross_total) AS s
    FROM ({CURRENT_STAYS_FULL_SQL}) c WHERE {q.LIVE} GROUP BY 1, 2, 3
)
SELECT l.id AS line_id, l.budget_id, l.property_id, l.placeholder_label, l.year, l.month,
       l.revenue_amount AS budget,
       CAST(COALESCE(a.s, 0) AS DECIMAL(14,2)) AS actual,
       CAST(COALESCE(a.s, 0) - COALESCE(l.revenue_amount, 0) AS DECIMAL(14,2)) AS variance,
       CASE WHEN l.revenue_amount > 0 THEN CAST(COALESCE(a.s, 0) - COALESCE(l.revenue_amount, 0) AS DOUBLE) / CAST(l.revenue_amount AS DOUBLE) END AS variance_pct,
       l.margin_amount
FROM budget_lines_property l
JOIN budgets b ON b.id = l.budget_id AND b.status = 'APPROVED'
LEFT JOIN act a ON a.property_id = l.property_id AND a.year = l.year AND a.month = l.month
"""

# ---------------------------------------------------------------- sales_pace_ytd


def sales_pace_ytd(cur: DataFrame, as_of=None) -> DataFrame:
    """Live gross and count booked from 1 January to as_of, against the same window a year earlier."""
    day = _as_of(as_of)
    start = dt.date(day.year, 1, 1)
    ly_start = F.to_timestamp(F.add_months(F.lit(start), -12))
    ly_end = F.to_timestamp(F.add_months(F.lit(day), -12))
    b = F.col("booked_at")
    gross = zero_if_null(F.col("gross_total"))
    ytd = (b >= F.to_timestamp(F.lit(start))) & (b < F.to_timestamp(F.lit(day)))
    ly = (b >= ly_start) & (b < ly_end)
    return live(cur).agg(
        to_money(zero_if_null(F.sum(F.when(ytd, gross)))).alias("ytd_gross"),
        F.count_if(ytd).cast("bigint").alias("ytd_count"),
        to_money(zero_if_null(F.sum(F.when(ly, gross)))).alias("ly_gross"),
        F.count_if(ly).cast("bigint").alias("ly_count"),
    ).select(F.lit(day).alias("as_of"), "*")


def run_sales_pace_ytd(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    return sales_pace_ytd(Tables(spark, base_dir).current, as_of)


SALES_PACE_YTD_SQL = f"""
SELECT DATE '2026-04-28' AS as_of,
  CAST(COALESCE(SUM(COALESCE(gross_total,0)) FILTER (WHERE booked_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00' AND booked_at < TIMESTAMPTZ '2026-04-28 00:00:00+00'), 0) AS DECIMAL(14,2)) AS ytd_gross,
  COUNT(*) FILTER (WHERE booked_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00' AND booked_at < TIMESTAMPTZ '2026-04-28 00:00:00+00') AS ytd_count,
  CAST(COALESCE(SUM(COALESCE(gross_total,0)) FILTER (WHERE booked_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND booked_at < TIMESTAMPTZ '2025-04-28 00:00:00+00'), 0) AS DECIMAL(14,2)) AS ly_gross,
  COUNT(*) FILTER (WHERE booked_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND booked_at < TIMESTAMPTZ '2025-04-28 00:00:00+00') AS ly_count
FROM ({CURRENT_STAYS_FULL_SQL}) c WHERE {q.LIVE}
"""

# ---------------------------------------------------------------- guest_rollup


def guest_rollup(cur: DataFrame, guests: DataFrame) -> DataFrame:
    """Per known guest: first and last booking time, bookings, revenue and nights of live stays."""
    agg = (
        live(cur)
        .filter(F.col("guest_id").isNotNull())
        .groupBy("guest_id")
        .agg(
            F.min("booked_at").alias("first_booking_at"),
            F.max("booked_at").alias("last_booking_at"),
            F.count(F.lit(1)).alias("total_bookings"),
            F.sum(zero_if_null(F.col("gross_total"))).cast("decimal(14,2)").alias("total_revenue"),
            F.sum("nights").cast("bigint").alias("total_nights"),
        )
    )
    return agg.join(guests.select(F.col("id").alias("guest_id")), "guest_id", "left_semi")


def run_guest_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return guest_rollup(t.current, t.guests)


GUEST_ROLLUP_SQL = f"""
SELECT c.guest_id, MIN(booked_at) AS first_booking_at, MAX(booked_at) AS last_booking_at,
       COUNT(*) AS total_bookings, CAST(SUM(COALESCE(gross_total,0)) AS DECIMAL(14,2)) AS total_revenue,
       CAST(SUM(nights) AS BIGINT) AS total_nights
FROM ({CURRENT_STAYS_FULL_SQL}) c JOIN guests g ON g.id = c.guest_id
WHERE {q.LIVE}
GROUP BY c.guest_id
"""
