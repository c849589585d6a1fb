"""Daily snapshots of forward business per property and for the company.

Nights are never exploded: a stay's overlap with a window is
`least(check-out, end) - greatest(check-in, start)`, and its gross is spread
evenly over its nights, so each stay contributes in closed form.  Stays are
aggregated per property before the join to the property list.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.functions.money import is_live
from stayledger.sources.tables import Tables

DEFAULT_AS_OF = dt.date(2026, 4, 28)
OCCUPANCY_WINDOWS = (30, 60, 90, 365)
REVPAR_WINDOWS = (30, 60, 90)


def _day(value) -> dt.date:
    if value is None:
        return DEFAULT_AS_OF
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def overlap_nights(checkin: Column, checkout: Column, start: dt.date, days: int) -> Column:
    """Nights of [check-in, check-out) that fall in [start, start + days)."""
    end = F.lit(start + dt.timedelta(days=days))
    n = F.datediff(F.least(checkout, end), F.greatest(checkin, F.lit(start)))
    return F.greatest(n, F.lit(0))


def property_snapshot(properties: DataFrame, cur: DataFrame, as_of=None) -> DataFrame:
    """Per property on `as_of`: forward occupancy, ADR, revenue per available night,
    future booked gross and recent new bookings."""
    day = _day(as_of)
    live = cur.filter(is_live(F.col("status"))).select(
        "property_id", "checkin_date", "checkout_date", "booked_at",
        F.coalesce(F.col("gross_total"), F.lit(0)).cast("decimal(14,2)").alias("gross"),
        F.datediff("checkout_date", "checkin_date").alias("n"),
    )
    per_night = F.when(F.col("n") > 0, F.col("gross") / F.col("n"))
    aggs = []
    for w in OCCUPANCY_WINDOWS:
        nights = overlap_nights(F.col("checkin_date"), F.col("checkout_date"), day, w)
        aggs.append(F.sum(nights).alias(f"_n{w}"))
        aggs.append(F.sum(per_night * nights).alias(f"_r{w}"))
    as_of_ts = F.to_timestamp(F.lit(day))
    aggs += [
        F.sum(F.when(F.col("checkin_date") > F.lit(day), F.col("gross"))).alias("_bob"),
        F.count_if((F.col("booked_at") >= as_of_ts - F.expr("INTERVAL 7 DAYS")) & (F.col("booked_at") < as_of_ts)).alias("_new7"),
        F.count_if((F.col("booked_at") >= as_of_ts - F.expr("INTERVAL 30 DAYS")) & (F.col("booked_at") < as_of_ts)).alias("_new30"),
    ]
    per_prop = live.groupBy("property_id").agg(*aggs)
    p = properties.select(F.col("id").alias("property_id")).join(per_prop, "property_id", "left")

    def nz(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0))

    cols = [F.col("property_id")]
    for w in OCCUPANCY_WINDOWS:
        cols.append(F.round(nz(f"_n{w}") / F.lit(w), 4).try_cast("decimal(5,4)").alias(f"occupancy_{w}d"))
    cols.append(
        F.when(nz("_n30") > 0, F.round(nz("_r30") / F.col("_n30"), 2)).cast("decimal(8,2)").alias("adr_30d")
    )
    for w in REVPAR_WINDOWS:
        cols.append(F.round(nz(f"_r{w}") / F.lit(w), 2).cast("decimal(8,2)").alias(f"revpar_{w}d"))
    cols += [
        F.round(nz("_bob"), 2).cast("decimal(12,2)").alias("bob_revenue"),
        nz("_new7").cast("bigint").alias("new_7d"),
        nz("_new30").cast("bigint").alias("new_30d"),
    ]
    return p.select(*cols)


def company_snapshot(properties: DataFrame, cur: DataFrame, cleanings: DataFrame | None = None, as_of=None) -> DataFrame:
    """Per entity on `as_of`: properties by status, 30-day inventory nights, on-the-books and
    future business, revenue realised this year, the last 24 hours' bookings, and year-to-date
    manager revenue and margin (manager revenue less linked cleaning cost).

    Open deals come from the deal pipeline, which these tables do not hold, so
    they are NULL here.
    """
    day = _day(as_of)
    start = dt.date(day.year, 1, 1)
    as_of_ts = F.to_timestamp(F.lit(day))
    props = properties.groupBy("entity_id").agg(
        *[F.count_if(F.col("status") == s).cast("bigint").alias(f"properties_{s.lower()}")
          for s in ("ACTIVE", "PAUSED", "ONBOARDING", "OFFBOARDED")],
        (F.count_if(F.col("status") == "ACTIVE") * F.lit(30)).cast("bigint").alias("inventory_nights_30d"),
    )
    live = cur.filter(is_live(F.col("status")))
    if cleanings is not None:
        cost = cleanings.filter(F.col("reservation_id").isNotNull()).groupBy("reservation_id").agg(
            F.sum("cost_gross").alias("_cost")
        )
        live = live.join(cost, "reservation_id", "left")
    else:
        live = live.withColumn("_cost", F.lit(None).cast("decimal(10,2)"))
    gross = F.coalesce(F.col("gross_total"), F.lit(0))
    in_year = F.year("checkin_date") == day.year
    ytd = (F.col("checkout_date") <= F.lit(day)) & (F.col("checkin_date") >= F.lit(start))
    facts = live.groupBy("entity_id").agg(
        F.sum(F.when(in_year & (F.col("booked_at") < as_of_ts), gross)).alias("_otb"),
        F.sum(F.when(F.col("checkin_date") > F.lit(day), gross)).alias("_bob"),
        F.sum(F.when(ytd, gross)).alias("_real"),
        F.count_if((F.col("booked_at") >= as_of_ts - F.expr("INTERVAL 24 HOURS")) & (F.col("booked_at") < as_of_ts)).alias("_p24n"),
        F.sum(F.when((F.col("booked_at") >= as_of_ts - F.expr("INTERVAL 24 HOURS")) & (F.col("booked_at") < as_of_ts), gross)).alias("_p24g"),
        F.sum(F.when(ytd, F.col("pa_revenue_gross"))).alias("_pa"),
        F.sum(F.when(ytd, F.coalesce(F.col("pa_revenue_gross"), F.lit(0)) - F.coalesce(F.col("_cost"), F.lit(0)))).alias("_margin"),
    )
    out = props.join(facts, "entity_id", "full_outer")

    def money(c: str) -> Column:
        return F.round(F.coalesce(F.col(c), F.lit(0)), 2).cast("decimal(14,2)")

    return out.select(
        F.lit(day).alias("snapshot_date"),
        "entity_id",
        "properties_active", "properties_paused", "properties_onboarding", "properties_offboarded",
        "inventory_nights_30d",
        money("_otb").alias("otb_gross"),
        money("_bob").alias("bob_gross"),
        money("_real").alias("realised_revenue_ytd"),
        F.coalesce(F.col("_p24n"), F.lit(0)).cast("bigint").alias("pace_24h_bookings"),
        money("_p24g").alias("pace_24h_gross"),
        money("_pa").alias("pa_revenue_ytd"),
        money("_margin").alias("margin_ytd"),
        F.lit(None).cast("bigint").alias("open_deals"),
        F.lit(None).cast("decimal(14,2)").alias("open_deals_value"),
    )


def run_property_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return property_snapshot(t.properties, t.current)


def run_company_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return company_snapshot(t.properties, t.current, t.cleanings)


def _property_snapshot_sql() -> str:
    from stayledger.operators.current import CURRENT_STAYS_FULL_SQL

    def nights(n):
        return (f"greatest(least(checkout_date, DATE '2026-04-28' + {n}) - greatest(checkin_date, DATE '2026-04-28'), 0)")

    cols = []
    for n in OCCUPANCY_WINDOWS:
        cols.append(f"sum({nights(n)}) AS n{n}")
        cols.append(f"sum(CASE WHEN nts > 0 THEN g * {nights(n)} / nts END) AS r{n}")
    occ = ", ".join(f"CAST(round(coalesce(n{n}, 0) / {n}, 4) AS DECIMAL(5,4)) AS occupancy_{n}d" for n in OCCUPANCY_WINDOWS)
    rev = ", ".join(f"CAST(round(coalesce(r{n}, 0) / {n}, 2) AS DECIMAL(8,2)) AS revpar_{n}d" for n in REVPAR_WINDOWS)
    return f"""
WITH l AS (
    SELECT property_id, checkin_date, checkout_date, booked_at, CAST(coalesce(gross_total, 0) AS DECIMAL(14,2)) AS g,
           checkout_date - checkin_date AS nts
    FROM ({CURRENT_STAYS_FULL_SQL}) c WHERE status IN ('CONFIRMED', 'COMPLETED')
), a AS (
    SELECT property_id, {", ".join(cols)},
           sum(CASE WHEN checkin_date > DATE '2026-04-28' THEN g END) AS bob,
           count(*) FILTER (WHERE booked_at >= TIMESTAMPTZ '2026-04-21 00:00:00+00' AND booked_at < TIMESTAMPTZ '2026-04-28 00:00:00+00') AS new7,
           count(*) FILTER (WHERE booked_at >= TIMESTAMPTZ '2026-03-29 00:00:00+00' AND booked_at < TIMESTAMPTZ '2026-04-28 00:00:00+00') AS new30
    FROM l GROUP BY property_id
)
SELECT p.id AS property_id, {occ},
       CASE WHEN coalesce(n30, 0) > 0 THEN CAST(round(r30 / n30, 2) AS DECIMAL(8,2)) END AS adr_30d,
       {rev},
       CAST(round(coalesce(bob, 0), 2) AS DECIMAL(12,2)) AS bob_revenue,
       coalesce(new7, 0) AS new_7d, coalesce(new30, 0) AS new_30d
FROM properties p LEFT JOIN a ON a.property_id = p.id
"""


PROPERTY_SNAPSHOT_SQL = _property_snapshot_sql()


def _company_snapshot_sql() -> str:
    from stayledger.operators.current import CURRENT_STAYS_FULL_SQL

    day, start = "DATE '2026-04-28'", "DATE '2026-01-01'"
    ts = "TIMESTAMPTZ '2026-04-28 00:00:00+00'"
    ytd = f"checkout_date <= {day} AND checkin_date >= {start}"
    pace = f"booked_at >= {ts} - INTERVAL 24 HOURS AND booked_at < {ts}"
    return f"""
WITH props AS (
    SELECT entity_id,
           count(*) FILTER (WHERE status = 'ACTIVE') AS properties_active,
           count(*) FILTER (WHERE status = 'PAUSED') AS properties_paused,
           count(*) FILTER (WHERE status = 'ONBOARDING') AS properties_onboarding,
           count(*) FILTER (WHERE status = 'OFFBOARDED') AS properties_offboarded,
           30 * count(*) FILTER (WHERE status = 'ACTIVE') AS inventory_nights_30d
    FROM properties GROUP BY entity_id
), cost AS (SELECT reservation_id, sum(cost_gross) AS k FROM cleanings WHERE reservation_id IS NOT NULL GROUP BY 1),
live AS (
    SELECT c.*, cost.k, coalesce(c.gross_total, 0) AS g
    FROM ({CURRENT_STAYS_FULL_SQL}) c LEFT JOIN cost USING (reservation_id) WHERE c.status IN ('CONFIRMED', 'COMPLETED')
), facts AS (
    SELECT entity_id,
           sum(g) FILTER (WHERE year(checkin_date) = 2026 AND booked_at < {ts}) AS otb,
           sum(g) FILTER (WHERE checkin_date > {day}) AS bob,
           sum(g) FILTER (WHERE {ytd}) AS real,
           count(*) FILTER (WHERE {pace}) AS p24n,
           sum(g) FILTER (WHERE {pace}) AS p24g,
           sum(pa_revenue_gross) FILTER (WHERE {ytd}) AS pa,
           sum(coalesce(pa_revenue_gross, 0) - coalesce(k, 0)) FILTER (WHERE {ytd}) AS margin
    FROM live GROUP BY entity_id
)
SELECT {day} AS snapshot_date, entity_id, properties_active, properties_paused, properties_onboarding,
       properties_offboarded, inventory_nights_30d,
       CAST(round(coalesce(otb, 0), 2) AS DECIMAL(14,2)) AS otb_gross,
       CAST(round(coalesce(bob, 0), 2) AS DECIMAL(14,2)) AS bob_gross,
       CAST(round(coalesce(real, 0), 2) AS DECIMAL(14,2)) AS realised_revenue_ytd,
       coalesce(p24n, 0) AS pace_24h_bookings,
       CAST(round(coalesce(p24g, 0), 2) AS DECIMAL(14,2)) AS pace_24h_gross,
       CAST(round(coalesce(pa, 0), 2) AS DECIMAL(14,2)) AS pa_revenue_ytd,
       CAST(round(coalesce(margin, 0), 2) AS DECIMAL(14,2)) AS margin_ytd,
       CAST(NULL AS BIGINT) AS open_deals, CAST(NULL AS DECIMAL(14,2)) AS open_deals_value
FROM props FULL OUTER JOIN facts USING (entity_id)
"""


COMPANY_SNAPSHOT_SQL = _company_snapshot_sql()
