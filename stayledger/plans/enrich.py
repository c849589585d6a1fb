"""Post-load enrichment of the master tables, and its audit trail.

Each job returns the rows it would change (or the whole enriched table), as a
DataFrame; the caller writes it to a new location.  Fact-side aggregates are
computed before any join to the property dimension, so the hot property is
combined map-side and joins never fan out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.functions.money import is_live
from stayledger.sources.tables import Tables

DEFAULT_AS_OF = dt.date(2026, 4, 28)
DEFAULT_PA_RATE = "0.4000"
BOGUS_PMS_ID = r"^HM[A-Z0-9]{8}$"


def _day(value) -> dt.date:
    if value is None:
        return DEFAULT_AS_OF
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


# ---------------------------------------------------------------- property attributes


def clear_bogus_pms_ids(properties: DataFrame) -> DataFrame:
    """Properties with PMS listing IDs that are really channel booking codes (`HM` + 8) set to NULL."""
    bogus = F.coalesce(F.col("guesty_id").rlike(BOGUS_PMS_ID), F.lit(False))
    return properties.withColumn("cleared", bogus).withColumn(
        "guesty_id", F.when(bogus, F.lit(None).cast("string")).otherwise(F.col("guesty_id"))
    )


def default_property_attributes(properties: DataFrame) -> DataFrame:
    """Missing typology from bedrooms (`T<n>`); then a missing tier is STANDARD where typology is known."""
    tip = F.coalesce(
        F.col("tipologia"),
        F.when(F.col("bedrooms").isNotNull(), F.concat(F.lit("T"), F.col("bedrooms").cast("string"))),
    )
    p = properties.withColumn("tipologia", tip)
    return p.withColumn(
        "current_tier",
        F.coalesce(F.col("current_tier"), F.when(F.col("tipologia").isNotNull(), F.lit("STANDARD"))),
    )


CLEAR_BOGUS_PMS_IDS_SQL = """
SELECT id, CASE WHEN regexp_full_match(guesty_id, 'HM[A-Z0-9]{8}') THEN NULL ELSE guesty_id END AS guesty_id,
       coalesce(regexp_full_match(guesty_id, 'HM[A-Z0-9]{8}'), false) AS cleared
FROM properties
"""

DEFAULT_PROPERTY_ATTRIBUTES_SQL = """
SELECT id, coalesce(tipologia, 'T' || CAST(bedrooms AS VARCHAR)) AS tipologia,
       coalesce(current_tier, CASE WHEN coalesce(tipologia, 'T' || CAST(bedrooms AS VARCHAR)) IS NOT NULL THEN 'STANDARD' END) AS current_tier
FROM properties
"""

# ---------------------------------------------------------------- audit


def _json_value(col: Column) -> Column:
    """A value as JSON text (strings quoted and escaped, NULL as null)."""
    j = F.to_json(F.array(col))
    return j.substr(F.lit(2), F.length(j) - 2)


def audit_diff(before: DataFrame, after: DataFrame, key: str = "id", ignore=("updated_at",)) -> DataFrame:
    """I, U and D records between two snapshots of one table, compared null-safely.

    Updates list the changed columns (sorted) with their old and new values as
    JSON objects of exactly those columns; rows with no change give nothing.
    """
    cols = sorted(c for c in before.columns if c != key and c not in ignore and c in after.columns)
    b = before.select(F.col(key).alias("_k"), F.struct(*[F.col(c) for c in cols]).alias("o"), F.lit(True).alias("_b"))
    a = after.select(F.col(key).alias("_k"), F.struct(*[F.col(c) for c in cols]).alias("n"), F.lit(True).alias("_a"))
    j = b.join(a, "_k", "full_outer")
    changed = {c: ~F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")) for c in cols}

    def obj(side: str) -> Column:
        parts = [F.when(changed[c], F.concat(F.lit(f'"{c}":'), _json_value(F.col(f"{side}.{c}")))) for c in cols]
        return F.concat(F.lit("{"), F.concat_ws(",", *parts), F.lit("}"))

    def whole(side: str) -> Column:
        return F.to_json(F.col(side), {"ignoreNullFields": "false"})

    fields = F.array_compact(F.array(*[F.when(changed[c], F.lit(c)) for c in cols]))
    op = F.when(F.col("_b").isNull(), "I").when(F.col("_a").isNull(), "D").otherwise("U")
    out = j.select(
        F.col("_k").alias("record_id"),
        op.alias("operation"),
        F.when(op == "U", fields).otherwise(F.lit(None)).alias("changed_fields"),
        F.when(op == "U", obj("o")).when(op == "D", whole("o")).alias("old_values"),
        F.when(op == "U", obj("n")).when(op == "I", whole("n")).alias("new_values"),
    )
    return out.filter((F.col("operation") != "U") | (F.size("changed_fields") > 0))


def property_audit_diff(properties: DataFrame) -> DataFrame:
    """Audit of what bogus-ID clearing and attribute defaulting change on properties."""
    after = default_property_attributes(clear_bogus_pms_ids(properties).drop("cleared"))
    return audit_diff(properties, after)


# ---------------------------------------------------------------- revenue split


def split_columns(rate_default: str = DEFAULT_PA_RATE) -> dict[str, Column]:
    """Net stay, split base, manager revenue and owner share as column expressions.

    NULL parts count as 0 and the rate defaults to 0.40.  Each result rounds to
    cents on its own, halves away from zero, so the two shares may add to one
    cent more than the split.
    """
    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0))

    rate = F.coalesce(F.col("pa_commission_rate"), F.lit(rate_default).cast("decimal(5,4)"))
    net = F.round(z("gross_total") - z("vat_stay") - z("cleaning_fee_gross"), 2).cast("decimal(10,2)")
    split = F.round(net - z("channel_commission"), 2).cast("decimal(10,2)")
    return {
        "net_stay": net,
        "liquido_split": split,
        "pa_revenue_gross": F.round(split * rate, 2).cast("decimal(10,2)"),
        "owner_share": F.round(split * (F.lit(1) - rate), 2).cast("decimal(10,2)"),
        "pa_commission_rate": rate.cast("decimal(5,4)"),
    }


def revenue_split(states: DataFrame, rate_default: str = DEFAULT_PA_RATE) -> DataFrame:
    """(id, net_stay, liquido_split, pa_revenue_gross, owner_share, pa_commission_rate) per state."""
    cols = split_columns(rate_default)
    return states.select("id", *[c.alias(n) for n, c in cols.items()])


def revenue_split_backfill(states: DataFrame) -> DataFrame:
    """The split for every state that has gross but no manager revenue yet."""
    todo = states.filter(F.col("pa_revenue_gross").isNull() & F.col("gross_total").isNotNull())
    return revenue_split(todo)


REVENUE_SPLIT_BACKFILL_SQL = """
WITH s AS (
    SELECT id, coalesce(pa_commission_rate, 0.4000) AS rate,
           CAST(round(coalesce(gross_total,0) - coalesce(vat_stay,0) - coalesce(cleaning_fee_gross,0), 2) AS DECIMAL(10,2)) AS net,
           coalesce(channel_commission, 0) AS com
    FROM reservation_states WHERE pa_revenue_gross IS NULL AND gross_total IS NOT NULL
), t AS (SELECT *, CAST(round(net - com, 2) AS DECIMAL(10,2)) AS split FROM s)
SELECT id, net AS net_stay, split AS liquido_split,
       CAST(round(split * rate, 2) AS DECIMAL(10,2)) AS pa_revenue_gross,
       CAST(round(split * (1 - rate), 2) AS DECIMAL(10,2)) AS owner_share,
       CAST(rate AS DECIMAL(5,4)) AS pa_commission_rate
FROM t
"""

# ---------------------------------------------------------------- lifecycle


def exit_market_default(name: Column) -> Column:
    """Markets the company has left: a name containing `moimenta` (any case) or ending in `-MB`."""
    return F.coalesce(F.lower(name).contains("moimenta") | name.endswith("-MB"), F.lit(False))


def property_lifecycle(properties: DataFrame, cur: DataFrame, as_of=None, exit_market=exit_market_default) -> DataFrame:
    """Status and offboarding date per property from its last live check-in and external IDs."""
    day = _day(as_of)
    activity = (
        cur.filter(is_live(F.col("status")))
        .groupBy("property_id")
        .agg(F.max("checkin_date").alias("last_live_checkin"), F.max("checkout_date").alias("last_checkout"))
    )
    p = properties.join(activity, properties["id"] == activity["property_id"], "left")
    year = F.year("last_live_checkin")
    status = (
        F.when(exit_market(F.col("display_name")), "OFFBOARDED")
        .when(year >= 2026, "ACTIVE")
        .when(year == 2025, "PAUSED")
        .when(year.isNotNull(), "OFFBOARDED")
        .when(F.col("rental_ready_id").isNotNull() | F.col("guesty_id").isNotNull(), "ONBOARDING")
        .otherwise("OFFBOARDED")
    )
    off = F.coalesce(F.col("offboarded_at"), F.col("last_checkout"), F.lit(day))
    return p.select(
        "id",
        "last_live_checkin",
        status.alias("status"),
        F.when(status == "OFFBOARDED", off).alias("offboarded_at"),
    )


# ---------------------------------------------------------------- contracts and cleanings


def contract_rate_as_of(cur: DataFrame, contracts: DataFrame, default_rate: str = DEFAULT_PA_RATE) -> DataFrame:
    """Manager commission rate in force at each stay's check-in (both contract ends inclusive).

    The contract side is a small dimension, so the range join is a hash join
    on property with a range residual; the latest start (then greatest id)
    wins through `max_by`, with no window over the hot property.
    """
    c = contracts.select(
        F.col("id").alias("contract_id"),
        F.col("property_id").alias("c_property_id"),
        "effective_from",
        "effective_to",
        "pa_commission_pct",
    )
    s = cur.select("reservation_id", "property_id", "checkin_date")
    cond = (
        (s["property_id"] == c["c_property_id"])
        & (c["effective_from"] <= s["checkin_date"])
        & (c["effective_to"].isNull() | (s["checkin_date"] <= c["effective_to"]))
    )
    j = s.join(c, cond, "left")
    best = j.groupBy("reservation_id").agg(
        F.max_by(
            F.struct("contract_id", "pa_commission_pct"),
            F.when(F.col("contract_id").isNotNull(), F.struct("effective_from", "contract_id")),
        ).alias("b")
    )
    return best.select(
        "reservation_id",
        F.col("b.contract_id").alias("contract_id"),
        F.coalesce(F.col("b.pa_commission_pct"), F.lit(default_rate).cast("decimal(5,4)"))
        .cast("decimal(5,4)")
        .alias("pa_commission_rate"),
    )


def link_cleanings(cleanings: DataFrame, cur: DataFrame) -> DataFrame:
    """Cleanings on a stay's check-out day at its property become check-out cleanings (CO_L)
    and, when unlinked, take that stay's id (the smallest when several stays check out)."""
    stays = cur.groupBy("property_id", F.col("checkout_date").alias("cleaning_date")).agg(
        F.min("reservation_id").alias("_stay")
    )
    j = cleanings.join(stays, ["property_id", "cleaning_date"], "left")
    matched = F.col("_stay").isNotNull()
    return j.select(
        "id",
        "property_id",
        "cleaning_date",
        F.when(matched, F.lit("CO_L")).otherwise(F.col("service_type")).alias("service_type"),
        F.when(matched, F.coalesce(F.col("reservation_id"), F.col("_stay")))
        .otherwise(F.col("reservation_id"))
        .alias("reservation_id"),
    )


# ---------------------------------------------------------------- events


def booked_events(reservations: DataFrame, existing_events: DataFrame | None = None) -> DataFrame:
    """One BOOKED event per reservation at its booking time; reservations that already
    have one get no second, so re-running adds nothing."""
    ev = reservations.filter(F.col("booked_at").isNotNull()).select(
        F.col("id").alias("reservation_id"),
        F.lit("BOOKED").alias("event_type"),
        F.col("booked_at").alias("event_at"),
        "source_system",
    )
    if existing_events is not None:
        have = existing_events.filter(F.col("event_type") == "BOOKED").select("reservation_id")
        ev = ev.join(have, "reservation_id", "left_anti")
    return ev


BOOKED_EVENTS_SQL = """
SELECT id AS reservation_id, 'BOOKED' AS event_type, booked_at AS event_at, source_system
FROM reservations WHERE booked_at IS NOT NULL
"""

# ---------------------------------------------------------------- residual gaps


def residual_nulls(states: DataFrame, cleanings: DataFrame, properties: DataFrame) -> DataFrame:
    """One row of gap counts left after enrichment (three one-row aggregates side by side)."""
    s = states.agg(
        F.count_if(F.col("effective_to").isNull() & F.col("pa_revenue_gross").isNull())
        .cast("bigint")
        .alias("open_states_no_pa")
    )
    c = cleanings.agg(
        F.count_if(F.col("cost_gross").isNull()).cast("bigint").alias("cleanings_no_cost"),
        F.count_if(F.col("reservation_id").isNull()).cast("bigint").alias("cleanings_unlinked"),
    )
    p = properties.agg(
        F.count_if(F.col("tipologia").isNull()).cast("bigint").alias("properties_no_typology"),
        F.count_if(F.col("current_tier").isNull()).cast("bigint").alias("properties_no_tier"),
    )
    return s.crossJoin(c).crossJoin(p)


RESIDUAL_NULLS_SQL = """
SELECT (SELECT count(*) FROM reservation_states WHERE effective_to IS NULL AND pa_revenue_gross IS NULL) AS open_states_no_pa,
       (SELECT count(*) FROM cleanings WHERE cost_gross IS NULL) AS cleanings_no_cost,
       (SELECT count(*) FROM cleanings WHERE reservation_id IS NULL) AS cleanings_unlinked,
       (SELECT count(*) FROM properties WHERE tipologia IS NULL) AS properties_no_typology,
       (SELECT count(*) FROM properties WHERE current_tier IS NULL) AS properties_no_tier
"""


# ---------------------------------------------------------------- entry points over a warehouse folder


def run_clear_bogus_pms_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return clear_bogus_pms_ids(Tables(spark, base_dir).properties).select("id", "guesty_id", "cleared")


def run_default_property_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    return default_property_attributes(Tables(spark, base_dir).properties).select("id", "tipologia", "current_tier")


def run_property_audit_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    return property_audit_diff(Tables(spark, base_dir).properties)


def run_revenue_split_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue_split_backfill(Tables(spark, base_dir).reservation_states)


def run_property_lifecycle(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return property_lifecycle(t.properties, t.current)


def run_contract_rate_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return contract_rate_as_of(t.current, t.owner_contracts)


def run_link_cleanings(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return link_cleanings(t.cleanings, t.current)


def run_booked_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return booked_events(Tables(spark, base_dir).reservations)


def run_residual_nulls(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return residual_nulls(t.reservation_states, t.cleanings, t.properties)


def _with_current(template: str) -> str:
    from stayledger.operators.current import CURRENT_STAYS_FULL_SQL

    return template.replace("{cur}", CURRENT_STAYS_FULL_SQL)


PROPERTY_LIFECYCLE_SQL = _with_current("""
WITH a AS (
    SELECT property_id, max(checkin_date) AS last_live_checkin, max(checkout_date) AS last_checkout
    FROM ({cur}) c WHERE status IN ('CONFIRMED', 'COMPLETED') GROUP BY property_id
), s AS (
    SELECT p.id, a.last_live_checkin, a.last_checkout, p.offboarded_at,
           CASE WHEN contains(lower(p.display_name), 'moimenta') OR ends_with(p.display_name, '-MB') THEN 'OFFBOARDED'
                WHEN year(a.last_live_checkin) >= 2026 THEN 'ACTIVE'
                WHEN year(a.last_live_checkin) = 2025 THEN 'PAUSED'
                WHEN a.last_live_checkin IS NOT NULL THEN 'OFFBOARDED'
                WHEN p.rental_ready_id IS NOT NULL OR p.guesty_id IS NOT NULL THEN 'ONBOARDING'
                ELSE 'OFFBOARDED' END AS status
    FROM properties p LEFT JOIN a ON a.property_id = p.id
)
SELECT id, last_live_checkin, status,
       CASE WHEN status = 'OFFBOARDED' THEN coalesce(offboarded_at, last_checkout, DATE '2026-04-28') END AS offboarded_at
FROM s
""")

CONTRACT_RATE_AS_OF_SQL = _with_current("""
WITH m AS (
    SELECT c.reservation_id, k.id AS contract_id, k.pa_commission_pct,
           row_number() OVER (PARTITION BY c.reservation_id ORDER BY k.effective_from DESC NULLS LAST, k.id DESC NULLS LAST) AS rn
    FROM ({cur}) c LEFT JOIN owner_contracts k
      ON k.property_id = c.property_id AND k.effective_from <= c.checkin_date
     AND (k.effective_to IS NULL OR c.checkin_date <= k.effective_to)
)
SELECT reservation_id, contract_id, CAST(coalesce(pa_commission_pct, 0.4000) AS DECIMAL(5,4)) AS pa_commission_rate
FROM m WHERE rn = 1
""")

LINK_CLEANINGS_SQL = _with_current("""
WITH s AS (
    SELECT property_id, checkout_date, min(reservation_id) AS stay FROM ({cur}) c GROUP BY property_id, checkout_date
)
SELECT k.id, k.property_id, k.cleaning_date,
       CASE WHEN s.stay IS NOT NULL THEN 'CO_L' ELSE k.service_type END AS service_type,
       CASE WHEN s.stay IS NOT NULL THEN coalesce(k.reservation_id, s.stay) ELSE k.reservation_id END AS reservation_id
FROM cleanings k LEFT JOIN s ON s.property_id = k.property_id AND s.checkout_date = k.cleaning_date
""")


PROPERTY_AUDIT_DIFF_SQL = """
WITH a AS (
    SELECT id, guesty_id AS g0, tipologia AS t0, current_tier AS c0,
           CASE WHEN regexp_full_match(guesty_id, 'HM[A-Z0-9]{8}') THEN NULL ELSE guesty_id END AS g1,
           coalesce(tipologia, 'T' || CAST(bedrooms AS VARCHAR)) AS t1
    FROM properties
), b AS (
    SELECT *, coalesce(c0, CASE WHEN t1 IS NOT NULL THEN 'STANDARD' END) AS c1 FROM a
), d AS (
    SELECT *, c0 IS DISTINCT FROM c1 AS dc, g0 IS DISTINCT FROM g1 AS dg, t0 IS DISTINCT FROM t1 AS dt FROM b
)
SELECT id AS record_id, 'U' AS operation,
       list_filter([CASE WHEN dc THEN 'current_tier' END, CASE WHEN dg THEN 'guesty_id' END,
                    CASE WHEN dt THEN 'tipologia' END], lambda x: x IS NOT NULL) AS changed_fields,
       '{' || concat_ws(',', CASE WHEN dc THEN '"current_tier":' || coalesce(CAST(to_json(c0) AS VARCHAR), 'null') END,
                             CASE WHEN dg THEN '"guesty_id":' || coalesce(CAST(to_json(g0) AS VARCHAR), 'null') END,
                             CASE WHEN dt THEN '"tipologia":' || coalesce(CAST(to_json(t0) AS VARCHAR), 'null') END) || '}' AS old_values,
       '{' || concat_ws(',', CASE WHEN dc THEN '"current_tier":' || coalesce(CAST(to_json(c1) AS VARCHAR), 'null') END,
                             CASE WHEN dg THEN '"guesty_id":' || coalesce(CAST(to_json(g1) AS VARCHAR), 'null') END,
                             CASE WHEN dt THEN '"tipologia":' || coalesce(CAST(to_json(t1) AS VARCHAR), 'null') END) || '}' AS new_values
FROM d WHERE dc OR dg OR dt
"""
