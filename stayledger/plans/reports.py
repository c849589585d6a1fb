"""Marketing and master-export reports over current stays.

Measures are defined once here.  Live means CONFIRMED or COMPLETED.  Money and
ADR round to cents, stay length and percentages to one decimal, halves away
from zero.  Every report aggregates the fact side first and joins dimensions
after (or attaches guest attributes through `lookup`, which spreads the many
guest-less stays instead of piling them on one reducer).  Top-k reports end in
an ordered limit that Spark plans as a per-partition top-k plus a final merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayledger.functions.money import is_live, pct, ratio, ratio_dec, sum_if, to_money, zero_if_null
from stayledger.operators.current import CURRENT_STAYS_FULL_SQL
from stayledger.operators.joins import lookup
from stayledger.operators.stats import exact_median
from stayledger.plans import sqltext as q
from stayledger.plans.views import guest_rollup
from stayledger.sources.tables import Tables

CUR = f"({CURRENT_STAYS_FULL_SQL})"


def _live() -> Column:
    return is_live(F.col("status"))


def with_guest(cur: DataFrame, guests: DataFrame, others: dict[str, Column | str] | None = None) -> DataFrame:
    """Attach the guest's country, city, email, name and phone, and `others`, to each stay."""
    return lookup(
        cur,
        guests,
        "guest_id",
        "reservation_id",
        {
            "country_code": "country_code",
            "city": "city",
            "guest_email": "email_normalized",
            "guest_name": "name",
            "guest_phone": "phone",
        }
        | (others or {}),
    )


def with_property(cur: DataFrame, properties: DataFrame, how: str = "left") -> DataFrame:
    return lookup(
        cur,
        properties,
        "property_id",
        "reservation_id",
        {"canonical_name": "canonical_name", "display_name": "display_name"},
        how=how,
    )


def _pax() -> Column:
    return zero_if_null(F.col("adults")) + zero_if_null(F.col("children"))


def _live_money(col: str) -> Column:
    return sum_if(_live(), F.col(col)).cast("decimal(14,2)")


# ---------------------------------------------------------------- summary_by_year

def summary_by_year(cur: DataFrame, guests: DataFrame) -> DataFrame:
    """Per check-in year 2020-2030: counts by status, live money, averages and contact coverage."""
    s = with_guest(cur, guests).withColumn("year", F.year("checkin_date"))
    s = s.filter(F.col("year").between(2020, 2030))
    g = s.groupBy("year").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(_live()).alias("live"),
        F.count_if(F.col("status") == "CANCELLED").alias("cancelled"),
        _live_money("gross_total").alias("gross"),
        _live_money("cleaning_fee_gross").alias("cleaning"),
        _live_money("pa_revenue_gross").alias("pa_revenue"),
        _live_money("owner_share").alias("owner_share"),
        sum_if(_live(), F.col("nights")).alias("_ln"),
        F.count(F.when(_live(), F.col("nights"))).alias("_lnc"),
        sum_if(_live(), F.col("gross_total")).alias("_lg"),
        F.count(F.when(_live(), F.col("gross_total"))).alias("_lgc"),
        F.count_if(F.col("country_code").isNotNull()).alias("with_country"),
        F.count_if(F.col("city").isNotNull()).alias("with_city"),
        F.count_if(F.col("guest_email").isNotNull()).alias("with_email"),
    )
    return g.select(
        F.col("year").cast("int"),
        F.col("total").cast("bigint"),
        F.col("live").cast("bigint"),
        F.col("cancelled").cast("bigint"),
        "gross", "cleaning", "pa_revenue", "owner_share",
        ratio(F.col("_ln"), F.col("_lnc"), 1, 6).alias("avg_nights"),
        ratio(F.col("_lg"), F.col("_lgc"), 0, 12).alias("avg_gross"),
        F.col("with_country").cast("bigint"),
        pct(F.col("with_country"), F.col("total")).alias("pct_country"),
        F.col("with_city").cast("bigint"),
        pct(F.col("with_city"), F.col("total")).alias("pct_city"),
        F.col("with_email").cast("bigint"),
        pct(F.col("with_email"), F.col("total")).alias("pct_email"),
    )


def run_summary_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return summary_by_year(t.current, t.guests)


SUMMARY_BY_YEAR_SQL = f"""
SELECT CAST(year(checkin_date) AS INTEGER) AS year, COUNT(*) AS total,
  COUNT(*) FILTER (WHERE {q.LIVE}) AS live, COUNT(*) FILTER (WHERE status = 'CANCELLED') AS cancelled,
  CAST(SUM(gross_total) FILTER (WHERE {q.LIVE}) AS DECIMAL(14,2)) AS gross,
  CAST(SUM(cleaning_fee_gross) FILTER (WHERE {q.LIVE}) AS DECIMAL(14,2)) AS cleaning,
  CAST(SUM(pa_revenue_gross) FILTER (WHERE {q.LIVE}) AS DECIMAL(14,2)) AS pa_revenue,
  CAST(SUM(c.owner_share) FILTER (WHERE {q.LIVE}) AS DECIMAL(14,2)) AS owner_share,
  {q.div(f"SUM(nights) FILTER (WHERE {q.LIVE})", f"COUNT(nights) FILTER (WHERE {q.LIVE})", 1, 6)} AS avg_nights,
  {q.div(f"SUM(gross_total) FILTER (WHERE {q.LIVE})", f"COUNT(gross_total) FILTER (WHERE {q.LIVE})", 0, 12)} AS avg_gross,
  COUNT(g.country_code) AS with_country, {q.pct("COUNT(g.country_code)", "COUNT(*)")} AS pct_country,
  COUNT(g.city) AS with_city, {q.pct("COUNT(g.city)", "COUNT(*)")} AS pct_city,
  COUNT(g.email_normalized) AS with_email, {q.pct("COUNT(g.email_normalized)", "COUNT(*)")} AS pct_email
FROM {CUR} c LEFT JOIN guests g ON g.id = c.guest_id
WHERE year(checkin_date) BETWEEN 2020 AND 2030
GROUP BY 1
"""

# ---------------------------------------------------------------- by_property


def by_property(cur: DataFrame, properties: DataFrame) -> DataFrame:
    """Per property over all years: counts by status, live money, ADR, stay length, cancellations."""
    g = cur.groupBy("property_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(_live()).alias("live"),
        F.count_if(F.col("status") == "CANCELLED").alias("cancelled"),
        sum_if(_live(), F.col("nights")).alias("_nights"),
        F.count(F.when(_live(), F.col("nights"))).alias("_nc"),
        _live_money("gross_total").alias("gross"),
        _live_money("pa_revenue_gross").alias("pa_revenue"),
        _live_money("owner_share").alias("owner_share"),
        F.max("checkin_date").alias("last_checkin"),
    )
    props = properties.select(F.col("id").alias("property_id"), "display_name")
    out = g.join(props, "property_id", "inner")
    return out.select(
        "property_id", "display_name",
        F.col("total").cast("bigint"), F.col("live").cast("bigint"), F.col("cancelled").cast("bigint"),
        F.col("_nights").cast("bigint").alias("nights"),
        "gross", "pa_revenue", "owner_share",
        F.when(F.col("_nights") > 0, ratio(F.col("gross"), F.col("_nights"), 2)).alias("adr"),
        ratio(F.col("_nights"), F.col("_nc"), 1, 6).alias("avg_stay"),
        pct(F.col("cancelled"), F.col("total")).alias("cancel_pct"),
        "last_checkin",
    )


def run_by_property(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return by_property(t.current, t.properties)


BY_PROPERTY_SQL = f"""
SELECT c.property_id, p.display_name, COUNT(*) AS total,
  COUNT(*) FILTER (WHERE c.{q.LIVE}) AS live, COUNT(*) FILTER (WHERE c.status = 'CANCELLED') AS cancelled,
  CAST(SUM(nights) FILTER (WHERE c.{q.LIVE}) AS BIGINT) AS nights,
  CAST(SUM(gross_total) FILTER (WHERE c.{q.LIVE}) AS DECIMAL(14,2)) AS gross,
  CAST(SUM(pa_revenue_gross) FILTER (WHERE c.{q.LIVE}) AS DECIMAL(14,2)) AS pa_revenue,
  CAST(SUM(owner_share) FILTER (WHERE c.{q.LIVE}) AS DECIMAL(14,2)) AS owner_share,
  CASE WHEN SUM(nights) FILTER (WHERE c.{q.LIVE}) > 0 THEN {q.div(f"SUM(gross_total) FILTER (WHERE c.{q.LIVE})", f"SUM(nights) FILTER (WHERE c.{q.LIVE})", 2)} END AS adr,
  {q.div(f"SUM(nights) FILTER (WHERE c.{q.LIVE})", f"COUNT(nights) FILTER (WHERE c.{q.LIVE})", 1, 6)} AS avg_stay,
  {q.pct("COUNT(*) FILTER (WHERE c.status = 'CANCELLED')", "COUNT(*)")} AS cancel_pct,
  MAX(checkin_date) AS last_checkin
FROM {CUR} c JOIN properties p ON p.id = c.property_id
GROUP BY c.property_id, p.display_name
"""

# ---------------------------------------------------------------- by_channel / by_guest_country


def _live_measures(grouped) -> DataFrame:
    return grouped.agg(
        F.count(F.lit(1)).alias("stays"),
        F.sum("gross_total").alias("_g"),
        F.count("gross_total").alias("_gc"),
        F.sum("pa_revenue_gross").alias("_pa"),
        F.sum("nights").alias("_n"),
        F.count("nights").alias("_nc"),
    )


def _live_measure_columns() -> list[Column]:
    return [
        F.col("stays").cast("bigint"),
        F.col("_g").cast("decimal(14,2)").alias("gross"),
        F.col("_pa").cast("decimal(14,2)").alias("pa_revenue"),
        ratio_dec(F.col("_g"), F.col("_gc"), 2).alias("avg_gross"),
        ratio(F.col("_n"), F.col("_nc"), 1, 6).alias("los"),
        F.when(F.col("_n") > 0, ratio(F.col("_g"), F.col("_n"), 2)).alias("adr"),
    ]


def by_channel(cur: DataFrame) -> DataFrame:
    """Live stays per booking channel as stored (NULL is its own group)."""
    g = _live_measures(cur.filter(_live()).groupBy("channel"))
    return g.select("channel", *_live_measure_columns())


def run_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    return by_channel(Tables(spark, base_dir).current)


def _live_measures_sql(key: str) -> str:
    return f"""COUNT(*) AS stays, CAST(SUM(gross_total) AS DECIMAL(14,2)) AS gross,
  CAST(SUM(pa_revenue_gross) AS DECIMAL(14,2)) AS pa_revenue,
  {q.div("SUM(gross_total)", "COUNT(gross_total)", 2)} AS avg_gross,
  {q.div("SUM(nights)", "COUNT(nights)", 1, 6)} AS los,
  CASE WHEN SUM(nights) > 0 THEN {q.div("SUM(gross_total)", "SUM(nights)", 2)} END AS adr"""


BY_CHANNEL_SQL = f"""
SELECT channel, {_live_measures_sql("channel")}
FROM {CUR} c WHERE {q.LIVE} GROUP BY channel
"""


def by_guest_country(cur: DataFrame, guests: DataFrame) -> DataFrame:
    """Live stays per known guest country."""
    s = with_guest(cur.filter(_live()), guests).filter(F.col("country_code").isNotNull())
    g = _live_measures(s.groupBy("country_code"))
    return g.select("country_code", *_live_measure_columns())


def run_by_guest_country(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return by_guest_country(t.current, t.guests)


BY_GUEST_COUNTRY_SQL = f"""
SELECT g.country_code, {_live_measures_sql("country_code")}
FROM {CUR} c JOIN guests g ON g.id = c.guest_id
WHERE {q.LIVE} AND g.country_code IS NOT NULL GROUP BY g.country_code
"""

# ---------------------------------------------------------------- country_profile


def country_profile(cur: DataFrame, properties: DataFrame, guests: DataFrame) -> DataFrame:
    """Marketing profile per guest country with at least one live stay."""
    s = with_property(with_guest(cur, guests).filter(F.col("country_code").isNotNull()), properties)
    lead_micros = F.unix_micros(F.to_timestamp("checkin_date")) - F.unix_micros("booked_at")
    booked_before = _live() & (lead_micros > 0)
    g = s.groupBy("country_code").agg(
        F.count_if(_live()).alias("live"),
        F.count(F.lit(1)).alias("_all"),
        F.count_if(F.col("status") == "CANCELLED").alias("_cancelled"),
        _live_money("gross_total").alias("gross"),
        _live_money("pa_revenue_gross").alias("pa_revenue"),
        _live_money("cleaning_fee_gross").alias("cleaning"),
        sum_if(_live(), F.col("gross_total")).alias("_g"),
        F.count(F.when(_live(), F.col("gross_total"))).alias("_gc"),
        sum_if(_live(), F.col("nights")).alias("_n"),
        F.count(F.when(_live(), F.col("nights"))).alias("_nc"),
        F.sum(F.when(booked_before, lead_micros.cast("decimal(38,0)"))).alias("_lead"),
        F.count_if(booked_before).alias("_leadc"),
        sum_if(_live(), _pax()).alias("_pax"),
        F.count_if(_live()).alias("_paxc"),
        sum_if(_live() & (F.col("channel") == "DIRECT"), F.col("gross_total")).alias("_direct"),
        F.mode(F.when(_live(), F.col("channel")), deterministic=True).alias("top_channel"),
    ).filter(F.col("live") > 0)
    # A country can have very many properties, so they are counted one row each.
    per_name = s.filter(_live() & F.col("canonical_name").isNotNull()).groupBy("country_code", "canonical_name").count()
    favourite = per_name.groupBy("country_code").agg(_most_frequent("count").alias("top_property"))
    g = g.join(favourite, "country_code", "left")
    return g.select(
        "country_code",
        F.col("live").cast("bigint"),
        "gross", "pa_revenue", "cleaning",
        F.when(F.col("_n") > 0, ratio(F.col("_g"), F.col("_n"), 2)).alias("adr"),
        ratio(F.col("_n"), F.col("_nc"), 1, 6).alias("los"),
        ratio_dec(F.col("_g"), F.col("_gc"), 0, 12).alias("avg_gross"),
        F.round(F.try_divide(F.col("_lead"), F.col("_leadc") * F.lit(86_400_000_000)), 0)
        .cast("decimal(8,0)").alias("avg_lead"),
        ratio(F.col("_pax"), F.col("_paxc"), 1, 6).alias("avg_pax"),
        pct(F.col("_cancelled"), F.col("_all")).alias("cancel_pct"),
        F.when(F.col("_g") != 0, pct(zero_if_null(F.col("_direct")), F.col("_g"))).alias("direct_pct"),
        "top_channel",
        "top_property",
    )


def run_country_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return country_profile(t.current, t.properties, t.guests)


_LEAD_US = "(epoch_us(CAST(checkin_date AS TIMESTAMPTZ)) - epoch_us(booked_at))"

COUNTRY_PROFILE_SQL = f"""
WITH s AS (
  SELECT c.*, g.country_code, p.canonical_name, COALESCE(adults,0) + COALESCE(children,0) AS pax2
  FROM {CUR} c JOIN guests g ON g.id = c.guest_id LEFT JOIN properties p ON p.id = c.property_id
  WHERE g.country_code IS NOT NULL
), ch AS (
  SELECT country_code, channel AS top_channel FROM (
    SELECT country_code, channel, row_number() OVER (PARTITION BY country_code ORDER BY COUNT(*) DESC, channel) rn
    FROM s WHERE {q.LIVE} AND channel IS NOT NULL GROUP BY 1, 2) WHERE rn = 1
), pr AS (
  SELECT country_code, canonical_name AS top_property FROM (
    SELECT country_code, canonical_name, row_number() OVER (PARTITION BY country_code ORDER BY COUNT(*) DESC, canonical_name) rn
    FROM s WHERE {q.LIVE} AND canonical_name IS NOT NULL GROUP BY 1, 2) WHERE rn = 1
), a AS (
  SELECT country_code,
    COUNT(*) FILTER (WHERE {q.LIVE}) AS live,
    CAST(SUM(gross_total) FILTER (WHERE {q.LIVE}) AS DECIMAL(14,2)) AS gross,
    CAST(SUM(pa_revenue_gross) FILTER (WHERE {q.LIVE}) AS DECIMAL(14,2)) AS pa_revenue,
    CAST(SUM(cleaning_fee_gross) FILTER (WHERE {q.LIVE}) AS DECIMAL(14,2)) AS cleaning,
    CASE WHEN SUM(nights) FILTER (WHERE {q.LIVE}) > 0 THEN {q.div(f"SUM(gross_total) FILTER (WHERE {q.LIVE})", f"SUM(nights) FILTER (WHERE {q.LIVE})", 2)} END AS adr,
    {q.div(f"SUM(nights) FILTER (WHERE {q.LIVE})", f"COUNT(nights) FILTER (WHERE {q.LIVE})", 1, 6)} AS los,
    {q.div(f"SUM(gross_total) FILTER (WHERE {q.LIVE})", f"COUNT(gross_total) FILTER (WHERE {q.LIVE})", 0, 12)} AS avg_gross,
    CAST(ROUND(CAST(SUM({_LEAD_US}) FILTER (WHERE {q.LIVE} AND {_LEAD_US} > 0) AS DOUBLE)
         / (COUNT(*) FILTER (WHERE {q.LIVE} AND {_LEAD_US} > 0)) / 86400000000.0, 0) AS DECIMAL(8,0)) AS avg_lead,
    {q.div(f"SUM(pax2) FILTER (WHERE {q.LIVE})", f"COUNT(*) FILTER (WHERE {q.LIVE})", 1, 6)} AS avg_pax,
    {q.pct("COUNT(*) FILTER (WHERE status = 'CANCELLED')", "COUNT(*)")} AS cancel_pct,
    CASE WHEN SUM(gross_total) FILTER (WHERE {q.LIVE}) <> 0 THEN {q.pct(f"COALESCE(SUM(gross_total) FILTER (WHERE {q.LIVE} AND channel = 'DIRECT'), 0)", f"SUM(gross_total) FILTER (WHERE {q.LIVE})")} END AS direct_pct
  FROM s GROUP BY country_code
)
SELECT a.*, ch.top_channel, pr.top_property FROM a LEFT JOIN ch USING (country_code) LEFT JOIN pr USING (country_code)
WHERE live > 0
"""

# ---------------------------------------------------------------- top_cities


def _most_frequent(count: str) -> Column:
    """The property name with the highest `count` in a group, then the first in the alphabet."""
    name = F.col("canonical_name")
    return F.min_by(name, F.when(name.isNotNull(), F.struct(-F.col(count), name)))


def top_cities(cur: DataFrame, properties: DataFrame, guests: DataFrame, k: int = 200) -> DataFrame:
    """The k guest home cities with most live gross, each with at least two live stays."""
    s = with_guest(cur.filter(_live()), guests).filter(
        F.col("country_code").isNotNull() & F.col("city").isNotNull() & (F.col("city") != "-")
    )
    s = with_property(s, properties)
    keys = ["country_code", "city"]
    per_name = _live_measures(s.groupBy(*keys, "canonical_name"))
    sums = [F.sum(c).alias(c) for c in per_name.columns if c not in (*keys, "canonical_name")]
    g = per_name.groupBy(*keys).agg(_most_frequent("stays").alias("top_property"), *sums).filter(F.col("stays") >= 2)
    ranked = g.select(
        "country_code", "city", F.col("stays").cast("bigint"),
        F.col("_g").cast("decimal(14,2)").alias("gross"),
        F.col("_pa").cast("decimal(14,2)").alias("pa_revenue"),
        F.when(F.col("_n") > 0, ratio(F.col("_g"), F.col("_n"), 2)).alias("adr"),
        ratio(F.col("_n"), F.col("_nc"), 1, 6).alias("los"),
        "top_property",
    )
    order = [F.col("gross").desc_nulls_last(), F.col("country_code").asc(), F.col("city").asc()]
    top = ranked.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *ranked.columns)


def run_top_cities(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return top_cities(t.current, t.properties, t.guests)


TOP_CITIES_SQL = f"""
WITH s AS (
  SELECT c.*, g.country_code, g.city, p.canonical_name
  FROM {CUR} c JOIN guests g ON g.id = c.guest_id LEFT JOIN properties p ON p.id = c.property_id
  WHERE c.{q.LIVE} AND g.country_code IS NOT NULL AND g.city IS NOT NULL AND g.city <> '-'
), tp AS (
  SELECT country_code, city, canonical_name AS top_property FROM (
    SELECT country_code, city, canonical_name,
           row_number() OVER (PARTITION BY country_code, city ORDER BY COUNT(*) DESC, canonical_name) rn
    FROM s WHERE canonical_name IS NOT NULL GROUP BY 1, 2, 3) WHERE rn = 1
), a AS (
  SELECT country_code, city, COUNT(*) AS stays, CAST(SUM(gross_total) AS DECIMAL(14,2)) AS gross,
    CAST(SUM(pa_revenue_gross) AS DECIMAL(14,2)) AS pa_revenue,
    CASE WHEN SUM(nights) > 0 THEN {q.div("SUM(gross_total)", "SUM(nights)", 2)} END AS adr,
    {q.div("SUM(nights)", "COUNT(nights)", 1, 6)} AS los
  FROM s GROUP BY 1, 2 HAVING COUNT(*) >= 2
)
SELECT CAST(row_number() OVER (ORDER BY gross DESC NULLS LAST, country_code, city) AS INTEGER) AS rank, a.*, tp.top_property
FROM a LEFT JOIN tp USING (country_code, city)
ORDER BY rank LIMIT 200
"""

# ---------------------------------------------------------------- guest_value_audience


def guest_value_audience(cur: DataFrame, guests: DataFrame) -> DataFrame:
    """Guests with an email and live spend > 0, with split name and contact fields."""
    g = cur.filter(F.col("guest_id").isNotNull()).groupBy("guest_id").agg(
        F.count(F.lit(1)).alias("bookings"),
        sum_if(_live(), F.col("gross_total")).alias("_spend"),
        sum_if(_live(), F.col("nights")).alias("_n"),
    ).filter(F.col("_spend") > 0)
    gu = guests.filter(F.col("email_normalized").isNotNull()).select(
        F.col("id").alias("guest_id"), F.col("email_normalized").alias("email"), "name", "country_code", "city", "phone"
    )
    name = F.trim(F.col("name"))
    space = F.instr(name, " ")
    out = g.join(gu, "guest_id", "inner")
    return out.select(
        "guest_id", "email",
        F.when(space > 0, F.substring_index(name, " ", 1)).otherwise(name).alias("first_name"),
        F.when(space > 0, F.expr("substring(trim(name), instr(trim(name), ' ') + 1)")).alias("last_name"),
        "country_code", "city", "phone",
        F.col("bookings").cast("bigint"),
        F.col("_spend").cast("decimal(14,2)").alias("spend"),
        F.when(F.col("_n") > 0, ratio(F.col("_spend"), F.col("_n"), 2)).alias("adr"),
    )


def run_guest_value_audience(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return guest_value_audience(t.current, t.guests)


GUEST_VALUE_AUDIENCE_SQL = f"""
WITH a AS (
  SELECT guest_id, COUNT(*) AS bookings, SUM(gross_total) FILTER (WHERE {q.LIVE}) AS spend,
         SUM(nights) FILTER (WHERE {q.LIVE}) AS n
  FROM {CUR} c WHERE guest_id IS NOT NULL GROUP BY guest_id HAVING SUM(gross_total) FILTER (WHERE {q.LIVE}) > 0
)
SELECT a.guest_id, g.email_normalized AS email,
  CASE WHEN strpos(trim(g.name), ' ') > 0 THEN split_part(trim(g.name), ' ', 1) ELSE trim(g.name) END AS first_name,
  CASE WHEN strpos(trim(g.name), ' ') > 0 THEN substr(trim(g.name), strpos(trim(g.name), ' ') + 1) END AS last_name,
  g.country_code, g.city, g.phone, a.bookings, CAST(a.spend AS DECIMAL(14,2)) AS spend,
  CASE WHEN a.n > 0 THEN {q.div("a.spend", "a.n", 2)} END AS adr
FROM a JOIN guests g ON g.id = a.guest_id WHERE g.email_normalized IS NOT NULL
"""

# ---------------------------------------------------------------- seasonality_matrix


def seasonality_matrix(cur: DataFrame, from_year: int = 2024) -> DataFrame:
    """Dense 12 x 12 grid of live stays by booking month (rows) and check-in month (columns)."""
    s = cur.filter(_live() & (F.year("checkin_date") >= from_year) & F.col("booked_at").isNotNull())
    months = list(range(1, 13))
    # Pivot values are listed, so Spark needs no extra pass to discover them.
    grid = (
        s.withColumn("_cm", F.month("checkin_date"))
        .groupBy(F.month("booked_at").alias("booking_month"))
        .pivot("_cm", months)
        .count()
    )
    names = [f"m{m:02d}" for m in months]
    frame = cur.sparkSession.range(1, 13).select(F.col("id").cast("int").alias("booking_month"))
    out = frame.join(grid, "booking_month", "left")
    cells = [zero_if_null(F.col(str(m))).cast("bigint").alias(n) for m, n in zip(months, names)]
    out = out.select("booking_month", *cells)
    total = sum((F.col(n) for n in names[1:]), F.col(names[0]))
    return out.select("*", total.cast("bigint").alias("total"))


def run_seasonality_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return seasonality_matrix(Tables(spark, base_dir).current)


SEASONALITY_MATRIX_SQL = f"""
WITH s AS (
  SELECT month(booked_at) AS bm, month(checkin_date) AS cm FROM {CUR} c
  WHERE {q.LIVE} AND year(checkin_date) >= 2024 AND booked_at IS NOT NULL
)
SELECT CAST(m.i AS INTEGER) AS booking_month,
  {", ".join(f"COUNT(s.cm) FILTER (WHERE s.cm = {i}) AS m{i:02d}" for i in range(1, 13))},
  COUNT(s.cm) AS total
FROM range(1, 13) m(i) LEFT JOIN s ON s.bm = m.i GROUP BY m.i
"""

# ---------------------------------------------------------------- channel_by_country


def channel_by_country(cur: DataFrame, guests: DataFrame) -> DataFrame:
    """Live stays per (country, channel) with at least two stays and their share of country gross."""
    s = with_guest(cur.filter(_live()), guests).filter(F.col("country_code").isNotNull())
    g = s.groupBy("country_code", "channel").agg(
        F.count(F.lit(1)).alias("stays"),
        F.sum("gross_total").alias("_g"),
        F.sum("pa_revenue_gross").alias("_pa"),
    )
    # Country totals include pairs filtered out below; the window runs over the small aggregate.
    g = g.withColumn("_cg", F.sum("_g").over(Window.partitionBy("country_code"))).filter(F.col("stays") >= 2)
    return g.select(
        "country_code", "channel", F.col("stays").cast("bigint"),
        F.col("_g").cast("decimal(14,2)").alias("gross"),
        F.col("_pa").cast("decimal(14,2)").alias("pa_revenue"),
        F.when(F.col("_cg") != 0, pct(F.col("_g"), F.col("_cg"))).alias("pct_of_country"),
    )


def run_channel_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return channel_by_country(t.current, t.guests)


CHANNEL_BY_COUNTRY_SQL = f"""
WITH a AS (
  SELECT g.country_code, c.channel, COUNT(*) AS stays, SUM(gross_total) AS gr, SUM(pa_revenue_gross) AS pa
  FROM {CUR} c JOIN guests g ON g.id = c.guest_id
  WHERE {q.LIVE} AND g.country_code IS NOT NULL GROUP BY 1, 2
), b AS (SELECT *, SUM(gr) OVER (PARTITION BY country_code) AS cg FROM a)
SELECT country_code, channel, stays, CAST(gr AS DECIMAL(14,2)) AS gross, CAST(pa AS DECIMAL(14,2)) AS pa_revenue,
  CASE WHEN cg <> 0 THEN {q.pct("gr", "cg")} END AS pct_of_country
FROM b WHERE stays >= 2
"""

# ---------------------------------------------------------------- top_properties


def top_properties(cur: DataFrame, properties: DataFrame, guests: DataFrame, k: int = 50) -> DataFrame:
    """The k properties with most live gross, with size, money, stay shape and favourite country and channel."""
    s = with_guest(cur.filter(_live()), guests)
    g = s.groupBy("property_id").agg(
        F.count(F.lit(1)).alias("stays"),
        F.sum("gross_total").alias("_g"),
        F.sum("pa_revenue_gross").alias("_pa"),
        F.sum("nights").alias("_n"),
        F.count("nights").alias("_nc"),
        F.sum(F.when(F.col("channel") == "DIRECT", F.col("gross_total"))).alias("_direct"),
        F.mode("country_code", deterministic=True).alias("top_country"),
        F.mode("channel", deterministic=True).alias("top_channel"),
    )
    props = properties.select(
        F.col("id").alias("property_id"), "canonical_name", "current_tier", "bedrooms", "region"
    )
    j = g.join(props, "property_id", "inner")
    ranked = j.select(
        "property_id", "canonical_name", "current_tier", "bedrooms", "region",
        F.col("stays").cast("bigint"),
        F.col("_g").cast("decimal(14,2)").alias("gross"),
        F.col("_pa").cast("decimal(14,2)").alias("pa_revenue"),
        F.when(F.col("_n") > 0, ratio(F.col("_g"), F.col("_n"), 2)).alias("adr"),
        ratio(F.col("_n"), F.col("_nc"), 1, 6).alias("los"),
        F.when(F.col("_g") != 0, pct(zero_if_null(F.col("_direct")), F.col("_g"))).alias("direct_pct"),
        "top_country", "top_channel",
    )
    order = [F.col("gross").desc_nulls_last(), F.col("property_id").asc()]
    top = ranked.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *ranked.columns)


def run_top_properties(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return top_properties(t.current, t.properties, t.guests)


TOP_PROPERTIES_SQL = f"""
WITH s AS (
  SELECT c.*, g.country_code FROM {CUR} c LEFT JOIN guests g ON g.id = c.guest_id WHERE {q.LIVE}
), tc AS (
  SELECT property_id, country_code AS top_country FROM (
    SELECT property_id, country_code, row_number() OVER (PARTITION BY property_id ORDER BY COUNT(*) DESC, country_code) rn
    FROM s WHERE country_code IS NOT NULL GROUP BY 1, 2) WHERE rn = 1
), th AS (
  SELECT property_id, channel AS top_channel FROM (
    SELECT property_id, channel, row_number() OVER (PARTITION BY property_id ORDER BY COUNT(*) DESC, channel) rn
    FROM s WHERE channel IS NOT NULL GROUP BY 1, 2) WHERE rn = 1
), a AS (
  SELECT s.property_id, COUNT(*) AS stays, SUM(gross_total) AS gr, SUM(pa_revenue_gross) AS pa, SUM(nights) AS n,
         COUNT(nights) AS nc, SUM(gross_total) FILTER (WHERE channel = 'DIRECT') AS d
  FROM s GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY a.gr DESC NULLS LAST, a.property_id) AS INTEGER) AS rank,
  a.property_id, p.canonical_name, p.current_tier, p.bedrooms, p.region, a.stays,
  CAST(a.gr AS DECIMAL(14,2)) AS gross, CAST(a.pa AS DECIMAL(14,2)) AS pa_revenue,
  CASE WHEN a.n > 0 THEN {q.div("a.gr", "a.n", 2)} END AS adr,
  {q.div("a.n", "a.nc", 1, 6)} AS los,
  CASE WHEN a.gr <> 0 THEN {q.pct("COALESCE(a.d, 0)", "a.gr")} END AS direct_pct,
  tc.top_country, th.top_channel
FROM a JOIN properties p ON p.id = a.property_id
LEFT JOIN tc ON tc.property_id = a.property_id LEFT JOIN th ON th.property_id = a.property_id
ORDER BY rank LIMIT 50
"""

# ---------------------------------------------------------------- repeat_guests


def repeat_guests(cur: DataFrame, guests: DataFrame, k: int = 200) -> DataFrame:
    """The k named guests with most live spend among those with at least two live stays."""
    g = cur.filter(F.col("guest_id").isNotNull()).groupBy("guest_id").agg(
        F.count_if(_live()).alias("stays"),
        sum_if(_live(), F.col("gross_total")).alias("_spend"),
        sum_if(_live(), F.col("nights")).alias("_n"),
        F.min("checkin_date").alias("first_checkin"),
        F.max("checkin_date").alias("last_checkin"),
    ).filter(F.col("stays") >= 2)
    gu = guests.filter(F.col("name").isNotNull()).select(F.col("id").alias("guest_id"), "name", "country_code")
    j = g.join(gu, "guest_id", "inner")
    ranked = j.select(
        "guest_id", "name", "country_code", F.col("stays").cast("bigint"),
        F.col("_spend").cast("decimal(14,2)").alias("spend"),
        F.when(F.col("_n") > 0, ratio(F.col("_spend"), F.col("_n"), 2)).alias("adr"),
        "first_checkin", "last_checkin",
    )
    order = [F.col("spend").desc_nulls_last(), F.col("guest_id").asc()]
    top = ranked.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *ranked.columns)


def run_repeat_guests(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return repeat_guests(t.current, t.guests)


REPEAT_GUESTS_SQL = f"""
WITH a AS (
  SELECT guest_id, COUNT(*) FILTER (WHERE {q.LIVE}) AS stays, SUM(gross_total) FILTER (WHERE {q.LIVE}) AS spend,
         SUM(nights) FILTER (WHERE {q.LIVE}) AS n, MIN(checkin_date) AS first_checkin, MAX(checkin_date) AS last_checkin
  FROM {CUR} c WHERE guest_id IS NOT NULL GROUP BY guest_id HAVING COUNT(*) FILTER (WHERE {q.LIVE}) >= 2
)
SELECT CAST(row_number() OVER (ORDER BY a.spend DESC NULLS LAST, a.guest_id) AS INTEGER) AS rank,
  a.guest_id, g.name, g.country_code, a.stays, CAST(a.spend AS DECIMAL(14,2)) AS spend,
  CASE WHEN a.n > 0 THEN {q.div("a.spend", "a.n", 2)} END AS adr, a.first_checkin, a.last_checkin
FROM a JOIN guests g ON g.id = a.guest_id WHERE g.name IS NOT NULL
ORDER BY rank LIMIT 200
"""

# ---------------------------------------------------------------- lead_time_distribution


def lead_time_distribution(cur: DataFrame, guests: DataFrame, min_stays: int = 5) -> DataFrame:
    """Lead time per guest country (with at least `min_stays`), plus an ALL row over every stay.

    The ALL row is a second grouping of the same rows; the exact median runs in
    two histogram passes so neither grouping is gathered into one task.
    """
    s = with_guest(cur.filter(_live()), guests)
    micros = F.unix_micros(F.to_timestamp("checkin_date")) - F.unix_micros("booked_at")
    s = s.filter(micros > 0).select(
        "country_code", (micros / F.lit(86_400_000_000.0)).alias("lead"), micros.cast("decimal(38,0)").alias("_us")
    )
    both = s.filter(F.col("country_code").isNotNull()).unionByName(
        s.withColumn("country_code", F.lit("ALL"))
    )
    lead = F.col("lead")
    g = both.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("stays"),
        F.sum("_us").alias("_sum_us"),
        F.count_if(lead < 7).alias("_a"),
        F.count_if((lead >= 7) & (lead <= 30)).alias("_b"),
        F.count_if((lead >= 30) & (lead <= 90)).alias("_c"),
        F.count_if(lead > 90).alias("_d"),
    ).filter((F.col("stays") >= min_stays) | (F.col("country_code") == "ALL"))
    med = exact_median(both, "country_code", "lead")
    out = g.join(med, "country_code", "left")
    return out.select(
        "country_code", F.col("stays").cast("bigint"),
        F.round(F.col("_sum_us") / (F.col("stays") * F.lit(86_400_000_000)), 0).cast("decimal(8,0)").alias("avg_lead"),
        F.round(F.col("median").cast("decimal(20,8)"), 0).cast("decimal(8,0)").alias("median_lead"),
        pct(F.col("_a"), F.col("stays")).alias("pct_lt7"),
        pct(F.col("_b"), F.col("stays")).alias("pct_7_30"),
        pct(F.col("_c"), F.col("stays")).alias("pct_30_90"),
        pct(F.col("_d"), F.col("stays")).alias("pct_gt90"),
    )


def run_lead_time_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return lead_time_distribution(t.current, t.guests)


LEAD_TIME_DISTRIBUTION_SQL = f"""
WITH s AS (
  SELECT g.country_code, {_LEAD_US} / 86400000000.0 AS lead, {_LEAD_US} AS us
  FROM {CUR} c LEFT JOIN guests g ON g.id = c.guest_id
  WHERE {q.LIVE} AND {_LEAD_US} > 0
), b AS (
  SELECT country_code, lead, us FROM s WHERE country_code IS NOT NULL
  UNION ALL SELECT 'ALL', lead, us FROM s
)
SELECT country_code, COUNT(*) AS stays,
  CAST(ROUND(CAST(SUM(us) AS DOUBLE) / COUNT(*) / 86400000000.0, 0) AS DECIMAL(8,0)) AS avg_lead,
  CAST(ROUND(CAST(quantile_cont(lead, 0.5) AS DECIMAL(20,8)), 0) AS DECIMAL(8,0)) AS median_lead,
  {q.pct("COUNT(*) FILTER (WHERE lead < 7)", "COUNT(*)")} AS pct_lt7,
  {q.pct("COUNT(*) FILTER (WHERE lead >= 7 AND lead <= 30)", "COUNT(*)")} AS pct_7_30,
  {q.pct("COUNT(*) FILTER (WHERE lead >= 30 AND lead <= 90)", "COUNT(*)")} AS pct_30_90,
  {q.pct("COUNT(*) FILTER (WHERE lead > 90)", "COUNT(*)")} AS pct_gt90
FROM b GROUP BY country_code HAVING COUNT(*) >= 5 OR country_code = 'ALL'
"""

# ---------------------------------------------------------------- direct_vs_ota


def direct_vs_ota(cur: DataFrame, guests: DataFrame, min_stays: int = 3) -> DataFrame:
    """Live gross per guest country split into direct, the two big portals and the rest."""
    s = with_guest(cur.filter(_live()), guests).filter(F.col("country_code").isNotNull())
    ch = F.col("channel")
    gross = F.col("gross_total")
    other = ch.isNull() | ~ch.isin("DIRECT", "AIRBNB", "BOOKING")
    g = s.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("stays"),
        F.sum(gross).alias("_g"),
        F.sum(F.when(ch == "DIRECT", gross)).alias("_d"),
        F.sum(F.when(ch == "AIRBNB", gross)).alias("_a"),
        F.sum(F.when(ch == "BOOKING", gross)).alias("_b"),
        F.sum(F.when(other, gross)).alias("_o"),
    ).filter(F.col("stays") >= min_stays)

    def money(c: str) -> Column:
        return zero_if_null(F.col(c)).cast("decimal(14,2)")

    return g.select(
        "country_code", F.col("stays").cast("bigint"),
        F.col("_g").cast("decimal(14,2)").alias("gross"),
        money("_d").alias("direct_gross"), money("_a").alias("airbnb_gross"),
        money("_b").alias("booking_gross"), money("_o").alias("other_gross"),
        F.when(F.col("_g") > 0, pct(zero_if_null(F.col("_d")), F.col("_g"))).alias("direct_pct"),
    )


def run_direct_vs_ota(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return direct_vs_ota(t.current, t.guests)


DIRECT_VS_OTA_SQL = f"""
SELECT g.country_code, COUNT(*) AS stays, CAST(SUM(gross_total) AS DECIMAL(14,2)) AS gross,
  CAST(COALESCE(SUM(gross_total) FILTER (WHERE channel = 'DIRECT'), 0) AS DECIMAL(14,2)) AS direct_gross,
  CAST(COALESCE(SUM(gross_total) FILTER (WHERE channel = 'AIRBNB'), 0) AS DECIMAL(14,2)) AS airbnb_gross,
  CAST(COALESCE(SUM(gross_total) FILTER (WHERE channel = 'BOOKING'), 0) AS DECIMAL(14,2)) AS booking_gross,
  CAST(COALESCE(SUM(gross_total) FILTER (WHERE channel IS NULL OR channel NOT IN ('DIRECT','AIRBNB','BOOKING')), 0) AS DECIMAL(14,2)) AS other_gross,
  CASE WHEN SUM(gross_total) > 0 THEN {q.pct("COALESCE(SUM(gross_total) FILTER (WHERE channel = 'DIRECT'), 0)", "SUM(gross_total)")} END AS direct_pct
FROM {CUR} c JOIN guests g ON g.id = c.guest_id
WHERE {q.LIVE} AND g.country_code IS NOT NULL GROUP BY 1 HAVING COUNT(*) >= 3
"""

# ---------------------------------------------------------------- headline_summary / headline_by_year


def headline_summary(cur: DataFrame, guests: DataFrame) -> DataFrame:
    """One-row headline of live business plus reach over all current stays."""
    s = with_guest(cur, guests)
    g = s.agg(
        F.count_if(_live()).alias("stays"),
        sum_if(_live(), F.col("gross_total")).alias("_g"),
        sum_if(_live(), F.col("pa_revenue_gross")).alias("_pa"),
        sum_if(_live(), F.col("cleaning_fee_gross")).alias("_cl"),
        sum_if(_live(), F.col("nights")).alias("_n"),
        F.count(F.when(_live(), F.col("nights"))).alias("_nc"),
        sum_if(_live() & (F.col("channel") == "DIRECT"), F.col("gross_total")).alias("_d"),
        F.count_distinct("country_code").alias("countries"),
        F.count_distinct(F.when(F.col("guest_email").isNotNull(), F.col("guest_id"))).alias("emailed_guests"),
    )
    return g.select(
        F.col("stays").cast("bigint"),
        to_money(F.col("_g"), 14, 0).alias("gross"),
        to_money(F.col("_pa"), 14, 0).alias("pa_revenue"),
        to_money(F.col("_cl"), 14, 0).alias("cleaning"),
        F.when(F.col("_n") > 0, ratio(F.col("_g"), F.col("_n"), 2)).alias("adr"),
        ratio(F.col("_n"), F.col("_nc"), 1, 6).alias("los"),
        pct(zero_if_null(F.col("_d")), F.col("_g")).alias("direct_pct"),
        F.col("countries").cast("bigint"),
        F.col("emailed_guests").cast("bigint"),
    )


def run_headline_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return headline_summary(t.current, t.guests)


HEADLINE_SUMMARY_SQL = f"""
SELECT COUNT(*) FILTER (WHERE {q.LIVE}) AS stays,
  CAST(ROUND(SUM(gross_total) FILTER (WHERE {q.LIVE}), 0) AS DECIMAL(14,0)) AS gross,
  CAST(ROUND(SUM(pa_revenue_gross) FILTER (WHERE {q.LIVE}), 0) AS DECIMAL(14,0)) AS pa_revenue,
  CAST(ROUND(SUM(cleaning_fee_gross) FILTER (WHERE {q.LIVE}), 0) AS DECIMAL(14,0)) AS cleaning,
  CASE WHEN SUM(nights) FILTER (WHERE {q.LIVE}) > 0 THEN {q.div(f"SUM(gross_total) FILTER (WHERE {q.LIVE})", f"SUM(nights) FILTER (WHERE {q.LIVE})", 2)} END AS adr,
  {q.div(f"SUM(nights) FILTER (WHERE {q.LIVE})", f"COUNT(nights) FILTER (WHERE {q.LIVE})", 1, 6)} AS los,
  {q.pct(f"COALESCE(SUM(gross_total) FILTER (WHERE {q.LIVE} AND channel = 'DIRECT'), 0)", f"SUM(gross_total) FILTER (WHERE {q.LIVE})")} AS direct_pct,
  COUNT(DISTINCT g.country_code) AS countries,
  COUNT(DISTINCT CASE WHEN g.email_normalized IS NOT NULL THEN c.guest_id END) AS emailed_guests
FROM {CUR} c LEFT JOIN guests g ON g.id = c.guest_id
"""


def headline_by_year(cur: DataFrame, first_year: int = 2022, last_year: int = 2026) -> DataFrame:
    """Live stays, gross, manager revenue and ADR per check-in year."""
    s = cur.filter(_live()).withColumn("year", F.year("checkin_date")).filter(
        F.col("year").between(first_year, last_year)
    )
    g = s.groupBy("year").agg(
        F.count(F.lit(1)).alias("stays"),
        F.sum("gross_total").alias("_g"),
        F.sum("pa_revenue_gross").alias("_pa"),
        F.sum("nights").alias("_n"),
    )
    return g.select(
        F.col("year").cast("int"), F.col("stays").cast("bigint"),
        to_money(F.col("_g"), 14, 0).alias("gross"),
        to_money(F.col("_pa"), 14, 0).alias("pa_revenue"),
        F.when(F.col("_n") > 0, ratio(F.col("_g"), F.col("_n"), 2)).alias("adr"),
    )


def run_headline_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return headline_by_year(Tables(spark, base_dir).current)


HEADLINE_BY_YEAR_SQL = f"""
SELECT CAST(year(checkin_date) AS INTEGER) AS year, COUNT(*) AS stays,
  CAST(ROUND(SUM(gross_total), 0) AS DECIMAL(14,0)) AS gross,
  CAST(ROUND(SUM(pa_revenue_gross), 0) AS DECIMAL(14,0)) AS pa_revenue,
  CASE WHEN SUM(nights) > 0 THEN {q.div("SUM(gross_total)", "SUM(nights)", 2)} END AS adr
FROM {CUR} c WHERE {q.LIVE} AND year(checkin_date) BETWEEN 2022 AND 2026 GROUP BY 1
"""

# ---------------------------------------------------------------- source_status_by_year


def source_status_by_year(cur: DataFrame, source: str = "guesty") -> DataFrame:
    """One source system's current stays by check-in year 2022-2027 and status."""
    s = cur.filter(F.col("source_system") == source).withColumn("year", F.year("checkin_date"))
    s = s.filter(F.col("year").between(2022, 2027))
    g = s.groupBy("year", "status").agg(
        F.count(F.lit(1)).alias("stays"),
        F.sum("gross_total").alias("_g"),
        F.sum("cleaning_fee_gross").alias("_c"),
    )
    return g.select(
        F.col("year").cast("int"), "status", F.col("stays").cast("bigint"),
        to_money(F.col("_g"), 14, 0).alias("gross"), to_money(F.col("_c"), 14, 0).alias("cleaning"),
    )


def run_source_status_by_year(spark: SparkSession, base_dir: str, source: str = "guesty") -> DataFrame:
    return source_status_by_year(Tables(spark, base_dir).current, source)


SOURCE_STATUS_BY_YEAR_SQL = f"""
SELECT CAST(year(checkin_date) AS INTEGER) AS year, status, COUNT(*) AS stays,
  CAST(ROUND(SUM(gross_total), 0) AS DECIMAL(14,0)) AS gross,
  CAST(ROUND(SUM(cleaning_fee_gross), 0) AS DECIMAL(14,0)) AS cleaning
FROM {CUR} c WHERE source_system = 'guesty' AND year(checkin_date) BETWEEN 2022 AND 2027 GROUP BY 1, 2
"""


# ---------------------------------------------------------------- reservation_export


def reservation_export(cur: DataFrame, properties: DataFrame, guests: DataFrame) -> DataFrame:
    """Every current reservation with property, guest and money columns, newest check-in first.
    A guest's bookings are their live stays.

    The final ordering is a range-partitioned sort, so the export stays
    distributed and can be written as ordered part files.
    """
    p = properties.select(
        F.col("id").alias("_pid"),
        F.col("canonical_name").alias("property_name"),
        F.col("city").alias("property_city"),
        F.col("region").alias("property_region"),
        "tipologia",
        "bedrooms",
        "max_guests",
        F.col("current_tier").alias("tier"),
    )
    bookings = guest_rollup(cur, guests).select(F.col("guest_id").alias("id"), F.col("total_bookings").alias("_live"))
    counted = guests.join(bookings, "id", "left")
    g = with_guest(cur, counted, {"guest_bookings": F.coalesce("_live", F.lit(0)), "is_vip": "is_vip"})
    j = g.join(p, g["property_id"] == p["_pid"], "left")
    return j.select(
        "reservation_id", "source_system", "channel", "booked_at", "status", "checkin_date", "checkout_date",
        "nights", "adults", "children", "pax", "gross_total", "cleaning_fee_gross", "channel_commission",
        "channel_commission_pct", "net_stay", "pa_revenue_gross", "owner_share", "pa_commission_rate",
        "property_name", "property_city", "property_region", "tipologia", "bedrooms", "max_guests", "tier",
        "guest_name", "guest_email", "guest_phone", F.col("country_code").alias("guest_country"),
        F.col("city").alias("guest_city"), "guest_bookings", "is_vip",
    ).orderBy(F.col("checkin_date").desc(), F.col("reservation_id"))


def run_reservation_export(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return reservation_export(t.current, t.properties, t.guests)


RESERVATION_EXPORT_SQL = f"""
SELECT c.reservation_id, c.source_system, c.channel, c.booked_at, c.status, c.checkin_date, c.checkout_date,
       c.nights, c.adults, c.children, c.pax, c.gross_total, c.cleaning_fee_gross, c.channel_commission,
       c.channel_commission_pct, c.net_stay, c.pa_revenue_gross, c.owner_share, c.pa_commission_rate,
       p.canonical_name AS property_name, p.city AS property_city, p.region AS property_region, p.tipologia,
       p.bedrooms, p.max_guests, p.current_tier AS tier,
       g.name AS guest_name, g.email_normalized AS guest_email, g.phone AS guest_phone,
       g.country_code AS guest_country, g.city AS guest_city, CASE WHEN g.id IS NOT NULL THEN COALESCE(b.n, 0) END AS guest_bookings, g.is_vip
FROM {CUR} c LEFT JOIN properties p ON p.id = c.property_id LEFT JOIN guests g ON g.id = c.guest_id
LEFT JOIN (SELECT guest_id, COUNT(*) AS n FROM {CUR} s WHERE {q.LIVE} GROUP BY guest_id) b ON b.guest_id = c.guest_id
"""
