"""What running the properties costs, and what is left: dated rate cards, prices of
cleanings, monthly profit per property and monthly statements per owner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.functions.money import is_live
from stayledger.operators.current import CURRENT_STAYS_FULL_SQL
from stayledger.plans.ingest import stable_id
from stayledger.plans.sqltext import LIVE
from stayledger.sources import legacy, operations
from stayledger.sources.tables import Tables

RATE_KEYS = ("tier", "typology", "service_type", "effective_from")


# ---------------------------------------------------------------- rate cards


def rate_periods(rates: DataFrame) -> DataFrame:
    """Dated loads of a rate card as one history: every load closes all rates of the one before.

    `effective_to` is the date of the next load, NULL for the rates in force. The loads
    are few, so their dates travel with each rate as one array.
    """
    loads = rates.agg(F.array_sort(F.collect_set("effective_from")).alias("loads"))
    later = F.filter("loads", lambda date: date > F.col("effective_from"))
    return rates.crossJoin(loads).withColumn("effective_to", F.get(later, F.lit(0))).drop("loads")


def cleaning_rate_history(sheets: DataFrame) -> DataFrame:
    """Every cleaning rate that was ever loaded, with an id and the period it was in force."""
    rates = operations.load_cleaning_rate_card(sheets)
    return rate_periods(rates).withColumn("id", stable_id(*[F.col(name) for name in RATE_KEYS]))


# ---------------------------------------------------------------- prices of cleanings


def fitting_rates(rates: DataFrame, properties: DataFrame) -> DataFrame:
    """The cheapest rate for each tier, typology and service that properties can need.

    A rate fits a typology that it names, alone or (in any case) before a space:
    'T2 - 2 quartos' fits T2, 'T2+1' does not. Each rate is listed under every start
    of its text that ends at a space, so the two sides meet on equal keys, and only
    the distinct kinds of property are looked up.
    """
    words = F.split(F.lower("typology"), " ")
    starts = F.transform(words, lambda word, place: F.array_join(F.slice(words, 1, place + 1), " "))
    starts = F.slice(starts, 1, F.size(words) - 1)
    named = F.array_append(F.transform(starts, lambda text: F.concat(F.lit("start "), text)), F.concat(F.lit("whole "), F.col("typology")))
    rate = F.struct("cost_net", "cost_with_vat_6", "typology", "id").alias("rate")
    listed = rates.select("tier", "service_type", F.explode(named).alias("name"), rate)
    kinds = properties.select(F.col("current_tier").alias("tier"), "tipologia").dropna().distinct()
    names = F.array(F.concat(F.lit("start "), F.lower("tipologia")), F.concat(F.lit("whole "), F.col("tipologia")))
    wanted = kinds.select("tier", "tipologia", F.explode(names).alias("name"))
    return wanted.join(listed, ["tier", "name"]).groupBy("tier", "tipologia", "service_type").agg(F.min("rate").alias("rate"))


def price_cleanings(cleanings: DataFrame, properties: DataFrame, rates: DataFrame) -> DataFrame:
    """The `rate` (struct, NULL if none fits) of every cleaning that lacks a gross cost.

    `rates` are those in force. Cleanings with a gross cost are not returned.
    """
    kinds = properties.select(F.col("id").alias("property_id"), F.col("current_tier").alias("tier"), "tipologia")
    open_ones = cleanings.filter(F.col("cost_gross").isNull())
    return open_ones.join(kinds, "property_id", "left").join(
        fitting_rates(rates, properties), ["tier", "tipologia", "service_type"], "left"
    )


def with_prices(cleanings: DataFrame, properties: DataFrame, rates: DataFrame) -> DataFrame:
    """All cleanings; those without a gross cost take the costs and the id of the rate that fits."""
    prices = price_cleanings(cleanings, properties, rates).select("id", "rate").filter("rate is not null")
    filled = {"catalog_id": "rate.id", "cost_net": "rate.cost_net", "cost_gross": "rate.cost_with_vat_6"}
    types = dict(cleanings.dtypes)
    return cleanings.join(prices, "id", "left").select(
        *[F.coalesce(F.col(filled[name]).try_cast(types[name]), name).alias(name) if name in filled else name for name in cleanings.columns]
    )


def rates_in_force(sheets: DataFrame) -> DataFrame:
    return cleaning_rate_history(sheets).filter(F.col("effective_to").isNull())


# ---------------------------------------------------------------- profit and statements


def by_month(rows: DataFrame, date: str, *keys: str) -> list:
    return [*keys, F.year(date).alias("year"), F.month(date).alias("month")]


def total(name: str, digits: int = 16):
    return F.coalesce(F.sum(name), F.lit(0)).cast(f"decimal({digits},2)").alias(name)


def property_profit_monthly(cur: DataFrame, cleanings: DataFrame, expenses: DataFrame) -> DataFrame:
    """Manager revenue less cleaning costs and expenses, per property and month.

    Stays count in the month of their check-in. The three sources are stacked and
    summed once, so a month with costs alone stays and nothing is counted twice.
    """
    parts = [
        cur.filter(is_live(F.col("status"))).select(
            *by_month(cur, "checkin_date", "property_id"), F.col("gross_total").alias("gross"), F.col("pa_revenue_gross").alias("pa_revenue")
        ),
        cleanings.select(*by_month(cleanings, "cleaning_date", "property_id"), F.col("cost_gross").alias("cleaning_cost")),
        expenses.filter(F.col("property_id").isNotNull()).select(
            *by_month(expenses, "expense_date", "property_id"), F.col("amount_gross").alias("expenses")
        ),
    ]
    stacked = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    sums = stacked.groupBy("property_id", "year", "month").agg(
        total("gross"), total("pa_revenue"), total("cleaning_cost"), total("expenses", 20)
    )
    profit = (F.col("pa_revenue") - F.col("cleaning_cost") - F.col("expenses")).cast("decimal(20,2)")
    share = F.when(F.col("gross") > 0, F.col("profit").cast("double") / F.col("gross").cast("double"))
    return sums.withColumn("profit", profit).withColumn("profit_pct", share)


def owner_statement_monthly(cur: DataFrame, contracts: DataFrame, properties: DataFrame) -> DataFrame:
    """What each owner's properties took in and what is theirs, per month of check-in.

    A stay belongs to the owner of the contract in force at its check-in (latest start,
    then greatest id), else to the owner of its property. Contracts are looked up per
    property and check-in date, so a busy property adds no work and no stay counts twice.
    """
    live = cur.filter(is_live(F.col("status")))
    days = live.select("property_id", "checkin_date").distinct()
    terms = contracts.select("property_id", "effective_from", "effective_to", F.col("id").alias("contract_id"), F.col("owner_id").alias("holder"))
    in_force = (F.col("effective_from") <= F.col("checkin_date")) & (
        F.col("effective_to").isNull() | (F.col("checkin_date") <= F.col("effective_to"))
    )
    holders = days.join(terms, "property_id").filter(in_force).groupBy("property_id", "checkin_date").agg(
        F.max_by("holder", F.struct("effective_from", "contract_id")).alias("holder")
    )
    own = properties.select(F.col("id").alias("property_id"), F.col("owner_id").alias("registered"))
    owned = live.join(holders, ["property_id", "checkin_date"], "left").join(own, "property_id", "left")
    stays = owned.select(
        *by_month(owned, "checkin_date", "property_id"), F.coalesce("holder", "registered").alias("owner_id"), "nights",
        F.col("gross_total").alias("gross"), "channel_commission", F.col("cleaning_fee_gross").alias("cleaning_fees"),
        F.col("pa_revenue_gross").alias("pa_revenue"), "owner_share",
    )
    money = ("gross", "channel_commission", "cleaning_fees", "pa_revenue", "owner_share")
    return stays.groupBy("owner_id", "property_id", "year", "month").agg(
        F.count("*").alias("stays"), F.coalesce(F.sum("nights"), F.lit(0)).cast("long").alias("nights"), *map(total, money)
    )


# ---------------------------------------------------------------- jobs


def run_rate_card_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """All loads of the cleaning rate card, each closed by the next one."""
    return cleaning_rate_history(Tables(spark, base_dir).ops_sheet_cells)


def run_cleaning_cost_pricing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Costs of the cleanings that had none, from the rates in force."""
    t = Tables(spark, base_dir)
    priced = price_cleanings(t.cleanings, t.properties, rates_in_force(t.ops_sheet_cells))
    return priced.select(
        F.col("id").alias("cleaning_id"),
        F.col("rate.typology").alias("typology"),
        F.coalesce("rate.cost_net", "cost_net").cast("decimal(12,2)").alias("cost_net"),
        F.col("rate.cost_with_vat_6").cast("decimal(12,2)").alias("cost_gross"),
    )


def run_legacy_laundry_load(spark: SparkSession, base_dir: str, default_property: str | None = None) -> DataFrame:
    """Laundry bills of the legacy workbook, on one property (the one with the smallest id unless given)."""
    t = Tables(spark, base_dir)
    home = t.properties if default_property is None else t.properties.filter(F.col("id") == default_property)
    return legacy.load_laundry(t.ops_sheet_cells, home)


def run_property_expenses_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expenses of the legacy workbook with the property they belong to, if it is known."""
    t = Tables(spark, base_dir)
    return legacy.load_expenses(t.ops_sheet_cells, t.properties).drop("responsible_user", "description")


def run_property_profit_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly profit of every property."""
    t = Tables(spark, base_dir)
    return property_profit_monthly(t.current, t.cleanings, legacy.load_expenses(t.ops_sheet_cells, t.properties))


def run_owner_statement_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly statement of every owner and property."""
    t = Tables(spark, base_dir)
    return owner_statement_monthly(t.current, t.owner_contracts, t.properties)


# ---------------------------------------------------------------- reference SQL

CLEANING_COST_PRICING_SQL = f"""
WITH card AS ({operations.CLEANING_RATE_CARD_SQL}),
rates AS (SELECT * FROM card WHERE effective_from = (SELECT max(effective_from) FROM card)),
todo AS (
    SELECT c.id, c.cost_net, c.service_type, p.current_tier AS tier, p.tipologia
    FROM cleanings c LEFT JOIN properties p ON p.id = c.property_id WHERE c.cost_gross IS NULL
),
fits AS (
    SELECT t.id, r.typology, r.cost_net, r.cost_with_vat_6,
           row_number() OVER (PARTITION BY t.id ORDER BY r.cost_net, r.cost_with_vat_6, r.typology) AS place
    FROM todo t JOIN rates r ON r.tier = t.tier AND r.service_type = t.service_type
     AND (r.typology = t.tipologia OR starts_with(lower(r.typology), lower(t.tipologia) || ' '))
)
SELECT t.id AS cleaning_id, f.typology, CAST(coalesce(f.cost_net, t.cost_net) AS DECIMAL(12,2)) AS cost_net,
       CAST(f.cost_with_vat_6 AS DECIMAL(12,2)) AS cost_gross
FROM todo t LEFT JOIN fits f ON f.id = t.id AND f.place = 1
"""

PROPERTY_PROFIT_MONTHLY_SQL = f"""
WITH cur AS ({CURRENT_STAYS_FULL_SQL}), spent AS ({legacy.PROPERTY_EXPENSES_SQL}),
parts AS (
    SELECT property_id, checkin_date AS day, gross_total AS gross, pa_revenue_gross AS pa, 0 AS cleaning, 0 AS spent
    FROM cur WHERE {LIVE}
    UNION ALL SELECT property_id, cleaning_date, 0, 0, cost_gross, 0 FROM cleanings
    UNION ALL SELECT property_id, expense_date, 0, 0, 0, amount_gross FROM spent WHERE property_id IS NOT NULL
),
sums AS (
    SELECT property_id, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month,
           CAST(coalesce(sum(gross), 0) AS DECIMAL(16,2)) AS gross, CAST(coalesce(sum(pa), 0) AS DECIMAL(16,2)) AS pa_revenue,
           CAST(coalesce(sum(cleaning), 0) AS DECIMAL(16,2)) AS cleaning_cost, CAST(coalesce(sum(spent), 0) AS DECIMAL(20,2)) AS expenses
    FROM parts GROUP BY ALL
)
SELECT *, CAST(pa_revenue - cleaning_cost - expenses AS DECIMAL(20,2)) AS profit,
       CASE WHEN gross > 0 THEN CAST(pa_revenue - cleaning_cost - expenses AS DOUBLE) / CAST(gross AS DOUBLE) END AS profit_pct
FROM sums
"""

OWNER_STATEMENT_MONTHLY_SQL = f"""
WITH cur AS ({CURRENT_STAYS_FULL_SQL}),
stays AS (
    SELECT s.*, coalesce(
        (SELECT arg_max(c.owner_id, (c.effective_from, c.id)) FROM owner_contracts c
         WHERE c.property_id = s.property_id AND s.checkin_date BETWEEN c.effective_from AND coalesce(c.effective_to, s.checkin_date)),
        p.owner_id) AS owner_id
    FROM cur s LEFT JOIN properties p ON p.id = s.property_id WHERE s.{LIVE}
)
SELECT owner_id, property_id, CAST(year(checkin_date) AS INTEGER) AS year, CAST(month(checkin_date) AS INTEGER) AS month,
       count(*) AS stays, CAST(coalesce(sum(nights), 0) AS BIGINT) AS nights,
       CAST(coalesce(sum(gross_total), 0) AS DECIMAL(16,2)) AS gross,
       CAST(coalesce(sum(channel_commission), 0) AS DECIMAL(16,2)) AS channel_commission,
       CAST(coalesce(sum(cleaning_fee_gross), 0) AS DECIMAL(16,2)) AS cleaning_fees,
       CAST(coalesce(sum(pa_revenue_gross), 0) AS DECIMAL(16,2)) AS pa_revenue,
       CAST(coalesce(sum(owner_share), 0) AS DECIMAL(16,2)) AS owner_share
FROM stays GROUP BY ALL
"""
