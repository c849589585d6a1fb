"""Seeds properties, owners and open owner contracts from a commissions list.

A label of the list is an ID of the accounting system or the name of a property. The key
that finds a property also decides what the list may change: attributes that are missing
are filled either way, the status of a unit that is not live yet only by its ID.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.functions.cleanse import clean_amount, int_truncated, tier_alias, trimmed, typology_from_name
from stayledger.operators import merge
from stayledger.plans import sqltext
from stayledger.plans.ingest import stable_id
from stayledger.sources.sheets import cell, data_rows
from stayledger.sources.tables import Tables

OPEN_CONTRACT_FROM = dt.date(2025, 1, 1)

#: Units that are not live yet.
UNSETTLED = ("DRAFT", "ONBOARDING")


def commission_rows(sheets: DataFrame) -> DataFrame:
    """One typed row per label of the commissions list; of repeated labels the last row counts."""
    label = trimmed(cell(1))
    rows = data_rows(sheets, "Comissoes", {"Comissoes": 1}).filter(label.isNotNull()).select(
        label.alias("label"),
        F.struct("file", "row_no").alias("place"),
        F.struct(
            F.round(clean_amount(cell(2)), 4).try_cast("decimal(9,4)").alias("pa_pct"),
            F.coalesce(trimmed(cell(3)), F.concat(F.lit("Owner of "), label)).alias("owner_name"),
            tier_alias(cell(8)).alias("tier"),
            int_truncated(cell(9)).alias("bedrooms"),
            F.when(F.upper(trimmed(cell(13))) == "ONLINE", "ACTIVE").otherwise("PAUSED").alias("status"),
        ).alias("row"),
    )
    return rows.groupBy("label").agg(F.max_by("row", "place").alias("row")).select("label", "row.*")


def match_commissions(listed: DataFrame, properties: DataFrame) -> DataFrame:
    """Each label with its property, how it was found, and the attributes it will have."""
    known = F.struct("id", "tipologia", "current_tier", "bedrooms", "status")
    by_id = properties.groupBy(F.col("rental_ready_id").alias("label")).agg(F.min_by(known, "id").alias("by_id"))
    by_name = properties.groupBy(F.col("display_name").alias("label")).agg(F.min_by(known, "id").alias("by_name"))
    found = F.coalesce("by_id", "by_name")
    kind = F.when(F.col("by_id").isNotNull(), "source_id").when(F.col("by_name").isNotNull(), "display_name").otherwise("new")
    settled = F.when(F.col("by_id").isNotNull() & F.col("by_id.status").isin(*UNSETTLED), F.col("status")).otherwise(found["status"])
    return listed.join(by_id, "label", "left").join(by_name, "label", "left").select(
        "label",
        found["id"].alias("property_id"),
        kind.alias("match_kind"),
        "owner_name",
        F.coalesce(found["tipologia"], typology_from_name(F.col("label"))).alias("tipologia"),
        F.coalesce(found["current_tier"], "tier").alias("tier"),
        F.coalesce(found["bedrooms"], "bedrooms").alias("bedrooms"),
        F.when(found.isNull(), F.col("status")).otherwise(settled).alias("status"),
        "pa_pct",
        (1 - F.col("pa_pct")).cast("decimal(9,4)").alias("owner_pct"),
    )


def seed_master(matched: DataFrame, master: dict[str, DataFrame], company: DataFrame, now: dt.datetime) -> dict[str, DataFrame]:
    """`properties`, `owners` and `owner_contracts` after loading the matched list of a `company` (one row, `entity_id`).

    Owners are told apart by company and legal name. New labels become properties. A
    matched property is filled where it lacks a value and keeps the rest. A label with a
    rate sets its property's open contract from `OPEN_CONTRACT_FROM`. Loading the same
    list again changes nothing.
    """
    entity = F.col("entity_id")
    seeds = matched.crossJoin(company).select(
        F.coalesce("property_id", stable_id(F.lit("rental_ready"), F.col("label"))).alias("id"),
        stable_id(F.lit("owner"), entity, F.col("owner_name")).alias("owner_id"),
        "*",
    )
    owners = seeds.select(F.col("owner_id").alias("id"), "entity_id", F.col("owner_name").alias("legal_name")).distinct()
    if (known := master.get("owners")) is not None:
        new_owners = owners.join(known.select("entity_id", "legal_name"), ["entity_id", "legal_name"], "left_anti")
        owners = known.unionByName(new_owners.select("id", "entity_id", "legal_name"), allowMissingColumns=True)
        ids = known.groupBy("entity_id", F.col("legal_name").alias("owner_name")).agg(F.min("id").alias("known_id"))
        seeds = seeds.join(ids, ["entity_id", "owner_name"], "left").withColumn(
            "owner_id", F.coalesce("known_id", "owner_id")
        )
    is_new = F.col("match_kind") == "new"
    source = seeds.select(
        "id", "owner_id", "tipologia", "bedrooms", "status", F.col("tier").alias("current_tier"), "label",
        "entity_id", F.col("label").alias("display_name"), F.col("label").alias("canonical_name"),
        F.when(is_new, F.col("label")).alias("rental_ready_id"), F.lit(now).cast("timestamp").alias("created_at"),
    )
    filled = dict.fromkeys(("owner_id", "tipologia", "bedrooms", "current_tier"), merge.KEEP_OLD)
    properties, _ = merge.upsert(
        master["properties"], source, ["id"], filled | {"status": merge.OVERWRITE}, order="label", now=now
    )
    terms = seeds.filter(F.col("pa_pct").isNotNull()).select(
        F.col("id").alias("property_id"), F.lit(OPEN_CONTRACT_FROM).alias("effective_from"), "owner_id", "label",
        stable_id(F.col("id"), F.lit(OPEN_CONTRACT_FROM)).alias("id"), F.lit(None).cast("date").alias("effective_to"),
        F.col("pa_pct").try_cast("decimal(5,4)").alias("pa_commission_pct"),
        F.col("owner_pct").try_cast("decimal(5,4)").alias("owner_commission_pct"),
    )
    changed = ("effective_to", "owner_id", "pa_commission_pct", "owner_commission_pct")
    contracts, _ = merge.upsert(
        master["owner_contracts"], terms, ["property_id", "effective_from"], dict.fromkeys(changed, merge.OVERWRITE), order="label"
    )
    return {"properties": properties, "owners": owners, "owner_contracts": contracts}


def run_commissions_seed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The commissions list with the property of each label and the attributes it gets."""
    t = Tables(spark, base_dir)
    return match_commissions(commission_rows(t.ops_sheet_cells), t.properties)


COMMISSIONS_SEED_SQL = f"""
WITH r AS (
    SELECT {sqltext.blank_null("cells[1]")} AS label, file, row_no, cells FROM ops_sheet_cells WHERE sheet = 'Comissoes' AND row_no > 1
), l AS (
    SELECT label, CAST(round({sqltext.amount("cells[2]")}, 4) AS DECIMAL(9,4)) AS pa_pct,
           coalesce({sqltext.blank_null("cells[3]")}, 'Owner of ' || label) AS owner_name,
           CASE WHEN upper(trim(cells[8])) IN ('STD', 'STA', 'STANDARD') THEN 'STANDARD'
                WHEN upper(trim(cells[8])) IN ('PRE', 'PREMIUM') THEN 'PREMIUM'
                WHEN upper(trim(cells[8])) IN ('LUX', 'LUXURY') THEN 'LUXURY' END AS tier,
           CAST(trunc({sqltext.amount("cells[9]")}) AS INTEGER) AS bedrooms,
           CASE WHEN upper({sqltext.blank_null("cells[13]")}) = 'ONLINE' THEN 'ACTIVE' ELSE 'PAUSED' END AS status
    FROM r WHERE label IS NOT NULL QUALIFY row_number() OVER (PARTITION BY label ORDER BY file DESC, row_no DESC) = 1
), m AS (
    SELECT l.*, (SELECT min(id) FROM properties WHERE rental_ready_id = label) AS i,
           (SELECT min(id) FROM properties WHERE display_name = label) AS n FROM l
)
SELECT m.label, p.id AS property_id, CASE WHEN i IS NOT NULL THEN 'source_id' WHEN n IS NOT NULL THEN 'display_name' ELSE 'new' END AS match_kind,
       owner_name, coalesce(p.tipologia, nullif(regexp_extract(upper(m.label), '\\bT[0-9]+(\\+[0-9])?\\b'), '')) AS tipologia,
       coalesce(p.current_tier, m.tier) AS tier, coalesce(p.bedrooms, m.bedrooms) AS bedrooms,
       CASE WHEN p.id IS NULL OR (i IS NOT NULL AND p.status IN ('DRAFT', 'ONBOARDING')) THEN m.status ELSE p.status END AS status,
       pa_pct, CAST(1 - pa_pct AS DECIMAL(9,4)) AS owner_pct
FROM m LEFT JOIN properties p ON p.id = coalesce(i, n)
"""
