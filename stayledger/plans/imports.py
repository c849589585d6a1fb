"""Source imports into the master tables, and the nightly run that chains them.

Each import types its source rows, resolves properties and guests, and loads
stays through `ingest.ingest_stays`.  Dimension rows (properties, guests,
contracts, cleanings) are merged by their natural key with a keyed
"keep the old value unless NULL" rule.  The functions return the master
tables after the load as DataFrames plus the routed stays; the `run_*`
entries report the load's deltas (rows before, after and added per table
with the routing tallies).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.functions.cleanse import legacy_channel, pack_raw_payload, rr_sheet_channel, typology_from_name
from stayledger.operators.current import current_stays_full
from stayledger.operators.text_match import ascii_key
from stayledger.plans import ingest, seeding
from stayledger.plans.costs import rates_in_force
from stayledger.plans.pipelines import (
    post_import_enrich,
    property_dedupe,
    resolve_history_stays,
    write_report_tables,
)
from stayledger.session import stage, work_folder
from stayledger.sources import accounting, legacy, pms
from stayledger.sources.tables import Tables
from stayledger.streaming import feed_sync

MASTER = ("properties", "guests", "reservations", "reservation_states", "owner_contracts", "cleanings")
DEFAULT_NOW = dt.datetime(2026, 4, 28)


def master_tables(t: Tables) -> dict[str, DataFrame]:
    return {n: getattr(t, n) for n in MASTER}


def _entity(properties: DataFrame) -> DataFrame:
    """The tenant as a one-row DataFrame (joined, never collected)."""
    return properties.agg(F.min("entity_id").alias("_entity_id"))


def fill_missing(existing: DataFrame, incoming: DataFrame, key: str, other_key: str | None = None) -> DataFrame:
    """Keyed merge: existing rows keep their values and take incoming ones only where NULL;
    incoming rows with a new key are appended.  `incoming` has a subset of the columns."""
    ik = other_key or key
    cols = [c for c in incoming.columns if c != ik and c in existing.columns]
    inc = incoming.select(F.col(ik).alias("_k"), *[F.col(c).alias(f"_n_{c}") for c in cols])
    j = existing.join(inc, existing[key] == inc["_k"], "left")
    for c in cols:
        j = j.withColumn(c, F.coalesce(F.col(c), F.col(f"_n_{c}")))
    return j.select(*existing.columns)


def loaded(master: dict[str, DataFrame], out: dict[str, DataFrame], **others: DataFrame) -> dict[str, DataFrame]:
    """The master tables after a stay load `out`, with its events appended, and `others` that the job changed."""
    return master | others | {
        "reservations": out["reservations"],
        "reservation_states": out["reservation_states"],
        "reservation_events": ingest.appended(master, "reservation_events", out["events"]),
    }


def refused(master: dict[str, DataFrame], source: str, counts: DataFrame) -> DataFrame:
    """The table of rows that loads could not use, with `counts` (reason, rows) of this source appended."""
    rows = counts.filter(F.col("rows") > 0).select(F.lit(source).alias("source"), "reason", "rows")
    return ingest.appended(master, "refused_rows", rows)


# ---------------------------------------------------------------- booking-history CSV


def history_import(master: dict[str, DataFrame], history_rows: DataFrame, now=DEFAULT_NOW, stage_dir=None):
    """Load the booking-history CSV, which keeps each source ID once and has no VAT of its own.
    Returns the master tables, the routed stays and the states that were added."""
    props = master["properties"].select(F.col("id").alias("property_id"), "entity_id")
    incoming = (
        resolve_history_stays(history_rows, master["properties"])
        .join(props, "property_id", "left")
        .withColumn("vat_stay", F.lit(0).cast("decimal(10,2)"))
    )
    out = ingest.ingest_stays(
        master["reservations"], master["reservation_states"], master["owner_contracts"], incoming, "rental_ready", now,
        stage_dir=stage_dir,
    )
    orphans = accounting.orphan_labels(accounting.resolve_property_labels(history_rows, master["properties"]))
    counts = accounting.history_reject_counts(history_rows).union(orphans.select(F.lit("unknown_property"), "orphans"))
    after = loaded(master, out, refused_rows=refused(master, "history", counts.toDF("reason", "rows")))
    return after, out["routed"], out["new_states"]


# ---------------------------------------------------------------- accounting reservation sheet


def rr_sheet_import(
    master: dict[str, DataFrame], sheet_cells: DataFrame, ops_sheets: DataFrame, now=DEFAULT_NOW, stage_dir=None
):
    """Load the accounting reservation sheet: seed properties, owners and contracts from the
    commissions list (`ops_sheets`), resolve property names, create the properties
    that no name resolves to, match existing stays (any status, within a day), stamp or
    insert headers and append states."""
    listed = seeding.match_commissions(seeding.commission_rows(ops_sheets), master["properties"])
    seeded = seeding.seed_master(listed, master, _entity(master["properties"]).toDF("entity_id"), now)
    if stage_dir is not None:
        seeded = {name: stage(rows, f"{stage_dir}/seeded/{name}") for name, rows in seeded.items()}
    master = master | seeded
    typed = accounting.rr_sheet_stays_typed(sheet_cells)
    labels = accounting.resolve_labels(typed.select(F.col("property_label").alias("label")), master["properties"])
    named, properties = seed_labels(labels.select("label", "property_id"), master["properties"], now)
    if stage_dir is not None:
        properties = stage(properties, f"{stage_dir}/properties")
    props = properties.select(F.col("id").alias("property_id"), "entity_id")
    incoming = (
        typed.join(named.withColumnRenamed("label", "property_label"), "property_label", "left")
        .join(props, "property_id", "left")
        .withColumn("channel", rr_sheet_channel(F.col("platform")))
    )
    out = ingest.ingest_stays(
        master["reservations"], master["reservation_states"], master["owner_contracts"], incoming, "rental_ready", now,
        stage_dir=stage_dir,
    )
    return loaded(master, out, properties=properties), out["routed"]


def seed_labels(labels: DataFrame, properties: DataFrame, now: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """(label and property id, properties with a new one for every label that had none).

    Labels that differ only in case, accents or punctuation share their new property.
    """
    key = ascii_key(F.col("label"))
    open_ = F.col("property_id").isNull() & (key != "")
    named = labels.distinct().withColumn("seeded", open_).withColumn(
        "property_id", F.when(open_, ingest.stable_id(F.lit("rental_ready"), key)).otherwise(F.col("property_id"))
    )
    new = named.filter("seeded").groupBy(F.col("property_id").alias("id")).agg(F.min(F.trim("label")).alias("display_name"))
    new = new.join(properties.select("id"), "id", "left_anti").crossJoin(_entity(properties)).select(
        "id", F.col("_entity_id").alias("entity_id"), "display_name", F.col("display_name").alias("canonical_name"),
        typology_from_name(F.col("display_name")).alias("tipologia"), F.lit("ONBOARDING").alias("status"),
        F.lit(now).cast("timestamp").alias("created_at"),
    )
    return named.drop("seeded"), properties.unionByName(new, allowMissingColumns=True).select(*properties.columns)


# ---------------------------------------------------------------- legacy workbook


def legacy_workbook_import(
    master: dict[str, DataFrame], sheet_cells: DataFrame, ops_sheets: DataFrame, now=DEFAULT_NOW, stage_dir=None
):
    """Load the legacy workbook: properties (new legacy IDs inserted, known ones filled) and
    an owner for each that has none, yearly contracts, guests by email, stays, check-out cleanings,
    and from the cost workbook (`ops_sheets`) laundry and expenses."""
    props = master["properties"]
    ent = _entity(props)
    listed = legacy.legacy_properties_load(sheet_cells).crossJoin(ent.withColumnRenamed("_entity_id", "entity_id")).withColumn(
        "owner_id", ingest.stable_id(F.lit("owner"), F.col("entity_id"), F.col("owner_name"))
    )
    new_props = listed.join(props.select("doc_unico_id"), "doc_unico_id", "left_anti").select(
        ingest.stable_id(F.lit("doc_unico"), F.col("doc_unico_id")).alias("id"),
        "entity_id", "owner_id", "display_name", "building", "doc_unico_id", "city", "bedrooms", "status",
        F.lit(now).cast("timestamp").alias("created_at"),
    )
    props_after = fill_missing(
        props, listed.select("doc_unico_id", "owner_id", "building", "city", "bedrooms"), "doc_unico_id"
    )
    props_after = props_after.unionByName(new_props, allowMissingColumns=True).select(*props.columns)
    if stage_dir is not None:
        # the merged property table feeds contracts, stays, cleanings and expenses: write it once
        props_after = stage(props_after, f"{stage_dir}/properties")

    placed = listed.join(props_after.select("doc_unico_id", "owner_id").distinct(), ["doc_unico_id", "owner_id"])
    owners = legacy.placeholder_owners(placed, master.get("owners"))
    by_legacy = props_after.filter(F.col("doc_unico_id").isNotNull()).groupBy("doc_unico_id").agg(
        F.min("id").alias("property_id"), F.min("owner_id").alias("owner_id")
    )
    contracts = legacy.legacy_contracts_unpivot(sheet_cells).join(by_legacy, "doc_unico_id").select(
        ingest.stable_id(F.col("property_id"), F.col("effective_from")).alias("id"),
        "property_id",
        F.coalesce(F.col("owner_id"), F.concat(F.lit("owner-of-"), F.col("property_id"))).alias("owner_id"),
        "effective_from", "effective_to",
        F.col("manager_share").alias("pa_commission_pct"),
        F.col("owner_share").alias("owner_commission_pct"),
        F.lit(now).cast("timestamp").alias("created_at"),
    )
    oc = master["owner_contracts"]
    kept = oc.join(contracts.select("property_id", "effective_from"), ["property_id", "effective_from"], "left_anti")
    contracts_after = kept.unionByName(contracts, allowMissingColumns=True).select(*oc.columns)
    if stage_dir is not None:
        contracts_after = stage(contracts_after, f"{stage_dir}/owner_contracts")

    g = legacy.legacy_guests_load(sheet_cells)
    guests = master["guests"]
    new_guests = g.join(guests.select(F.col("email_normalized").alias("email")), "email", "left_anti").select(
        ingest.stable_id(F.lit("guest"), F.col("email")).alias("id"),
        F.col("email").alias("email_normalized"), "name", "phone", "country_code", "city",
        F.lit(now).cast("timestamp").alias("created_at"),
    )
    guests_after = fill_missing(
        guests, g.select(F.col("email").alias("email_normalized"), "name", "phone", "country_code", "city"),
        "email_normalized",
    ).unionByName(new_guests, allowMissingColumns=True).select(*guests.columns)
    if stage_dir is not None:
        guests_after = stage(guests_after, f"{stage_dir}/guests")
    client_map = g.select(F.explode("client_ids").alias("client_id"), "email").join(
        guests_after.select(F.col("email_normalized").alias("email"), F.col("id").alias("guest_id")), "email"
    ).groupBy("client_id").agg(F.min("guest_id").alias("guest_id"))

    stays = legacy.legacy_stay_rows(sheet_cells).filter(F.col("reject_reason").isNull())
    incoming = (
        stays.join(by_legacy.select(F.col("doc_unico_id").alias("property_ref"), "property_id"), "property_ref", "left")
        .join(client_map, "client_id", "left")
        .join(props_after.select(F.col("id").alias("property_id"), "entity_id"), "property_id", "left")
        .withColumn("channel", legacy_channel(F.col("origin")))
        .withColumn("raw_payload", pack_raw_payload(
            {"client_id": F.col("client_id"), "origin": F.col("origin"), "sheet_row": F.col("row_no")}))
        .withColumn("vat_stay", F.lit(0).cast("decimal(10,2)"))
        .withColumn("cleaning_fee_gross", F.lit(0).cast("decimal(10,2)"))
    )
    out = ingest.ingest_stays(
        master["reservations"], master["reservation_states"], contracts_after, incoming, "doc_unico", now,
        stage_dir=stage_dir,
    )

    found = legacy.lodge_lookup_cleanings(sheet_cells, props_after)
    orphans = legacy.orphan_count(found).toDF("rows").withColumn("reason", F.lit("cleaning_of_unknown_lodge"))
    cl = found.filter(F.col("property_id").isNotNull()).select(
        F.abs(F.xxhash64(F.lit("legacy-cleaning"), "file", "row_no")).alias("id"),
        "property_id", "service_type", "cleaning_date", F.col("source_id").alias("notes"),
        F.lit(now).cast("timestamp").alias("created_at"),
    )
    new_cl = cl.join(master["cleanings"].select("id"), "id", "left_anti")
    cleanings_after = master["cleanings"].unionByName(new_cl, allowMissingColumns=True)
    # company-level laundry goes to the coworking property (none: the rows are not loaded)
    cowork = props_after.filter(F.upper(F.col("display_name")).contains("COWORK"))
    laundry = legacy.load_laundry(ops_sheets, cowork).filter(F.col("property_id").isNotNull())
    expenses = legacy.load_expenses(ops_sheets, props_after).filter(F.col("property_id").isNotNull())
    experiences = legacy.load_experience_bookings(sheet_cells)
    after = loaded(
        master,
        out,
        properties=props_after,
        owner_contracts=contracts_after,
        guests=guests_after,
        owners=ingest.appended(master, "owners", owners),
        refused_rows=refused(master, "legacy", orphans),
        cleanings=cleanings_after,
        laundry=laundry,
        property_expenses=expenses,
        experience_bookings=experiences,
    )
    return after, out["routed"]


# ---------------------------------------------------------------- PMS dump and API pages


def _listing_to_property(pms_listings: DataFrame, properties: DataFrame) -> DataFrame:
    """Listing id to property: a property holding the listing id wins, else the title match."""
    direct = properties.filter(F.col("guesty_id").isNotNull()).groupBy(F.col("guesty_id").alias("listing_id")).agg(
        F.min("id").alias("_direct")
    )
    matched = pms.listing_property_match(pms_listings, properties).select("listing_id", F.col("property_id").alias("_m"))
    both = direct.join(matched, "listing_id", "full_outer")
    return both.select("listing_id", F.coalesce(F.col("_direct"), F.col("_m")).alias("property_id"))


def _pms_incoming(pms_feed: DataFrame, listing_map: DataFrame, properties: DataFrame, guests: DataFrame,
                  statuses: tuple[str, ...] | None) -> DataFrame:
    latest = pms.latest_versions(pms.feed_versions(pms_feed))
    if statuses is not None:
        latest = latest.filter(F.col("status").isin(*statuses))
    money = pms.vat_inclusive_money(F.col("money"))
    email = F.lower(F.trim(F.coalesce(F.col("guest_email"), F.lit(""))))
    emails = pms_feed.select(
        F.col("_id").alias("source_id"),
        F.lower(F.trim(F.coalesce(F.col("guest.email"), F.col("guest.emailAddress")))).alias("guest_email"),
    ).filter(F.col("guest_email").contains("@")).groupBy("source_id").agg(F.min("guest_email").alias("guest_email"))
    g = guests.select(F.col("email_normalized").alias("_e"), F.col("id").alias("guest_id"))
    props = properties.select(F.col("id").alias("property_id"), "entity_id")
    return (
        latest.join(listing_map, "listing_id", "left")
        .join(props, "property_id", "left")
        .join(emails, "source_id", "left")
        .join(g, email == g["_e"], "left")
        .select(
            "source_id", "property_id", "entity_id", "guest_id", "status", "checkin_date", "checkout_date", "channel",
            F.coalesce(F.col("created_at"), F.to_timestamp(F.col("checkin_date"))).alias("booked_at"),
            F.col("guestsCount").cast("int").alias("adults"),
            *[money[k].alias(k) for k in ("gross_total", "vat_stay", "vat_cleaning", "cleaning_fee_net",
                                          "channel_commission", "channel_commission_pct")],
            money["vat_cleaning"].alias("_vc"),
            pack_raw_payload({
                "confirmation_code": F.col("confirmation_code"),
                "commission_formula": F.col("money.commissionFormula"),
                "net_income_formula": F.col("money.netIncomeFormula"),
                "host_payout": F.col("money.hostPayout"),
                "total_paid": F.col("money.totalPaid"),
                "currency": F.col("money.currency"),
            }).alias("raw_payload"),
        )
        .withColumn("cleaning_fee_gross", F.col("cleaning_fee_net") + F.col("_vc"))
        .drop("_vc")
    )


def _pms_guests(master_guests: DataFrame, pms_feed: DataFrame, now) -> DataFrame:
    resolved = pms.resolve_pms_guests(pms_feed)
    new = resolved.join(master_guests.select(F.col("email_normalized").alias("email")), "email", "left_anti").select(
        ingest.stable_id(F.lit("guest"), F.col("email")).alias("id"),
        F.col("email").alias("email_normalized"), "name", "phone", "country_code", "city",
        F.lit(now).cast("timestamp").alias("created_at"),
    )
    filled = fill_missing(
        master_guests,
        resolved.select(F.col("email").alias("email_normalized"), "name", "phone", "country_code", "city"),
        "email_normalized",
    )
    return filled.unionByName(new, allowMissingColumns=True).select(*master_guests.columns)


def pms_dump_import(master: dict[str, DataFrame], pms_feed: DataFrame, pms_listings: DataFrame, now=DEFAULT_NOW,
                    stage_dir=None):
    """Load confirmed PMS reservations: guests by email, then headers, states and BOOKED events.
    Only live stays of other sources are matched, and cancellations are never linked."""
    guests_after = _pms_guests(master["guests"], pms_feed, now)
    listing_map = _listing_to_property(pms_listings, master["properties"])
    if stage_dir is not None:
        guests_after = stage(guests_after, f"{stage_dir}/guests")
        listing_map = stage(listing_map, f"{stage_dir}/listing_map")
    incoming = _pms_incoming(pms_feed, listing_map, master["properties"], guests_after, ("CONFIRMED",))
    out = ingest.ingest_stays(
        master["reservations"], master["reservation_states"], master["owner_contracts"], incoming, "guesty", now,
        live_targets_only=True, link_cancellations=False, stage_dir=stage_dir,
    )
    return loaded(master, out, guests=guests_after), out["routed"]


def sync_listings(properties: DataFrame, pms_listings: DataFrame, now=DEFAULT_NOW) -> DataFrame:
    """Properties after a listings sync: matched properties take the listing id when theirs
    is missing or not a 24-hex PMS id; unmatched listings become new ACTIVE or PAUSED properties."""
    flat = pms.listings_flat(pms_listings)
    per = flat.groupBy("listing_id").agg(
        F.min("title").alias("title"), F.bool_or("active").alias("active"),
        F.min("bedrooms").alias("bedrooms"), F.min("city").alias("city"), F.min("typology").alias("typology"),
    )
    matched = pms.listing_property_match(pms_listings, properties).select("listing_id", "property_id")
    claims = matched.groupBy("property_id").agg(F.min("listing_id").alias("_lid"))
    p = properties.join(claims, properties["id"] == claims["property_id"], "left").drop("property_id")
    real = F.coalesce(F.col("guesty_id").rlike("^[0-9a-f]{24}$"), F.lit(False))
    p = p.withColumn("guesty_id", F.when(F.col("_lid").isNotNull() & ~real, F.col("_lid")).otherwise(F.col("guesty_id")))
    p = p.drop("_lid")
    known = p.filter(F.col("guesty_id").isNotNull()).select(F.col("guesty_id").alias("listing_id"))
    new = per.join(matched.select("listing_id"), "listing_id", "left_anti").join(known, "listing_id", "left_anti")
    new = new.crossJoin(_entity(properties)).select(
        ingest.stable_id(F.lit("guesty"), F.col("listing_id")).alias("id"),
        F.col("_entity_id").alias("entity_id"),
        F.col("title").alias("display_name"),
        F.col("listing_id").alias("guesty_id"),
        "city", "bedrooms", F.col("typology").alias("tipologia"),
        F.when(F.col("active"), "ACTIVE").otherwise("PAUSED").alias("status"),
        F.lit(now).cast("timestamp").alias("created_at"),
    )
    return p.unionByName(new, allowMissingColumns=True).select(*properties.columns)


def pms_api_sync(master: dict[str, DataFrame], pms_feed: DataFrame, pms_listings: DataFrame, now=DEFAULT_NOW,
                 stage_dir=None, sync_type="full_backfill"):
    """Sync of landed pages: listings to properties, every reservation's latest version with
    its guest, cross-source matching, booking and cancellation events, rows put in quarantine,
    a line in the run log if `master` has one, and a run summary."""
    props_after = sync_listings(master["properties"], pms_listings, now)
    guests_after = _pms_guests(master["guests"], pms_feed, now)
    if stage_dir is not None:
        props_after = stage(props_after, f"{stage_dir}/properties")
        guests_after = stage(guests_after, f"{stage_dir}/guests")
    listing_map = _listing_to_property(pms_listings, props_after)
    feed = feed_sync.with_quarantine_reason(pms_feed, pms_listings)
    if stage_dir is not None:
        # the listing map is small and costly to derive, so it is written once; the feed is the
        # largest table and its quarantine reason is a cheap broadcast lookup, so it is recomputed
        listing_map = stage(listing_map, f"{stage_dir}/listing_map")
    good = feed.filter(F.col("reason").isNull()).drop("reason")
    bad = feed.filter(F.col("reason").isNotNull())
    incoming = _pms_incoming(good, listing_map, props_after, guests_after, None)
    out = ingest.ingest_stays(
        master["reservations"], master["reservation_states"], master["owner_contracts"], incoming, "guesty", now,
        live_targets_only=True, link_cancellations=False, stage_dir=stage_dir,
    )
    routed = out["routed"]
    before = current_stays_full(master["reservations"], master["reservation_states"])
    cancels = ingest.cancelled_events(routed, before, "guesty", now)
    if stage_dir is not None:
        cancels = stage(cancels, f"{stage_dir}/cancellations")
    summary = (
        pms_feed.agg(F.count(F.lit(1)).alias("fetched"))
        .crossJoin(routed.agg(F.count_if(F.col("outcome") != "skipped").cast("bigint").alias("upserted"),
                              F.count_if(F.col("outcome") == "skipped").cast("bigint").alias("skipped")))
        .crossJoin(bad.agg(F.count(F.lit(1)).alias("quarantined")))
        .crossJoin(cancels.agg(F.count(F.lit(1)).alias("cancellations")))
    )
    summary = summary.withColumn(
        "status",
        F.when(F.col("skipped") + F.col("quarantined") == 0, "success")
        .when((F.col("skipped") + F.col("quarantined")) * 2 >= F.col("fetched"), "error")
        .otherwise("partial_failure"),
    )
    after = loaded(master, out | {"events": out["events"].unionByName(cancels)}, properties=props_after, guests=guests_after)
    after["quarantine"] = bad
    if "sync_runs" in master:
        after["sync_runs"] = master["sync_runs"].unionByName(run_log(summary, master["sync_runs"], sync_type, now))
    return after, routed, summary


def run_log(summary: DataFrame, runs: DataFrame, sync_type: str, now: dt.datetime) -> DataFrame:
    """The row of `runs` for a finished sync.

    Rows that could not be applied wait in quarantine for the next sync, so a run
    counts as a success unless half of its rows or more failed.
    """
    at = F.lit(now).cast("timestamp")
    row = summary.crossJoin(runs.agg(F.coalesce(F.max("id"), F.lit(0)).alias("last"))).select(
        (F.col("last") + 1).alias("id"), F.lit("guesty").alias("source_system"), F.lit(sync_type).alias("sync_type"),
        F.when(F.col("status") == "error", "error").otherwise("success").alias("status"),
        at.alias("started_at"), at.alias("finished_at"), F.col("fetched").alias("reservations_fetched"),
        F.col("upserted").alias("states_created"), F.col("cancellations").alias("cancellations_detected"),
        (F.col("skipped") + F.col("quarantined")).alias("skipped_unmapped"), F.lit(None).alias("error_message"),
    )
    return row.select(*[F.col(f.name).cast(f.dataType) for f in runs.schema])


def pms_incremental_sync(master: dict[str, DataFrame], pms_feed: DataFrame, pms_listings: DataFrame, now=DEFAULT_NOW,
                         stage_dir=None):
    """`pms_api_sync` of the feed rows that landed since the last successful run, and of those in quarantine."""
    since = feed_sync.last_successful_sync(master["sync_runs"]).first().since
    rows = pms_feed if since is None else pms_feed.filter(pms.feed_time(F.col("updatedAt")) >= F.lit(since))
    if "quarantine" in master:
        rows = rows.unionByName(master["quarantine"].drop("reason"))
    return pms_api_sync(master, rows, pms_listings, now, stage_dir, sync_type="incremental")


# ---------------------------------------------------------------- entry points


def _deltas(spark: SparkSession, before: dict[str, DataFrame], after: dict[str, DataFrame], routed: DataFrame,
            name: str) -> DataFrame:
    root = work_folder(spark, name)
    before = {n: df.limit(0) for n, df in after.items()} | before  # a table that the load creates was empty
    # only tables the load changed are written; untouched ones are the inputs themselves
    staged = {n: df if df is before.get(n) else stage(df, f"{root}/{n}") for n, df in after.items()}
    return ingest.load_deltas(before, staged, stage(routed, f"{root}/routed"))


def run_rr_sheet_import(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    before = master_tables(t)
    after, routed = rr_sheet_import(before, t.sheet_cells, t.ops_sheet_cells, stage_dir=work_folder(spark, "rr-sheet-stage"))
    return _deltas(spark, before, after, routed, "rr-sheet-import")


def run_legacy_workbook_import(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deltas of the legacy workbook load, with the laundry, expense and experience tables that it creates."""
    t = Tables(spark, base_dir)
    before = master_tables(t)
    after, routed = legacy_workbook_import(before, t.sheet_cells, t.ops_sheet_cells, stage_dir=work_folder(spark, "legacy-stage"))
    return _deltas(spark, before, after, routed, "legacy-import")


def run_pms_dump_import(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    before = master_tables(t)
    after, routed = pms_dump_import(before, t.pms_feed, t.pms_listings, stage_dir=work_folder(spark, "pms-dump-stage"))
    return _deltas(spark, before, after, routed, "pms-dump-import")


def run_pms_api_sync(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sync's run summary (fetched, upserted, skipped, quarantined, cancellations, status)."""
    t = Tables(spark, base_dir)
    root = work_folder(spark, "pms-api-sync")
    before = master_tables(t) | {"sync_runs": t.sync_runs}
    after, routed, summary = pms_api_sync(before, t.pms_feed, t.pms_listings, stage_dir=f"{root}/stage")
    for n, df in after.items():
        if df is not before.get(n):
            stage(df, f"{root}/{n}")
    return summary


def run_rr_history_import(spark: SparkSession, base_dir: str) -> DataFrame:
    """The states that the history import appends, with their routing outcome."""
    t = Tables(spark, base_dir)
    _, _, states = history_import(master_tables(t), t.history_rows, stage_dir=work_folder(spark, "history-import"))
    return states.select(
        "reservation_id", "outcome", "status", "checkin_date", "checkout_date", "nights", "gross_total",
        "cleaning_fee_gross", "channel_commission", "net_stay", "liquido_split", "pa_revenue_gross", "owner_share",
        "pa_commission_rate", "effective_from",
    )


def run_load_deltas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deltas of one load: the booking-history CSV import."""
    t = Tables(spark, base_dir)
    before = master_tables(t)
    after, routed, _ = history_import(before, t.history_rows, stage_dir=work_folder(spark, "history-import"))
    return _deltas(spark, before, after, routed, "load-deltas")


def run_nightly_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nightly chain over one warehouse: sync of what landed since the last successful run,
    property dedupe, enrichment, then the report bundle from the enriched base.  Returns one row
    per step with its output rows."""
    t = Tables(spark, base_dir)
    root = work_folder(spark, "nightly")
    master, routed, _ = pms_incremental_sync(
        master_tables(t) | {"sync_runs": t.sync_runs}, t.pms_feed, t.pms_listings,
        now=DEFAULT_NOW + dt.timedelta(days=1), stage_dir=f"{root}/stage",
    )
    master = {n: stage(df, f"{root}/sync/{n}") for n, df in master.items()}
    steps = [("pms_sync", routed.filter(F.col("outcome") != "skipped"))]
    deduped, merge_map = property_dedupe(spark, {k: master[k] for k in (
        "properties", "reservations", "reservation_states", "owner_contracts", "cleanings")} | {
        "budget_lines_property": t.budget_lines_property}, f"{root}/dedupe")
    steps.append(("property_dedupe", merge_map))
    enriched = post_import_enrich({
        "properties": deduped["properties"], "reservation_states": deduped["reservation_states"],
        "reservations": deduped["reservations"], "cleanings": deduped["cleanings"],
    }, rates=rates_in_force(t.ops_sheet_cells))
    enriched = {n: stage(df, f"{root}/enriched/{n}") for n, df in enriched.items()}
    steps.append(("post_import_enrich", enriched["reservation_states"]))
    bundle = write_report_tables(
        spark, enriched["reservations"], enriched["reservation_states"], enriched["properties"], master["guests"],
        f"{root}/reports",
    )
    steps.append(("report_bundle", bundle))
    out = None
    for name, df in steps:
        r = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("step"), "rows")
        out = r if out is None else out.unionByName(r)
    return out

