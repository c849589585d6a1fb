"""Loading typed stays into the master tables, for every source.

Each import (legacy workbook, accounting sheet, booking-history CSV, PMS dump
or API pages) types its rows, resolves their property, then hands them to
`ingest_stays`, which routes every stay:

- `updated`  its source ID is already known (as a header of this source or as
  the header's cross-reference ID): the stay gets a new state;
- `matched`  another source already holds the same stay (same property,
  check-in and check-out each within a day, not yet linked to this source):
  the header is stamped with this source's ID and the stay gets a new state;
- `inserted` a new header, a first state and a BOOKED event;
- `skipped`  no property could be resolved (an orphan).

States follow the slowly-changing rule of the loaders: the open state of an
updated or matched stay closes at the load time and the new state opens.
Everything is joins and aggregates; ids are hashes of natural keys, so a
retried load produces the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.functions.money import is_live
from stayledger.operators.current import current_stays_full
from stayledger.plans import enrich
from stayledger.session import stage

XREF = {"rental_ready": "rr_source_id", "doc_unico": "doc_unico_source_id", "guesty": "guesty_source_id"}


def stable_id(*cols: Column) -> Column:
    """A deterministic id from natural-key columns (retries give the same id)."""
    return F.sha2(F.concat_ws("\u001f", *[c.cast("string") for c in cols]), 256).substr(1, 32)


def state_id(source: str, source_id: Column, effective_from: Column) -> Column:
    return F.abs(F.xxhash64(F.lit(source), source_id, effective_from))


def route_incoming_stays(
    incoming: DataFrame,
    reservations: DataFrame,
    cur: DataFrame,
    source: str,
    live_targets_only: bool = False,
    link_cancellations: bool = True,
    tolerance: int = 1,
) -> DataFrame:
    """Incoming stays with `outcome` and the `reservation_id` they load into.

    The band match is an equi-join on (property, check-in shifted by
    -tolerance..+tolerance); each incoming takes its nearest target (then the
    smallest id) and each target goes to its nearest claimant (then the
    smallest source ID), so a link uses up its target.  The API profile only
    links to live targets and never links a cancellation.
    """
    xref = XREF[source]
    known = (
        reservations.filter(F.col("source_system") == source)
        .select(F.col("source_id").alias("_sid"), F.col("id").alias("_known_id"))
        .unionByName(
            reservations.filter(F.col(xref).isNotNull()).select(F.col(xref).alias("_sid"), F.col("id").alias("_known_id"))
        )
        .groupBy("_sid")
        .agg(F.min("_known_id").alias("_known_id"))
    )
    s = incoming.join(known, incoming["source_id"] == known["_sid"], "left").drop("_sid")
    candidates = s.filter(F.col("_known_id").isNull() & F.col("property_id").isNotNull())
    if not link_cancellations:
        candidates = candidates.filter(F.col("status") != "CANCELLED")
    targets = cur.filter((F.col("source_system") != source) & F.col(xref).isNull())
    if live_targets_only:
        targets = targets.filter(is_live(F.col("status")))
    targets = targets.select(
        F.col("reservation_id").alias("target_reservation_id"), "property_id",
        F.col("checkin_date").alias("t_in"), F.col("checkout_date").alias("t_out"),
    )
    shifted = candidates.select(
        "source_id", "property_id", "checkin_date", "checkout_date",
        F.explode(F.sequence(F.lit(-tolerance), F.lit(tolerance))).alias("_d"),
    ).withColumn("t_in", F.date_add("checkin_date", F.col("_d")))
    pairs = shifted.join(targets, ["property_id", "t_in"]).filter(
        F.abs(F.datediff("t_out", "checkout_date")) <= tolerance
    ).select(
        "source_id", "target_reservation_id",
        (F.abs(F.col("_d")) + F.abs(F.datediff("t_out", "checkout_date"))).alias("distance"),
    )
    best = pairs.groupBy("source_id").agg(F.min(F.struct("distance", "target_reservation_id")).alias("b"))
    won = best.groupBy(F.col("b.target_reservation_id").alias("target_reservation_id")).agg(
        F.min(F.struct(F.col("b.distance").alias("distance"), "source_id")).alias("w")
    ).select(F.col("w.source_id").alias("source_id"), F.col("target_reservation_id").alias("_matched_id"))
    r = s.join(won, "source_id", "left")
    outcome = (
        F.when(F.col("_known_id").isNotNull(), "updated")
        .when(F.col("property_id").isNull(), "skipped")
        .when(F.col("_matched_id").isNotNull(), "matched")
        .otherwise("inserted")
    )
    new_id = stable_id(F.lit(source), F.col("source_id"))
    rid = F.coalesce(F.col("_known_id"), F.col("_matched_id"), F.when(F.col("property_id").isNotNull(), new_id))
    return r.select("*", outcome.alias("outcome"), rid.alias("reservation_id")).drop("_known_id", "_matched_id")


STATE_MONEY = ("gross_total", "vat_stay", "vat_cleaning", "cleaning_fee_gross", "cleaning_fee_net", "channel_commission",
               "channel_commission_pct")


def _col_or_null(df: DataFrame, name: str, dtype: str) -> Column:
    return F.col(name).cast(dtype) if name in df.columns else F.lit(None).cast(dtype)


def ingest_stays(
    reservations: DataFrame,
    states: DataFrame,
    contracts: DataFrame,
    incoming: DataFrame,
    source: str,
    now: dt.datetime,
    entity_id: str | None = None,
    live_targets_only: bool = False,
    link_cancellations: bool = True,
    stage_dir: str | None = None,
) -> dict[str, DataFrame]:
    """Route `incoming` stays and build the master tables after the load.

    `incoming` needs source_id, property_id, status, checkin_date,
    checkout_date and booked_at; channel, guest_id, party size and money
    columns are used when present.  Returns the routed stays, the reservations
    and states after the load, and the states and BOOKED events that it adds.  With `stage_dir`
    the routed stays are written once, so the outputs do not each recompute
    the routing.
    """
    cur = current_stays_full(reservations, states)
    routed = route_incoming_stays(
        incoming, reservations, cur, source, live_targets_only=live_targets_only, link_cancellations=link_cancellations
    )
    if stage_dir is not None:
        routed = stage(routed, f"{stage_dir}/routed")
    load = routed.filter(F.col("outcome") != "skipped")
    rate = enrich.contract_rate_as_of(load, contracts).select("reservation_id", F.col("pa_commission_rate").alias("_r"))
    load = load.join(rate, "reservation_id", "left")
    xref = XREF[source]
    now_ts = F.lit(now).cast("timestamp")

    inserted = load.filter(F.col("outcome") == "inserted")
    new_headers = inserted.select(
        F.col("reservation_id").alias("id"),
        F.coalesce(_col_or_null(inserted, "entity_id", "string"), F.lit(entity_id).cast("string")).alias("entity_id"),
        F.lit(source).alias("source_system"),
        "source_id",
        "property_id",
        _col_or_null(inserted, "guest_id", "string").alias("guest_id"),
        F.coalesce(_col_or_null(inserted, "channel", "string"), F.lit("OTHER")).alias("channel"),
        "booked_at",
        now_ts.alias("created_at"),
        *[
            (F.col("source_id") if c == xref else F.lit(None).cast("string")).alias(c)
            for c in ("rr_source_id", "doc_unico_source_id", "guesty_source_id")
        ],
    )
    stamp = load.filter(F.col("outcome") == "matched").select(
        F.col("reservation_id").alias("_mid"), F.col("source_id").alias("_xref_value")
    )
    res_after = (
        reservations.join(stamp, reservations["id"] == stamp["_mid"], "left")
        .withColumn(xref, F.coalesce(F.col(xref), F.col("_xref_value")))
        .drop("_mid", "_xref_value")
        .unionByName(new_headers.select(*reservations.columns))
    )

    money = {c: _col_or_null(load, c, "decimal(10,2)" if c != "channel_commission_pct" else "decimal(5,4)")
             for c in STATE_MONEY}
    base = load.select(
        "reservation_id", "source_id", "outcome", "status", "checkin_date", "checkout_date",
        _col_or_null(load, "adults", "int").alias("adults"),
        _col_or_null(load, "children", "int").alias("children"),
        _col_or_null(load, "babies", "int").alias("babies"),
        *[v.alias(k) for k, v in money.items()],
        F.col("_r").alias("pa_commission_rate"),
        "booked_at",
        _col_or_null(load, "raw_payload", "string").alias("raw_payload"),
    )
    split = enrich.split_columns()
    new_states = base.select(
        state_id(source, F.col("source_id"), now_ts).alias("id"),
        "reservation_id", "outcome", "status", "checkin_date", "checkout_date",
        F.datediff("checkout_date", "checkin_date").alias("nights"),
        "adults", "children", "babies",
        (F.coalesce(F.col("adults"), F.lit(0)) + F.coalesce(F.col("children"), F.lit(0))).alias("pax"),
        *[F.col(c) for c in STATE_MONEY if c != "channel_commission_pct"],
        "channel_commission_pct",
        *[split[c].alias(c) for c in ("net_stay", "liquido_split", "pa_revenue_gross", "owner_share", "pa_commission_rate")],
        F.coalesce(F.col("booked_at"), now_ts).alias("effective_from"),
        F.lit(None).cast("timestamp").alias("effective_to"),
        F.lit(source).alias("source_system"),
        "raw_payload",
        now_ts.alias("created_at"),
    )
    refreshed = load.filter(F.col("outcome").isin("updated", "matched")).select(
        F.col("reservation_id").alias("_rid")
    ).distinct()
    # A state's id names its load, so a later load adds states of its own and a retry replaces its rows.
    earlier = states.join(new_states.select("id"), "id", "left_anti").select(*states.columns)
    st = earlier.join(refreshed, earlier["reservation_id"] == refreshed["_rid"], "left")
    states_after = st.withColumn(
        "effective_to",
        F.when(F.col("_rid").isNotNull() & F.col("effective_to").isNull(), now_ts).otherwise(F.col("effective_to")),
    ).drop("_rid").unionByName(new_states.select(*states.columns))

    events = enrich.booked_events(new_headers)
    return {
        "routed": routed, "reservations": res_after, "reservation_states": states_after,
        "new_states": new_states, "events": events,
    }


def cancelled_events(routed: DataFrame, before: DataFrame, source: str, now: dt.datetime) -> DataFrame:
    """A CANCELLED event for each loaded stay that is cancelled and was not so in `before` (current stays)."""
    known = before.filter(F.col("status") == "CANCELLED").select("reservation_id")
    fresh = routed.filter((F.col("outcome") != "skipped") & (F.col("status") == "CANCELLED"))
    return fresh.select("reservation_id").distinct().join(known, "reservation_id", "left_anti").select(
        "reservation_id", F.lit("CANCELLED").alias("event_type"), F.lit(now).cast("timestamp").alias("event_at"),
        F.lit(source).alias("source_system"),
    )


def appended(tables: dict[str, DataFrame], name: str, rows: DataFrame) -> DataFrame:
    """The table of that name with `rows` added; just the rows if there is no such table yet."""
    return tables[name].unionByName(rows) if name in tables else rows


def load_deltas(before: dict[str, DataFrame], after: dict[str, DataFrame], routed: DataFrame | None = None) -> DataFrame:
    """Rows before, after and added per table, plus the routing tallies of the load.

    One small aggregate per table, unioned; each is a single-row count, so the
    whole report is a handful of rows however large the tables are.
    """
    parts = []
    for name in before:
        b = before[name].agg(F.count(F.lit(1)).alias("rows_before"))
        a = after[name].agg(F.count(F.lit(1)).alias("rows_after"))
        parts.append(b.crossJoin(a).select(F.lit(name).alias("table_name"), "rows_before", "rows_after"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.withColumn("rows_added", F.col("rows_after") - F.col("rows_before"))
    if routed is not None:
        tallies = routed.agg(
            *[F.count_if(F.col("outcome") == o).cast("bigint").alias(o) for o in ("inserted", "updated", "matched", "skipped")]
        ).withColumn("orphans", F.col("skipped"))
        out = out.crossJoin(tallies)
    return out
