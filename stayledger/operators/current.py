"""Current stays: each reservation header with its one open state.

Every report reads this view.  A state is open while `effective_to` is NULL; a
reservation without an open state drops out, which is how superseded duplicates
disappear from revenue.

Plan shape: the open-state filter reaches the Parquet scan, the top-1 per
reservation is a window over `reservation_id` (a partial group limit runs
before the shuffle), and the header join reuses that hash partitioning, so
only the header side is exchanged.  The join key is unique per side, so the
hot property cannot skew it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STATE_COLUMNS = (
    "status", "checkin_date", "checkout_date", "nights", "adults", "children", "babies", "pax",
    "gross_total", "vat_stay", "vat_cleaning", "cleaning_fee_gross", "cleaning_fee_net",
    "channel_commission", "channel_commission_pct", "net_stay", "liquido_split", "pa_revenue_gross",
    "owner_share", "pa_commission_rate", "effective_from", "effective_to",
)

HEADER_COLUMNS = (
    "reservation_id", "entity_id", "source_system", "source_id", "property_id", "guest_id", "channel",
    "booked_at", "rr_source_id", "doc_unico_source_id", "guesty_source_id",
)

CURRENT_STAYS_COLUMNS = (
    "reservation_id", "state_id", "source_system", "source_id", "property_id", "guest_id", "channel",
    "booked_at", "status", "checkin_date", "checkout_date", "nights", "gross_total", "pa_revenue_gross",
    "owner_share",
)


def open_state_per_reservation(states: DataFrame) -> DataFrame:
    """The one open state of each reservation: latest effective_from, then highest id."""
    w = Window.partitionBy("reservation_id").orderBy(F.col("effective_from").desc(), F.col("id").desc())
    return (
        states.filter(F.col("effective_to").isNull())
        .withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )


def current_stays_full(reservations: DataFrame, states: DataFrame) -> DataFrame:
    """Header columns plus every column of the open state (`state_id` is the state's id)."""
    state = open_state_per_reservation(states).select(
        "reservation_id", F.col("id").alias("state_id"), *STATE_COLUMNS
    )
    header = reservations.select(F.col("id").alias("reservation_id"), *HEADER_COLUMNS[1:])
    return header.join(state, "reservation_id", "inner")


def current_stays(reservations: DataFrame, states: DataFrame) -> DataFrame:
    """The current view with the published column set."""
    return current_stays_full(reservations, states).select(*CURRENT_STAYS_COLUMNS)


def live(cur: DataFrame) -> DataFrame:
    """Current stays that count as business: CONFIRMED or COMPLETED."""
    return cur.filter(F.col("status").isin("CONFIRMED", "COMPLETED"))


# Reference SQL (DuckDB) for the current view, used by tests as an independent
# statement of the same rule.  Report SQL builds on it as the CTE `cur`.
CURRENT_STAYS_FULL_SQL = """
SELECT r.id AS reservation_id, r.entity_id, r.source_system, r.source_id, r.property_id, r.guest_id,
       r.channel, r.booked_at, r.rr_source_id, r.doc_unico_source_id, r.guesty_source_id,
       s.id AS state_id, s.status, s.checkin_date, s.checkout_date, s.nights, s.adults, s.children,
       s.babies, s.pax, s.gross_total, s.vat_stay, s.vat_cleaning, s.cleaning_fee_gross,
       s.cleaning_fee_net, s.channel_commission, s.channel_commission_pct, s.net_stay, s.liquido_split,
       s.pa_revenue_gross, s.owner_share, s.pa_commission_rate, s.effective_from, s.effective_to
FROM reservations r
JOIN (
    SELECT *, row_number() OVER (PARTITION BY reservation_id ORDER BY effective_from DESC, id DESC) AS rn
    FROM reservation_states WHERE effective_to IS NULL
) s ON s.reservation_id = r.id AND s.rn = 1
"""

CURRENT_STAYS_SQL = f"""
SELECT {', '.join(CURRENT_STAYS_COLUMNS)} FROM ({CURRENT_STAYS_FULL_SQL}) c
"""
