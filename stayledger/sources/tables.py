"""Declared schemas and readers for the landed feeds and master tables.

Nothing is inferred: every table is read with the schema below, so a changed
upstream file fails loudly instead of silently retyping a column.  Readers are
lazy; Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from stayledger.session import configure

MONEY = "decimal(10,2)"
RATE = "decimal(5,4)"
FEED_MONEY = "decimal(18,6)"

SCHEMAS: dict[str, str] = {
    # Raw PMS API reservation versions, one row per landed version.
    "pms_feed": (
        "_id string, status string, checkIn string, checkOut string, createdAt string, updatedAt string, "
        "source string, listingId string, guestId string, confirmationCode string, nightsCount int, "
        "guestsCount int, listing struct<_id: string, title: string>, "
        "integration struct<platform: string, type: string>, "
        "guest struct<fullName: string, firstName: string, lastName: string, email: string, "
        "emailAddress: string, phone: string, address: struct<country: string, city: string>>, "
        f"money struct<fareAccommodation: {FEED_MONEY}, fareCleaning: {FEED_MONEY}, commission: {FEED_MONEY}, "
        f"hostServiceFee: {FEED_MONEY}, hostPayout: {FEED_MONEY}, totalPaid: {FEED_MONEY}, "
        f"netIncome: {FEED_MONEY}, commissionFormula: string, netIncomeFormula: string, currency: string, "
        f"invoiceItems: array<struct<normalType: string, amount: {FEED_MONEY}, title: string, currency: string>>>"
    ),
    "pms_listings": (
        "_id string, title string, nickname string, active boolean, type string, accommodates int, "
        "bedrooms int, bathrooms double, address struct<city: string, country: string>"
    ),
    "history_rows": (
        "id string, sql_platform string, date_debut_reservation string, date_fin_reservation string, "
        "created_at string, chiffre_affaire string, cleaning_fee string, frais_plateforme string, "
        "taxe_sejour string, sql_guest_fullname string, rental_pk_as_float string, host_net_earnings string, "
        "sql_received_amount string, pms_commission string, sql_host_full_name string, id_plateforme string"
    ),
    "sheet_cells": "file string, sheet string, row_no int, cells array<string>, numeric array<boolean>",
    "ops_sheet_cells": "file string, sheet string, row_no int, cells array<string>, numeric array<boolean>",
    "property_tier_history": (
        "id bigint, property_id string, tier string, effective_from date, effective_to date, reason string, "
        "created_at timestamp"
    ),
    "pricing_decisions": (
        f"id bigint, property_id string, entity_id string, decision_at timestamp, decision_type string, "
        f"date_range_from date, date_range_to date, previous_value {MONEY}, new_value {MONEY}, triggered_by string, "
        "created_at timestamp"
    ),
    "sync_runs": (
        "id bigint, source_system string, sync_type string, status string, started_at timestamp, "
        "finished_at timestamp, reservations_fetched int, states_created int, cancellations_detected int, "
        "skipped_unmapped int, error_message string"
    ),
    "properties": (
        "id string, entity_id string, canonical_name string, display_name string, building string, "
        "guesty_id string, doc_unico_id string, avantio_id string, rental_ready_id string, "
        "cost_center_id string, city string, region string, tipologia string, bedrooms int, bathrooms int, "
        "max_guests int, has_pool boolean, has_garden boolean, current_tier string, owner_id string, "
        "status string, onboarded_at date, offboarded_at date, created_at timestamp, updated_at timestamp"
    ),
    "owner_contracts": (
        f"id string, property_id string, owner_id string, effective_from date, effective_to date, "
        f"pa_commission_pct {RATE}, owner_commission_pct {RATE}, owner_vat_rate {RATE}, "
        "laundry_cost_per_booking decimal(8,2), consumable_cost_per_booking decimal(8,2), "
        "cleaning_fee_default decimal(8,2), notes string, signed_at date, created_at timestamp"
    ),
    "guests": (
        "id string, email_normalized string, name string, phone string, country_code string, city string, "
        "date_of_birth date, first_booking_at timestamp, last_booking_at timestamp, total_bookings int, "
        "total_revenue decimal(10,2), total_nights int, is_vip boolean, marketing_consent boolean, "
        "notes string, created_at timestamp"
    ),
    "reservations": (
        "id string, entity_id string, source_system string, source_id string, property_id string, "
        "guest_id string, channel string, booked_at timestamp, created_at timestamp, rr_source_id string, "
        "doc_unico_source_id string, guesty_source_id string"
    ),
    "reservation_states": (
        f"id bigint, reservation_id string, status string, checkin_date date, checkout_date date, nights int, "
        f"adults int, children int, babies int, pax int, gross_total {MONEY}, vat_stay {MONEY}, "
        f"vat_cleaning {MONEY}, cleaning_fee_gross {MONEY}, cleaning_fee_net {MONEY}, "
        f"channel_commission {MONEY}, channel_commission_pct {RATE}, net_stay {MONEY}, liquido_split {MONEY}, "
        f"pa_revenue_gross {MONEY}, owner_share {MONEY}, pa_commission_rate {RATE}, effective_from timestamp, "
        "effective_to timestamp, source_system string, raw_payload string, created_at timestamp"
    ),
    "cleanings": (
        "id bigint, property_id string, reservation_id string, service_type string, catalog_id string, "
        "cleaning_date date, team_name string, staff_count int, hours_spent decimal(5,2), "
        "cost_net decimal(8,2), cost_gross decimal(8,2), fuel_cost decimal(6,2), invoice_ref string, "
        "paid_at date, notes string, created_at timestamp"
    ),
    "budgets": (
        "id string, entity_id string, fiscal_year int, version_name string, status string, approved_by string, "
        "approved_at timestamp, notes string, source_file string, created_at timestamp"
    ),
    "budget_lines_property": (
        f"id bigint, budget_id string, property_id string, pipeline_deal_id string, placeholder_label string, "
        f"cost_center_primavera string, property_label string, year int, month int, occupancy_pct {RATE}, "
        f"num_reservations decimal(6,2), avg_daily_rate decimal(8,2), revenue_amount {MONEY}, "
        f"owner_share_amount {MONEY}, platform_fees_amount {MONEY}, marketing_amount {MONEY}, "
        f"cleaning_amount {MONEY}, maintenance_amount {MONEY}, checkin_amount {MONEY}, "
        f"onboarding_amount {MONEY}, other_amount {MONEY}, margin_amount {MONEY}, margin_pct {RATE}, "
        "created_at timestamp"
    ),
}

TABLE_NAMES = tuple(SCHEMAS)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed or master table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessor over the tables of one warehouse folder.

    `Tables(spark, path).reservations` reads that table once per accessor; the
    DataFrame is a plan, so nothing is scanned until an action runs.  Opening
    a folder applies the session settings every job relies on (UTC time, ANSI
    arithmetic, adaptive execution; see `stayledger.session.configure`).
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = configure(spark)
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        df = read_table(self.spark, self.base_dir, name)
        self.__dict__[name] = df
        return df

    @cached_property
    def current(self) -> DataFrame:
        """Current stays (header joined to its open state) with every state column."""
        from stayledger.operators.current import current_stays_full

        return current_stays_full(self.reservations, self.reservation_states)
