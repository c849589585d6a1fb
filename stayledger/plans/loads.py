"""Entry points for the loading jobs: each reads a warehouse folder and returns the
typed, screened or resolved rows a load would write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.session import work_folder
from stayledger.sources import accounting, legacy, pms, sheets
from stayledger.sources.tables import Tables, table_path
from stayledger.streaming import feed_sync


def run_sheet_data_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return sheets.sheet_data_rows(Tables(spark, base_dir).sheet_cells).drop("numeric")


def run_sheet_header_map(spark: SparkSession, base_dir: str) -> DataFrame:
    return sheets.sheet_header_map(Tables(spark, base_dir).sheet_cells)


def run_legacy_stays_typed(spark: SparkSession, base_dir: str) -> DataFrame:
    return legacy.legacy_stays_typed(Tables(spark, base_dir).sheet_cells)


def run_legacy_contracts_unpivot(spark: SparkSession, base_dir: str) -> DataFrame:
    return legacy.legacy_contracts_unpivot(Tables(spark, base_dir).sheet_cells)


def run_legacy_properties_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return legacy.legacy_properties_load(Tables(spark, base_dir).sheet_cells)


def run_legacy_guests_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return legacy.legacy_guests_load(Tables(spark, base_dir).sheet_cells)


def run_lodge_lookup_cleanings(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return legacy.lodge_lookup_cleanings(t.sheet_cells, t.properties)


def run_rr_sheet_stays_typed(spark: SparkSession, base_dir: str) -> DataFrame:
    return accounting.rr_sheet_stays_typed(Tables(spark, base_dir).sheet_cells)


def run_history_stays_typed(spark: SparkSession, base_dir: str) -> DataFrame:
    return accounting.history_stays_typed(Tables(spark, base_dir).history_rows)


def run_resolve_property_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return accounting.resolve_property_labels(t.history_rows, t.properties)


def run_cost_centre_import(spark: SparkSession, base_dir: str, path: str | None = None, entity_id: str = "company") -> DataFrame:
    """The company's cost centres stored under `path` (a new table if none is given) after loading the sheet."""
    stored = accounting.load_cost_centres(Tables(spark, base_dir).sheet_cells, path or work_folder(spark, "cost-centres"), entity_id)
    return stored.filter(F.col("entity_id") == entity_id).drop("entity_id")


def run_cost_centre_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return accounting.cost_centre_distribution(accounting.cost_centre_import(Tables(spark, base_dir).sheet_cells))


def run_company_budget_import(spark: SparkSession, base_dir: str, path: str | None = None, budget_id: str = "2026") -> DataFrame:
    """The lines of one budget stored under `path` (a new table if none is given) after loading the sheet."""
    stored = accounting.load_company_budget(Tables(spark, base_dir).sheet_cells, path or work_folder(spark, "budget"), budget_id)
    return stored.filter(F.col("budget_id") == budget_id).drop("budget_id")


def run_listings_flat(spark: SparkSession, base_dir: str) -> DataFrame:
    return pms.listings_flat(Tables(spark, base_dir).pms_listings)


def run_pms_current_stays(spark: SparkSession, base_dir: str) -> DataFrame:
    return pms.pms_current_stays(Tables(spark, base_dir).pms_feed)


def run_resolve_pms_guests(spark: SparkSession, base_dir: str) -> DataFrame:
    return pms.resolve_pms_guests(Tables(spark, base_dir).pms_feed)


def run_listing_property_match(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return pms.listing_property_match(t.pms_listings, t.properties)


def run_unmapped_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return pms.unmapped_listings(t.pms_listings, pms.listing_property_match(t.pms_listings, t.properties))


def run_pms_state_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_sync.pms_state_history(Tables(spark, base_dir).pms_feed)


def run_pms_cancellation_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_sync.pms_cancellation_events(Tables(spark, base_dir).pms_feed)


def run_incremental_slice(spark: SparkSession, base_dir: str, since=None) -> DataFrame:
    return feed_sync.incremental_slice(Tables(spark, base_dir).pms_feed, since)


def run_sync_dry_run(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_sync.sync_dry_run(Tables(spark, base_dir).pms_feed)


def run_daily_sync_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return feed_sync.daily_sync_summary(t.pms_feed, t.pms_listings)


def run_feed_record_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return feed_sync.feed_record_quarantine(t.pms_feed, t.pms_listings)


def run_pms_feed_sync_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_sync.pms_feed_sync_stream(spark, table_path(base_dir, "pms_feed"))


def run_pms_sheet_stays_typed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confirmed stays of the PMS reservation sheet from 2026 on."""
    return pms.pms_sheet_stays(Tables(spark, base_dir).ops_sheet_cells)
