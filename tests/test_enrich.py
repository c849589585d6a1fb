"""Enrichment rules on built rows: split rounding, contract boundaries, lifecycle, audit."""

import json
from decimal import Decimal

from stayledger.plans import enrich
from stayledger.plans.quality import check_constraints
from tests.builders import d, table, ts


def test_split_rounds_each_share_on_its_own(spark):
    s = table(spark, "reservation_states", [
        {"id": 1, "gross_total": Decimal("100.01"), "pa_commission_rate": Decimal("0.5000")},
        {"id": 2, "gross_total": Decimal("200.00"), "vat_stay": Decimal("10.00"), "cleaning_fee_gross": Decimal("40.00"),
         "channel_commission": Decimal("30.00")},
        {"id": 3, "gross_total": Decimal("50.00"), "pa_revenue_gross": Decimal("1.00")},
        {"id": 4, "gross_total": None},
    ])
    got = {r.id: r for r in enrich.revenue_split_backfill(s).collect()}
    assert set(got) == {1, 2}
    assert (got[1].pa_revenue_gross, got[1].owner_share) == (Decimal("50.01"), Decimal("50.01"))
    assert (got[2].net_stay, got[2].liquido_split) == (Decimal("150.00"), Decimal("120.00"))
    assert (got[2].pa_revenue_gross, got[2].owner_share, got[2].pa_commission_rate) == (
        Decimal("48.00"), Decimal("72.00"), Decimal("0.4000"))


def test_contract_rate_ends_inclusive_latest_start_wins(spark):
    cur = spark.createDataFrame(
        [("s1", "P1", d("2024-12-31")), ("s2", "P1", d("2025-01-01")), ("s3", "P1", d("2023-06-01")),
         ("s4", "P2", d("2025-05-05"))],
        "reservation_id string, property_id string, checkin_date date")
    c = table(spark, "owner_contracts", [
        {"id": "c1", "property_id": "P1", "effective_from": d("2024-01-01"), "effective_to": d("2024-12-31"),
         "pa_commission_pct": Decimal("0.2500")},
        {"id": "c2", "property_id": "P1", "effective_from": d("2025-01-01"), "pa_commission_pct": Decimal("0.3000")},
        {"id": "c3", "property_id": "P1", "effective_from": d("2025-01-01"), "effective_to": d("2025-12-31"),
         "pa_commission_pct": Decimal("0.3500")},
    ])
    got = {r.reservation_id: (r.contract_id, r.pa_commission_rate) for r in enrich.contract_rate_as_of(cur, c).collect()}
    assert got == {"s1": ("c1", Decimal("0.2500")), "s2": ("c3", Decimal("0.3500")),
                   "s3": (None, Decimal("0.4000")), "s4": (None, Decimal("0.4000"))}


def test_lifecycle_rules(spark):
    props = table(spark, "properties", [
        {"id": "A", "display_name": "Casa Moimenta"}, {"id": "B", "display_name": "Solar-MB"},
        {"id": "C", "display_name": "c"}, {"id": "D", "display_name": "d"}, {"id": "E", "display_name": "e"},
        {"id": "F", "display_name": "f", "guesty_id": "g"}, {"id": "G", "display_name": "g"},
        {"id": "H", "display_name": "h", "offboarded_at": d("2020-02-02")},
    ])
    cur = spark.createDataFrame(
        [("A", "CONFIRMED", d("2026-05-01"), d("2026-05-03")), ("C", "COMPLETED", d("2026-01-02"), d("2026-01-04")),
         ("D", "CONFIRMED", d("2025-03-01"), d("2025-03-04")), ("E", "CONFIRMED", d("2023-03-01"), d("2023-03-09")),
         ("F", "CANCELLED", d("2026-03-01"), d("2026-03-04")), ("H", "CONFIRMED", d("2021-03-01"), d("2021-03-04"))],
        "property_id string, status string, checkin_date date, checkout_date date")
    got = {r.id: (r.status, r.offboarded_at) for r in enrich.property_lifecycle(props, cur).collect()}
    assert got["A"] == ("OFFBOARDED", d("2026-05-03"))
    assert got["B"] == ("OFFBOARDED", d("2026-04-28"))
    assert got["C"] == ("ACTIVE", None)
    assert got["D"] == ("PAUSED", None)
    assert got["E"] == ("OFFBOARDED", d("2023-03-09"))
    assert got["F"] == ("ONBOARDING", None)
    assert got["G"] == ("OFFBOARDED", d("2026-04-28"))
    assert got["H"] == ("OFFBOARDED", d("2020-02-02"))


def test_audit_lists_only_changed_fields(spark):
    props = table(spark, "properties", [
        {"id": "1", "display_name": "a", "guesty_id": "HMABCDEF12", "bedrooms": 2, "updated_at": ts("2025-01-01 00:00:00")},
        {"id": "2", "display_name": "b", "guesty_id": "5e00", "tipologia": "T1", "current_tier": "LUX"},
        {"id": "3", "display_name": "c", "tipologia": "T2"},
    ])
    got = {r.record_id: r for r in enrich.property_audit_diff(props).collect()}
    assert set(got) == {"1", "3"}
    assert got["1"].changed_fields == ["current_tier", "guesty_id", "tipologia"]
    assert json.loads(got["1"].old_values) == {"current_tier": None, "guesty_id": "HMABCDEF12", "tipologia": None}
    assert json.loads(got["1"].new_values) == {"current_tier": "STANDARD", "guesty_id": None, "tipologia": "T2"}
    assert got["3"].operation == "U" and got["3"].changed_fields == ["current_tier"]


def test_link_cleanings_keeps_existing_link(spark):
    cl = table(spark, "cleanings", [
        {"id": 1, "property_id": "P", "cleaning_date": d("2025-01-05"), "service_type": "X"},
        {"id": 2, "property_id": "P", "cleaning_date": d("2025-01-05"), "service_type": "X", "reservation_id": "keep"},
        {"id": 3, "property_id": "P", "cleaning_date": d("2025-01-06"), "service_type": "X"},
    ])
    cur = spark.createDataFrame([("r2", "P", d("2025-01-05")), ("r1", "P", d("2025-01-05"))],
                                "reservation_id string, property_id string, checkout_date date")
    got = {r.id: (r.service_type, r.reservation_id) for r in enrich.link_cleanings(cl, cur).collect()}
    assert got == {1: ("CO_L", "r1"), 2: ("CO_L", "keep"), 3: ("X", None)}


def test_check_constraints_on_built_rows(spark):
    res = table(spark, "reservations", [
        {"id": "r1", "source_system": "guesty", "source_id": "x", "property_id": "P1"},
        {"id": "r2", "source_system": "guesty", "source_id": "x", "property_id": "P9"},
    ])
    st = table(spark, "reservation_states", [
        {"id": 1, "reservation_id": "r1", "status": "CONFIRMED", "checkin_date": d("2025-01-02"), "checkout_date": d("2025-01-01")},
        {"id": 2, "reservation_id": "zz", "status": "WEIRD", "checkin_date": d("2025-01-01"), "checkout_date": d("2025-01-02"),
         "effective_to": ts("2025-01-01 00:00:00")},
    ])
    props = table(spark, "properties", [{"id": "P1"}])
    oc = table(spark, "owner_contracts", [{"id": "c1", "pa_commission_pct": Decimal("0.3"), "owner_commission_pct": Decimal("0.6")}])
    bl = table(spark, "budget_lines_property", [{"id": 5, "month": 13}])
    cl = table(spark, "cleanings", [{"id": 7, "property_id": "P8"}])
    got = {(r.table_name, r.rule, r.record_id) for r in check_constraints(res, st, props, oc, bl, cl).collect()}
    assert got == {
        ("reservation_states", "date_order", "1"), ("reservation_states", "status_domain", "2"),
        ("reservation_states", "orphan", "2"), ("reservations", "one_open_state", "r2"),
        ("reservations", "source_key", "r1"), ("reservations", "source_key", "r2"),
        ("reservations", "property_ref", "r2"), ("owner_contracts", "share_sum", "c1"),
        ("budget_lines_property", "month_range", "5"), ("budget_lines_property", "no_target", "5"),
        ("cleanings", "property_ref", "7"),
    }
