"""Snapshots on built stays with a hand-checked answer (made up for the tests)."""

import datetime as dt
from decimal import Decimal

from stayledger.plans import snapshots
from tests.builders import d, table, ts


def _cur(spark, rows):
    schema = ("reservation_id string, entity_id string, property_id string, status string, checkin_date date, "
              "checkout_date date, gross_total decimal(10,2), pa_revenue_gross decimal(10,2), booked_at timestamp")
    return spark.createDataFrame(rows, schema)


def test_property_snapshot_spreads_gross_over_nights(spark):
    props = table(spark, "properties", [{"id": "P"}, {"id": "Q"}])
    cur = _cur(spark, [
        # 4 nights from 2026-04-26: 2 nights before as_of, 2 inside the windows; 100 per night
        ("a", "E", "P", "CONFIRMED", d("2026-04-26"), d("2026-04-30"), Decimal("400"), None, ts("2026-04-25 10:00:00")),
        # 3 nights inside the 30-day window, booked long ago
        ("b", "E", "P", "COMPLETED", d("2026-05-10"), d("2026-05-13"), Decimal("300"), None, ts("2026-01-01 00:00:00")),
        # cancelled: ignored
        ("c", "E", "P", "CANCELLED", d("2026-05-01"), d("2026-05-05"), Decimal("999"), None, ts("2026-04-27 00:00:00")),
        # far future: in the 365-day window only
        ("e", "E", "P", "CONFIRMED", d("2026-12-01"), d("2026-12-11"), Decimal("1000"), None, ts("2026-04-01 00:00:00")),
    ])
    got = {r.property_id: r for r in snapshots.property_snapshot(props, cur).collect()}
    p = got["P"]
    assert p.occupancy_30d == Decimal("0.1667")          # 5 nights / 30
    assert p.occupancy_365d == Decimal("0.0411")         # 15 nights / 365
    assert p.adr_30d == Decimal("100.00")                # 500 / 5
    assert p.revpar_30d == Decimal("16.67")              # 500 / 30
    assert p.bob_revenue == Decimal("1300.00")           # b and e check in after as_of
    assert (p.new_7d, p.new_30d) == (1, 2)
    q = got["Q"]
    assert (q.occupancy_30d, q.adr_30d, q.bob_revenue, q.new_7d) == (Decimal("0.0000"), None, Decimal("0.00"), 0)


def test_company_snapshot_counts(spark):
    props = table(spark, "properties", [
        {"id": "P", "entity_id": "E", "status": "ACTIVE"}, {"id": "Q", "entity_id": "E", "status": "PAUSED"},
        {"id": "R", "entity_id": "E", "status": "ACTIVE"},
    ])
    cur = _cur(spark, [
        ("a", "E", "P", "CONFIRMED", d("2026-02-01"), d("2026-02-03"), Decimal("200"), Decimal("80"), ts("2026-01-01 00:00:00")),
        ("b", "E", "P", "CONFIRMED", d("2026-06-01"), d("2026-06-03"), Decimal("300"), Decimal("120"), ts("2026-04-27 12:00:00")),
    ])
    cl = table(spark, "cleanings", [{"id": 1, "property_id": "P", "reservation_id": "a", "cost_gross": Decimal("30")}])
    r = snapshots.company_snapshot(props, cur, cl, dt.date(2026, 4, 28)).collect()[0]
    assert (r.properties_active, r.properties_paused, r.inventory_nights_30d) == (2, 1, 60)
    assert (r.otb_gross, r.bob_gross, r.realised_revenue_ytd) == (Decimal("500.00"), Decimal("300.00"), Decimal("200.00"))
    assert (r.pace_24h_bookings, r.pace_24h_gross) == (1, Decimal("300.00"))
    assert (r.pa_revenue_ytd, r.margin_ytd) == (Decimal("80.00"), Decimal("50.00"))
