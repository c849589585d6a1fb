"""Operators over ledger, tier history and pricing decisions, on built rows
(all made up for the tests)."""

import datetime as dt
from decimal import Decimal

from stayledger.plans import ledger
from tests.builders import d, ts


def test_company_pnl(spark):
    pnl = spark.createDataFrame(
        [("E", 2026, 1, "71", Decimal("0"), Decimal("100"), Decimal("100")),
         ("E", 2026, 1, "71", Decimal("10"), Decimal("0"), Decimal("-10")),
         ("E", 2026, 1, "62", Decimal("40"), Decimal("5"), Decimal("35"))],
        "entity_id string, year int, month int, account_code string, movement_debit decimal(12,2), "
        "movement_credit decimal(12,2), balance decimal(12,2)")
    acc = spark.createDataFrame(
        [("71", "REVENUE", "SALES", "7"), ("62", "EXPENSE", "SALES", "6")],
        "account_code string, account_type string, management_category string, account_class string")
    got = {r.account_class: (r.revenue, r.expense, r.balance) for r in ledger.company_pnl_monthly(pnl, acc).collect()}
    assert got == {"7": (Decimal("90.00"), None, Decimal("90.00")), "6": (None, Decimal("35.00"), Decimal("35.00"))}


def test_tier_as_of(spark):
    cur = spark.createDataFrame([("r1", "P", d("2024-12-31")), ("r2", "P", d("2025-01-01")), ("r3", "Q", d("2025-01-01"))],
                                "reservation_id string, property_id string, checkin_date date")
    hist = spark.createDataFrame(
        [(1, "P", "STANDARD", d("2020-01-01"), d("2024-12-31")), (2, "P", "PREMIUM", d("2025-01-01"), None)],
        "id long, property_id string, tier string, effective_from date, effective_to date")
    got = {r.reservation_id: r.tier for r in ledger.tier_as_of(cur, hist).collect()}
    assert got == {"r1": "STANDARD", "r2": "PREMIUM", "r3": None}


def test_pricing_outcomes(spark):
    dec = spark.createDataFrame([(1, "P", ts("2025-01-10 00:00:00"), d("2025-03-01"), d("2025-03-31"))],
                                "id long, property_id string, decision_at timestamp, date_range_from date, date_range_to date")
    cur = spark.createDataFrame(
        [("P", "CONFIRMED", ts("2025-01-11 00:00:00"), d("2025-03-05"), Decimal("100")),
         ("P", "CANCELLED", ts("2025-01-11 00:00:00"), d("2025-03-05"), Decimal("100")),
         ("P", "COMPLETED", ts("2025-01-09 00:00:00"), d("2025-03-05"), Decimal("100")),
         ("P", "CONFIRMED", ts("2025-01-12 00:00:00"), d("2025-04-05"), Decimal("100")),
         ("P", "CONFIRMED", ts("2025-02-12 00:00:00"), d("2025-03-06"), Decimal("50"))],
        "property_id string, status string, booked_at timestamp, checkin_date date, gross_total decimal(10,2)")
    r = ledger.pricing_outcomes(dec, cur, dt.datetime(2025, 2, 1)).collect()[0]
    assert (r.reservations_after_decision, r.revenue_after_decision) == (1, Decimal("100.00"))


def test_pricing_outcomes_equal_all_pairs_without_a_join(spark):
    """Made-up decisions and stays of two properties, many of them at the same minute."""
    import random
    from decimal import Decimal

    rnd = random.Random(4)
    start, day = dt.datetime(2025, 1, 1), dt.date(2025, 1, 1)
    moment = lambda: start + dt.timedelta(hours=rnd.randint(0, 60))
    date = lambda: None if rnd.random() < 0.2 else day + dt.timedelta(days=rnd.randint(0, 200))
    decisions = [(n // 2, rnd.choice("AB"), moment(), date(), date()) for n in range(120)]
    stays = [(rnd.choice("AB"), "CONFIRMED", moment(), date(), Decimal(n)) for n in range(150)]
    made = spark.createDataFrame(decisions, "id long, property_id string, decision_at timestamp, date_range_from date, date_range_to date")
    cur = spark.createDataFrame(stays, "property_id string, status string, booked_at timestamp, checkin_date date, gross_total decimal(10,2)")
    until = start + dt.timedelta(hours=50)
    out = ledger.pricing_outcomes(made, cur, until)
    want = {}
    for n, owner, at, first, last in decisions:
        fits = [
            gross for other, _, booked, checkin, gross in stays
            if other == owner and at < booked <= until and (first is None or checkin and checkin >= first) and (last is None or checkin and checkin <= last)
        ]
        count, total = want.get(n, (0, 0))
        want[n] = count + len(fits), total + sum(fits)
    assert {r[0]: (r[1], r[2]) for r in out.collect()} == want
    assert "Join" not in out._jdf.queryExecution().executedPlan().toString()
