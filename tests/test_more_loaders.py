"""Laundry, expense and experience loaders on built sheet rows (all values are made up for the tests)."""

from decimal import Decimal

from stayledger.sources import legacy
from tests.builders import d, table


def _sheet(spark, sheet, rows, file="w.xlsx"):
    return table(spark, "sheet_cells", [
        {"file": file, "sheet": sheet, "row_no": n, "cells": c, "numeric": [False] * len(c)} for n, c in rows
    ])


def test_laundry_expenses_experiences(spark):
    la = _sheet(spark, "Lavagens", [
        (3, ["h"]), (4, ["", "01/02/2024", "", "", "", "1,2", "30", "YES", "05/02/2024"]),
        (5, ["", "02/02/2024", "", "", "", "", "", "YES", "05/02/2024"]),
        (6, ["", "03/02/2024", "", "", "", "", "10", "no", "05/02/2024"]),
    ])
    got = sorted((r.service_date, r.total_paid, r.paid_at) for r in legacy.load_laundry(la, table(spark, "properties", [{"id": "P"}])).collect())
    assert got == [(d("2024-02-01"), Decimal("30.00"), d("2024-02-05")), (d("2024-02-03"), Decimal("10.00"), None)]
    props = table(spark, "properties", [{"id": "P1", "building": "Edifício Sol", "display_name": "x"}])
    ex = _sheet(spark, "Despesas", [
        (3, ["h"]),
        (4, ["", "01/02/2024", "edifício sol ", "obras", "", "", "", "ACME", "123", "100", "sim", "03/02/2024"]),
        (5, ["", "01/02/2024", "Nowhere", "", "", "", "", "", "50", "", "no", ""]),
        (6, ["", "", "Edifício Sol", "", "", "", "", "", "50"]),
    ])
    got = sorted(((r.property_id or ""), r.category, r.vat_amount, r.paid_at) for r in legacy.load_expenses(ex, props).collect())
    assert got == [("", "OTHER", None, None), ("P1", "OBRAS", Decimal("23.00"), d("2024-02-03"))]
    xp = _sheet(spark, "Experiencias", [
        (3, ["h"]),
        (4, ["", "Horse ride", "01/03/2024", "", "", "", "", "Ana", "", "", "", "", "3", "", "Airbnb", "", "20"]),
        (5, ["", "Cooking", "01/03/2024", "", "", "", "", "", "", "", "", "", "0", "", "", "", "55,5"]),
        (6, ["", "Yoga", "01/03/2024", "", "", "", "", "", "", "", "", "", "2", "", "", "", "600000"]),
    ])
    got = {r.experience_code: (r.unmatched, r.total_value, r.channel) for r in legacy.load_experience_bookings(xp).collect()}
    assert got == {"HORSE_RIDING": (False, Decimal("60.00"), "AIRBNB"), "EVENT": (True, Decimal("55.50"), "OTHER"),
                   "YOGA": (False, Decimal("1200000.00"), "OTHER")}
