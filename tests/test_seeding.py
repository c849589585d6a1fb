"""Seeding from the commissions list, property budgets, rate cards and the PMS sheet, on built rows
(all names and values are made up for the tests)."""

import datetime as dt
from decimal import Decimal

from stayledger.plans import costs, seeding
from stayledger.sources import budget
from tests.builders import d, table

NOW = dt.datetime(2026, 1, 1)


def sheet(spark, name, rows, file="w.xlsx"):
    """Staged sheet rows; cells given as numbers are numeric."""
    return table(spark, "sheet_cells", [
        {"file": file, "sheet": name, "row_no": number, "cells": [None if c is None else str(c) for c in cells],
         "numeric": [isinstance(c, int | float) for c in cells]}
        for number, cells in rows
    ])


def test_the_list_seeds_once_and_fills_only_gaps(spark):
    master = {
        "properties": table(spark, "properties", [
            {"id": "A", "entity_id": "E", "display_name": "Old name", "rental_ready_id": "80", "status": "DRAFT", "bedrooms": 1},
            {"id": "B", "entity_id": "E", "display_name": "T2 Casa Lua", "status": "DRAFT", "current_tier": "LUXURY"},
            {"id": "C", "entity_id": "E", "display_name": "Untouched", "status": "ACTIVE"},
        ]),
        "owner_contracts": table(spark, "owner_contracts", [
            {"id": "k", "property_id": "A", "owner_id": "old", "effective_from": d("2025-01-01"), "pa_commission_pct": Decimal("0.5")},
            {"id": "m", "property_id": "A", "owner_id": "old", "effective_from": d("2024-01-01"), "pa_commission_pct": Decimal("0.4")},
        ]),
        "owners": spark.createDataFrame([("o1", "E", "Ana Teste")], "id string, entity_id string, legal_name string"),
    }
    row = lambda label, rate, owner, tier, rooms, status: [label, rate, owner, "", "", "", "", tier, rooms, "", "", "", status]
    cells = sheet(spark, "Comissoes", [
        (1, ["Propriedade"]),
        (2, row("80", "0,3", "Ana Teste", "std", "4", "online")),
        (3, row("T2 Casa Lua", "0,1", "Rui Teste", "std", "2", "ONLINE")),
        (4, row("T2 Casa Lua", "", None, "std", "3", "ONLINE")),
        (5, row("T3+1 Casa Nova", "0,25", "", "pre", "", "")),
        (6, row(" ", "0,25", "", "pre", "", "")),
    ])
    listed = seeding.commission_rows(cells)
    company = spark.createDataFrame([("E",)], "entity_id string")
    once = seeding.seed_master(seeding.match_commissions(listed, master["properties"]), master, company, NOW)
    got = {r.display_name: r for r in once["properties"].collect()}
    assert {name: (r.status, r.tipologia, r.current_tier, r.bedrooms) for name, r in got.items()} == {
        "Old name": ("ACTIVE", None, "STANDARD", 1),
        "T2 Casa Lua": ("DRAFT", "T2", "LUXURY", 3),
        "Untouched": ("ACTIVE", None, None, None),
        "T3+1 Casa Nova": ("PAUSED", "T3+1", "PREMIUM", None),
    }
    assert got["Old name"].owner_id == "o1" and got["T3+1 Casa Nova"].entity_id == "E"
    assert sorted(r.legal_name for r in once["owners"].collect()) == ["Ana Teste", "Owner of T2 Casa Lua", "Owner of T3+1 Casa Nova"]
    terms = {(r.property_id, r.effective_from.year): r.pa_commission_pct for r in once["owner_contracts"].collect()}
    assert terms == {("A", 2025): Decimal("0.3"), ("A", 2024): Decimal("0.4"), (got["T3+1 Casa Nova"].id, 2025): Decimal("0.25")}
    twice = seeding.seed_master(seeding.match_commissions(listed, once["properties"]), once, company, NOW)
    for name in once:
        assert sorted(map(str, twice[name].collect())) == sorted(map(str, once[name].collect()))


def months(*values):
    return ["", *values, *[""] * (12 - len(values))]


def test_a_repeated_metric_replaces_the_whole_row(spark):
    cells = sheet(spark, "Casas", [
        (2, ["001", "Casa Azul"]),
        (3, ["", "Receita", *months("100", "200")]),
        (4, ["", "CHECK-IN", *months("10")]),
        (5, ["", "Receita", *months("", "", "300")]),
        (6, ["", "receita", *months("x")]),
        (7, ["", "Nada", *months("5")]),
        (8, ["2", "Casa Nova"]),
        (9, ["", "Ocupação taxa", *months("1")]),
        (10, ["", "TAXA OCUPAÇÃO", *months("0,25")]),
    ])
    lines = budget.property_budget_blocks(cells, table(spark, "properties", [{"id": "P", "display_name": "Casa Azul"}])).collect()
    got = {(r.block_row, r.month): (r.property_id, r.placeholder_label, r.revenue_amount, r.checkin_amount, r.occupancy_pct) for r in lines}
    assert got == {
        (2, 1): ("P", None, None, Decimal("10.00"), None),
        (2, 3): ("P", None, Decimal("300.00"), None, None),
        (8, 1): (None, "Casa Nova", None, None, Decimal("0.2500")),
    }


def test_a_budget_is_loaded_as_a_draft_and_merged_by_month(spark):
    cells = lambda value: sheet(spark, "Casas", [(2, ["1", "Casa Nova"]), (3, ["", "Receita", *months(value, "7")])])
    properties = table(spark, "properties", [{"id": "P", "display_name": "Other"}])
    headers, stored = table(spark, "budgets", []), table(spark, "budget_lines_property", [])
    for value in ("100", "", "120"):
        lines = budget.property_budget_blocks(cells(value), properties)
        headers, stored = budget.load_property_budget(lines, headers, stored, "E", "v1", NOW)
    assert [(r.fiscal_year, r.status) for r in headers.collect()] == [(2026, "DRAFT")]
    assert sorted((r.month, r.revenue_amount) for r in stored.collect()) == [(1, Decimal("120.00")), (2, Decimal("7.00"))]


def test_each_load_closes_the_rates_before_it(spark):
    rates = spark.createDataFrame([("a", d("2024-01-01")), ("b", d("2025-01-01")), ("a", d("2025-01-01")), ("a", d("2026-01-01"))], "name string, effective_from date")
    got = sorted((r.effective_from.year, r.name, r.effective_to and r.effective_to.year) for r in costs.rate_periods(rates).collect())
    assert got == [(2024, "a", 2025), (2025, "a", 2026), (2025, "b", 2026), (2026, "a", None)]


def test_cleanings_take_the_cheapest_rate_that_fits(spark):
    rates = spark.createDataFrame(
        [("1", "STANDARD", "T2 - 2 quartos", "CO", 30), ("2", "STANDARD", "t2 duplex", "CO", 25), ("3", "STANDARD", "T2+1", "CO", 1), ("4", "STANDARD", "t3", "CO", 1)],
        "id string, tier string, typology string, service_type string, cost_net int",
    ).selectExpr("*", "cast(cost_net as decimal(12,2)) as cost_with_vat_6")
    properties = table(spark, "properties", [{"id": "P", "current_tier": "STANDARD", "tipologia": "T2"}, {"id": "Q", "current_tier": "STANDARD", "tipologia": "T3"}])
    cleanings = table(spark, "cleanings", [
        {"id": 1, "property_id": "P", "service_type": "CO", "cost_net": Decimal("9")},
        {"id": 2, "property_id": "P", "service_type": "CO", "cost_gross": Decimal("99")},
        {"id": 3, "property_id": "Q", "service_type": "CO", "cost_net": Decimal("9")},
        {"id": 4, "property_id": None, "service_type": "CO"},
    ])
    got = {r.id: (r.catalog_id, r.cost_net, r.cost_gross) for r in costs.with_prices(cleanings, properties, rates).collect()}
    assert got == {1: ("2", 25, 25), 2: (None, None, 99), 3: (None, 9, None), 4: (None, None, None)}
