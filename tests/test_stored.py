"""Tables that jobs change in place, and the intake of raw API pages (all rows are made up for the tests)."""

import json
import uuid
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stayledger.session import work_folder
from stayledger.sources import accounting
from stayledger.sources.stored import numbered_folders
from stayledger.streaming import page_intake
from stayledger.streaming.page_intake import PAGE_SCHEMA, PageIntake
from tests.builders import table, ts


def sheet(spark, name, rows):
    return table(spark, "sheet_cells", [
        {"file": "w.xlsx", "sheet": name, "row_no": number, "cells": cells, "numeric": [False] * len(cells)} for number, cells in rows
    ])


def test_a_budget_is_replaced_and_others_are_left(spark):
    path = work_folder(spark, "test-budget")
    lines = lambda *amounts: sheet(spark, "Empresa", [(4, ["", "Rent", "", *amounts])])
    accounting.load_company_budget(lines("10", "20"), path, "a")
    accounting.load_company_budget(lines("1"), path, "b")
    accounting.load_company_budget(lines("30"), path, "a")
    read = lambda df: sorted((r.budget_id, r.month, r.amount) for r in df.collect())
    assert read(spark.read.parquet(path)) == [("a", 1, Decimal("30.00")), ("b", 1, Decimal("1.00"))]
    assert read(accounting.load_company_budget(lines(), path, "a")) == [("b", 1, Decimal("1.00"))]


def test_cost_centres_keep_one_row_per_company_code_and_year(spark):
    path = work_folder(spark, "test-centres")
    first = sheet(spark, "CC", [(2, ["1", "Office", "2026", "", ""]), (3, ["2", "Park", "2026", "", ""])])
    second = sheet(spark, "CC", [(2, ["1", "New office", "2026", "", "saiu"]), (3, ["1", "Office", "2025", "", ""])])
    accounting.load_cost_centres(first, path, "E")
    accounting.load_cost_centres(second, path, "F")
    got = accounting.load_cost_centres(second, path, "E").collect()
    assert sorted((r.entity_id, r.code_short, r.fiscal_year, r.description, r.active) for r in got) == [
        ("E", "0001", 2025, "Office", True), ("E", "0001", 2026, "New office", False), ("E", "0002", 2026, "Park", True),
        ("F", "0001", 2025, "Office", True), ("F", "0001", 2026, "New office", False),
    ]
    assert numbered_folders(spark, path, "version") == [1, 2, 3]


def test_master_tables_are_read_for_one_company(spark):
    from stayledger.sources.files import read_master

    folder = work_folder(spark, "test-master")
    table(spark, "properties", [{"id": "p", "entity_id": "1"}, {"id": "q", "entity_id": "2"}]).write.parquet(f"{folder}/properties.parquet")
    companies = spark.createDataFrame([("1", "ONE"), ("2", "TWO")], "id string, code string")
    assert [r.id for r in read_master(spark, folder, "properties", companies, "TWO").collect()] == ["q"]
    with pytest.raises(Exception, match="unknown company code 'SIX'"):
        read_master(spark, folder, "properties", companies, "SIX").collect()


def test_pages_are_applied_once_and_broken_ones_set_aside(spark):
    root = work_folder(spark, "test-pages")
    record = lambda name, day, fare, **more: {"_id": name, "updatedAt": f"2026-01-{day}T10:00:00.000Z", "money": {"fareAccommodation": fare}} | more

    def land(*pages):
        spark.createDataFrame(pages, PAGE_SCHEMA).write.parquet(f"{root}/landing/{uuid.uuid4().hex}")

    intake = PageIntake(spark, f"{root}/master")
    good = json.dumps({"results": [record("A", "02", 10.005), record(" ", "09", 5), record("B", "03", 1, status="confirmed")], "count": 3})
    land(("1", good), ("2", good[:-1]), ("3", None), ("4", "[]"), ("5", '{"error": "busy"}'))
    intake.run(f"{root}/landing/*")
    land(("6", json.dumps([record("A", "01", 7), record("B", "04", None)])))
    intake = PageIntake(spark, f"{root}/master")
    intake.run(f"{root}/landing/*")
    got = {r.page_id: tuple(r)[1:6] for r in intake.outcomes().collect()}
    nothing = (0, 0, Decimal("0.00"), None)
    assert got == {
        "1": ("applied", 3, 1, Decimal("11.01"), ts("2026-01-03 10:00:00")),
        "2": ("quarantined", *nothing), "3": ("quarantined", *nothing), "4": ("applied", *nothing), "5": ("quarantined", *nothing),
        "6": ("applied", 2, 0, Decimal("7.00"), ts("2026-01-04 10:00:00")),
    }
    assert {r.source_id: (r.gross_total, r.updated_at.day) for r in intake.bookings().collect()} == {"A": (Decimal("10.01"), 2), "B": (Decimal("0.00"), 4)}
    assert sorted(r.page_id for r in intake.refused_pages().collect()) == ["2", "3", "5"]
    assert [r.page_id for r in intake.refused_records().collect()] == ["1"]


def test_pages_are_parsed_into_files_of_small_row_groups_and_not_kept_in_memory(spark, monkeypatch):
    root = work_folder(spark, "test-large-pages")
    levels, outcomes = [], page_intake.page_outcomes
    monkeypatch.setattr(page_intake, "page_outcomes", lambda pages: levels.append(pages.storageLevel) or outcomes(pages))
    spark.range(95).selectExpr("cast(id as string) page_id", "'[]' body").coalesce(1).write.parquet(f"{root}/landing")
    intake = PageIntake(spark, f"{root}/master")
    intake.run(f"{root}/landing")
    assert intake.outcomes().count() == 95
    assert [level.useMemory for level in levels] == [False]
    files = Path(root.removeprefix("file:")).glob("master/parsed/*/*.parquet")
    groups = [found.row_group(k).num_rows for found in map(pq.read_metadata, files) for k in range(found.num_row_groups)]
    assert sum(groups) == 95 and max(groups) <= 10


def test_page_text_is_kept_only_where_a_page_is_broken(spark):
    # The pages are made up for this test, the broken ones too.
    root = work_folder(spark, "test-page-text")
    good, other = ('{"results": [{"_id": "%s", "money": {"fareCleaning": 2}}]}' % name for name in "AB")
    pages = [("1", good), ("2", good[:-1]), ("3", None), ("4", ""), ("5", other), ("5", other), (None, good), (None, "{"), ("6", '{"results": null}')]
    spark.createDataFrame(pages, PAGE_SCHEMA).write.parquet(f"{root}/landing")
    intake = PageIntake(spark, f"{root}/master")
    intake.run(f"{root}/landing")
    parsed = spark.read.schema(page_intake.PARSED_SCHEMA).parquet(f"{root}/master/parsed")
    assert {r.body for r in parsed.filter("records is not null").collect()} == {None}
    refused = [(None, "{"), ("2", good[:-1]), ("3", None), ("4", ""), ("6", '{"results": null}')]
    assert sorted(map(str, map(tuple, intake.refused_pages().collect()))) == sorted(map(str, refused))
    got = sorted(str((r.page_id, r.outcome, r.records, str(r.gross_total))) for r in intake.outcomes().collect())
    assert got == sorted(map(str, [
        ("1", "applied", 1, "2.00"), *[(name, "quarantined", 0, "0.00") for name in ("2", "3", "4", "6", None)],
        ("5", "applied", 2, "4.00"), ("5", "applied", 2, "4.00"), (None, "applied", 0, "0.00"),
    ]))
