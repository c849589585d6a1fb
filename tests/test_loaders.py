"""Sheet and CSV loaders on built rows with dirty cells."""

from decimal import Decimal

from stayledger.sources import accounting, legacy
from tests.builders import d, table


def _sheet(spark, sheet, rows, file="f.xlsx"):
    out = []
    for row_no, cells, *num in rows:
        out.append({"file": file, "sheet": sheet, "row_no": row_no, "cells": cells,
                    "numeric": num[0] if num else [False] * len(cells)})
    return table(spark, "sheet_cells", out)


def test_legacy_stays_rejects_and_money(spark):
    head = [""] * 27
    def row(**kw):
        c = [""] * 27
        for k, v in kw.items():
            c[int(k[1:]) - 1] = v
        return c
    cells = _sheet(spark, "Reservas", [
        (7, head),
        (8, row(c2="R1", c3="L1", c7="Confirmed", c11="01/07/2024", c12="05/07/2024", c25="1.234,50 €", c27="-10,5")),
        (9, row(c2="", c7="Paid", c11="01/07/2024", c12="05/07/2024")),
        (10, row(c2="R3", c7="Paid", c11="", c12="05/07/2024")),
        (11, row(c2="R4", c7="mystery", c11="01/07/2024", c12="05/07/2024")),
        (12, row(c2="R5", c7="Paid", c11="01/07/2031", c12="05/07/2031")),
        (13, row(c2="R6", c7="Paid", c11="01/07/2024", c12="05/07/2025", c26="99")),
        (14, [" ", None]),
        (15, row(c2="R7", c7="cancelled", c6="45440", c11="45457", c12="45459"),
         [False] * 5 + [True] + [False] * 4 + [True, True] + [False] * 15),
    ])
    got = {r.row_no: r for r in legacy.legacy_stays_typed(cells).collect()}
    assert set(got) == {8, 9, 10, 11, 12, 13, 15}
    assert got[8].reject_reason is None and got[8].gross_total == Decimal("1234.50")
    assert got[8].channel_commission == Decimal("-10.50")
    assert str(got[8].booked_at) == "2024-06-17 00:00:00"
    assert [got[i].reject_reason for i in (9, 10, 11, 12, 13)] == [
        "missing_id", "missing_date", "bad_status", "year_gt_2030", "nights_gt_365"]
    assert got[13].gross_total == Decimal("99.00")
    assert (got[15].status, got[15].checkin_date, str(got[15].booked_at)) == (
        "CANCELLED", d("2024-06-14"), "2024-05-28 00:00:00")


def test_contract_unpivot_by_header_position(spark):
    header = ["Estado", "ID", "Ed", "Cidade", "Nome", "Quartos", "H",
              "PA % 2020", "Owner % 2020", "PA % 2021", "Owner % 2021", "PA % 2022", "Owner % 2022",
              "PA % 2023", "Owner % 2023", "Owner % 2024", "PA % 2024"]
    cells = _sheet(spark, "Alojamentos", [
        (2, header),
        (3, ["ON", "L1", "", "", "n", "2", "4", "25%", "75%", "0,3", "0,7", "", "0.8", "0.5", "0.6", "0.62345", "0.38"]),
        (4, ["ON", "L2", "", "", "n", "2", "4", "0.2", "0.8"]),
        (5, ["ON", "L2", "", "", "n", "2", "4", "0.1", "0.9"]),
    ])
    got = {(r.doc_unico_id, r.year): (r.manager_share, r.owner_share)
           for r in legacy.legacy_contracts_unpivot(cells).collect()}
    assert got == {
        ("L1", 2021): (Decimal("0.3000"), Decimal("0.7000")),
        ("L1", 2024): (Decimal("0.3766"), Decimal("0.6234")),
        ("L2", 2020): (Decimal("0.1000"), Decimal("0.9000")),
    }


def test_legacy_guests_first_values_and_client_map(spark):
    cells = _sheet(spark, "Clientes", [
        (2, ["", "ID", "Nome", "Apelido", "", "País", "Cidade", "Telefone", "Email"]),
        (3, ["", "C2", "Ana", None, "", "", "...", "", " Ana@X.pt "]),
        (4, ["", "C1", "Ana", "Silva", "", "Portugal", "Porto", "+351", "ana@x.pt"]),
        (5, ["", "Delete C3", "Zé", "", "", "Spain", "", "", "ana@x.pt"]),
        (6, ["", "", "No", "Id", "", "Spain", "", "", "no@x.pt"]),
        (7, ["", "C4", "No", "Mail", "", "Spain", "", "", "nomail"]),
    ])
    r = legacy.legacy_guests_load(cells).collect()
    assert len(r) == 1
    g = r[0]
    assert (g.email, g.name, g.country_code, g.city, g.phone, g.client_ids) == (
        "ana@x.pt", "Ana", "PT", "Porto", "+351", ["C1", "C2"])


def test_history_rows_typed(spark):
    h = table(spark, "history_rows", [
        {"id": "1", "sql_platform": " booking.com ", "date_debut_reservation": "05/01/2024 00:00:00",
         "date_fin_reservation": "2024-01-08", "created_at": "01/12/2023 10:30", "chiffre_affaire": "1146,69",
         "cleaning_fee": "", "frais_plateforme": "-172.00", "rental_pk_as_float": "80026 - T0 Casa - Centro"},
        {"id": "1", "sql_platform": "booking", "date_debut_reservation": "05/01/2024",
         "date_fin_reservation": "2024-01-08", "created_at": "2023-11-30 09:00:00", "chiffre_affaire": "1146.69",
         "frais_plateforme": "-172,00", "rental_pk_as_float": "80026 - T0 Casa - Centro"},
        {"id": "2", "sql_platform": "HOST STAY", "date_debut_reservation": "2024-01-01",
         "date_fin_reservation": "2024-01-02"},
        {"id": "3", "sql_platform": "", "date_debut_reservation": "2024-02-01",
         "date_fin_reservation": "2024-02-03", "chiffre_affaire": "0", "rental_pk_as_float": " Casa Mar "},
        {"id": "4", "date_debut_reservation": None, "date_fin_reservation": "2024-02-03"},
    ])
    got = {r.source_id: r for r in accounting.history_stays_typed(h).collect()}
    assert set(got) == {"1", "3"}
    one = got["1"]
    assert str(one.booked_at) == "2023-11-30 09:00:00" and one.checkin_date == d("2024-01-05")
    assert (one.status, one.gross_total, one.cleaning_fee_gross, one.channel_commission, one.channel) == (
        "CONFIRMED", Decimal("1146.69"), Decimal("0.00"), Decimal("172.00"), "BOOKING")
    assert one.property_label == "T0 Casa - Centro"
    three = got["3"]
    assert (three.status, three.channel, three.property_label, str(three.booked_at)) == (
        "CANCELLED", "OTHER", "Casa Mar", "2024-02-01 00:00:00")


def test_company_budget_rows(spark):
    cells = _sheet(spark, "Empresa", [
        (3, ["", "Categoria", "", "M1"]),
        (4, ["", " Marketing digital ", "", "1.010,50", "", "abc", "3 000"]),
        (5, ["", "   ", "", "1"]),
    ], file="b.xlsx")
    got = sorted((r.category, r.month, r.amount) for r in accounting.company_budget_import(cells).collect())
    assert got == [("MARKETING_DIGITAL", 1, Decimal("1010.50")), ("MARKETING_DIGITAL", 4, Decimal("3000.00"))]


def test_overflowing_cells_become_null_not_errors(spark):
    # made-up dirty cells: a phone number in the rooms cell, absurd shares and years
    props = _sheet(spark, "Alojamentos", [
        (2, ["Estado", "ID", "Ed", "Cidade", "Nome", "Quartos", "H", "PA % 2020", "Owner % 2020"]),
        (3, ["ON", "L1", "", "", "Casa", "351910000000000", "", "-49", "50"]),
    ])
    p = legacy.legacy_properties_load(props).collect()[0]
    assert p.bedrooms is None
    assert legacy.legacy_contracts_unpivot(props).collect()[0].owner_share is None
    cc = _sheet(spark, "CC", [(1, ["Código"]), (2, ["7", "Desc", "99999999999999", "M", ""])])
    assert accounting.cost_centre_import(cc).collect()[0].fiscal_year == 2026
