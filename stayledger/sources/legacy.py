"""Loaders for the 2020-2024 legacy workbook: properties, owners, contracts, guests,
stays and cleanings.

Each loader reads the staged sheet rows of one sheet, binds cells by position
and types them with native expressions.  "Last row wins" choices are
`max_by(..., row_no)` aggregates, which combine map-side before the shuffle,
so a property or email repeated many times never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.functions.cleanse import (
    ACTIVITY_RULES,
    blank_city,
    classify_by_keyword,
    clean_amount,
    country_exact,
    int_truncated,
    legacy_channel,
    legacy_status,
    sheet_date,
    trimmed,
)
from stayledger.plans.sqltext import amount as amount_sql
from stayledger.plans.sqltext import blank_null
from stayledger.plans.sqltext import sheet_date as sheet_date_sql
from stayledger.sources.sheets import cell, data_rows, header_positions, is_number

LEGACY_YEARS = (2020, 2021, 2022, 2023, 2024)


def _row_order() -> Column:
    return F.struct(F.col("row_no"), F.col("file"))


def _money(col: Column, digits: int = 10) -> Column:
    return F.round(col, 2).try_cast(f"decimal({digits},2)")


# ---------------------------------------------------------------- properties


def legacy_properties_load(sheet_cells: DataFrame) -> DataFrame:
    """Legacy properties with their placeholder owner name, one row per legacy ID.

    display_name is the name cell, else the building; rows without an ID or a
    display name are skipped; a repeated ID keeps its last sheet row.
    """
    rows = data_rows(sheet_cells, "Alojamentos").select(
        "file",
        "row_no",
        trimmed(cell(1)).alias("status_text"),
        trimmed(cell(2)).alias("doc_unico_id"),
        trimmed(cell(3)).alias("building"),
        blank_city(cell(4)).alias("city"),
        F.coalesce(trimmed(cell(5)), trimmed(cell(3))).alias("display_name"),
        int_truncated(cell(6)).alias("bedrooms"),
    )
    rows = rows.filter(F.col("doc_unico_id").isNotNull() & F.col("display_name").isNotNull())
    last = rows.groupBy("doc_unico_id").agg(
        F.max_by(F.struct("display_name", "building", "city", "bedrooms", "status_text"), _row_order()).alias("r")
    )
    return last.select(
        "doc_unico_id",
        "r.display_name",
        "r.building",
        "r.city",
        F.col("r.bedrooms").cast("int").alias("bedrooms"),
        F.when(F.upper(F.col("r.status_text")) == "ON", "ACTIVE").otherwise("OFFBOARDED").alias("status"),
        F.concat(F.lit("Owner of "), F.coalesce(F.col("r.building"), F.col("r.display_name"))).alias("owner_name"),
    )


def placeholder_owners(loaded: DataFrame, owners: DataFrame | None) -> DataFrame:
    """Owners to insert for `loaded` properties (entity_id, owner_id, owner_name): those `owners` lacks."""
    wanted = loaded.select(F.col("owner_id").alias("id"), "entity_id", F.col("owner_name").alias("legal_name")).distinct()
    return wanted if owners is None else wanted.join(owners.select("id"), "id", "left_anti")


LEGACY_PROPERTIES_LOAD_SQL = """
WITH r AS (
    SELECT file, row_no,
           nullif(trim(cells[1]), '') AS status_text, nullif(trim(cells[2]), '') AS doc_unico_id,
           nullif(trim(cells[3]), '') AS building, nullif(trim(cells[4]), '') AS city0,
           coalesce(nullif(trim(cells[5]), ''), nullif(trim(cells[3]), '')) AS display_name,
           TRY_CAST(TRY_CAST(replace(regexp_replace(cells[6], '[\\s€%]', '', 'g'), ',', '.') AS DECIMAL(24,6)) AS INTEGER) AS bedrooms0
    FROM sheet_cells WHERE sheet = 'Alojamentos' AND row_no > 2
), k AS (
    SELECT *, row_number() OVER (PARTITION BY doc_unico_id ORDER BY row_no DESC, file DESC) AS rn
    FROM r WHERE doc_unico_id IS NOT NULL AND display_name IS NOT NULL
)
SELECT doc_unico_id, display_name, building,
       CASE WHEN city0 IN ('-', '.', '..', '...') THEN NULL ELSE city0 END AS city,
       bedrooms0 AS bedrooms,
       CASE WHEN upper(status_text) = 'ON' THEN 'ACTIVE' ELSE 'OFFBOARDED' END AS status,
       'Owner of ' || coalesce(building, display_name) AS owner_name
FROM k WHERE rn = 1
"""

# ---------------------------------------------------------------- contracts


def legacy_contracts_unpivot(sheet_cells: DataFrame, years=LEGACY_YEARS) -> DataFrame:
    """Calendar-year owner contracts from the yearly 'PA % Y' / 'Owner % Y' column pairs.

    Header positions are read per workbook file and joined to its rows (one row
    per file, broadcast).  A year gives no contract when a share is missing or
    the two miss 1 by more than 0.01; the manager share is 1 minus the owner
    share rounded to 4 decimals.
    """
    names = [n for y in years for n in (f"PA % {y}", f"Owner % {y}")]
    pos = header_positions(sheet_cells, "Alojamentos", names)
    rows = data_rows(sheet_cells, "Alojamentos").select(
        "file", "row_no", "cells", trimmed(cell(2)).alias("doc_unico_id")
    ).filter(F.col("doc_unico_id").isNotNull())
    last = rows.groupBy("doc_unico_id").agg(F.max_by(F.struct("file", "cells"), _row_order()).alias("r"))
    last = last.select("doc_unico_id", "r.file", "r.cells").join(pos, "file", "left")

    def share(name: str) -> Column:
        return clean_amount(F.get(F.col("cells"), F.col(f"`{name}`") - 1))

    per_year = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(y).alias("year"),
                    share(f"PA % {y}").alias("pa"),
                    share(f"Owner % {y}").alias("owner"),
                )
                for y in years
            ]
        )
    )
    y = last.select("doc_unico_id", per_year.alias("y")).select("doc_unico_id", "y.*")
    y = y.filter(F.col("pa").isNotNull() & F.col("owner").isNotNull())
    y = y.filter(F.abs(F.col("pa") + F.col("owner") - F.lit(1)) <= F.lit(0.01))
    owner = F.bround(F.col("owner"), 4).try_cast("decimal(5,4)")
    return y.select(
        "doc_unico_id",
        F.col("year").cast("int"),
        F.make_date(F.col("year"), F.lit(1), F.lit(1)).alias("effective_from"),
        F.make_date(F.col("year"), F.lit(12), F.lit(31)).alias("effective_to"),
        (F.lit(1) - owner).try_cast("decimal(5,4)").alias("manager_share"),
        owner.alias("owner_share"),
    )


# ---------------------------------------------------------------- guests


def legacy_guests_load(sheet_cells: DataFrame) -> DataFrame:
    """Guests keyed by lower-cased email, with the client IDs that share it.

    Rows without a client ID or whose ID starts with `Delete` are skipped; an
    email must hold `@`.  For name, phone, country and city the first non-NULL
    value in row order wins (`min_by` over rows where the value is set).
    """
    rows = data_rows(sheet_cells, "Clientes").select(
        "file",
        "row_no",
        trimmed(cell(2)).alias("client_id"),
        F.concat_ws(" ", trimmed(cell(3)), trimmed(cell(4))).alias("full_name"),
        country_exact(cell(6)).alias("country_code"),
        blank_city(cell(7)).alias("city"),
        trimmed(cell(8)).alias("phone"),
        F.lower(trimmed(cell(9))).alias("email"),
    )
    rows = rows.filter(F.col("client_id").isNotNull() & ~F.col("client_id").startswith("Delete"))
    rows = rows.filter(F.col("email").contains("@")).withColumn(
        "name", F.when(F.col("full_name") != "", F.col("full_name"))
    )

    def first_set(c: str) -> Column:
        return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), _row_order())).alias(c)

    return rows.groupBy("email").agg(
        first_set("name"),
        first_set("phone"),
        first_set("country_code"),
        first_set("city"),
        F.array_sort(F.collect_set("client_id")).alias("client_ids"),
    )


# ---------------------------------------------------------------- stays

LEGACY_REJECTS = ("missing_id", "missing_date", "bad_status", "year_gt_2030", "nights_gt_365")


LEGACY_STAY_COLUMNS = (
    "file", "row_no", "source_id", "property_ref", "status", "checkin_date", "checkout_date", "booked_at",
    "adults", "children", "babies", "gross_total", "channel_commission", "reject_reason",
)


def legacy_stays_typed(sheet_cells: DataFrame) -> DataFrame:
    """Typed legacy stays with a reject reason (NULL for rows that load).

    Gross is the with-VAT total, else the without-VAT total, else 0.  A missing
    booking date defaults to midnight 14 days before check-in.
    """
    return legacy_stay_rows(sheet_cells).select(*LEGACY_STAY_COLUMNS)


def legacy_stay_rows(sheet_cells: DataFrame) -> DataFrame:
    """As `legacy_stays_typed`, plus the client ID and the origin (booking channel) text."""
    rows = data_rows(sheet_cells, "Reservas").select(
        "file",
        "row_no",
        trimmed(cell(4)).alias("client_id"),
        trimmed(cell(17)).alias("origin"),
        trimmed(cell(2)).alias("source_id"),
        trimmed(cell(3)).alias("property_ref"),
        sheet_date(cell(6), is_number(6)).alias("booked_date"),
        legacy_status(cell(7)).alias("status"),
        sheet_date(cell(11), is_number(11)).alias("checkin_date"),
        sheet_date(cell(12), is_number(12)).alias("checkout_date"),
        int_truncated(cell(20)).alias("adults"),
        int_truncated(cell(21)).alias("children"),
        int_truncated(cell(22)).alias("babies"),
        clean_amount(cell(25)).alias("with_vat"),
        clean_amount(cell(26)).alias("without_vat"),
        clean_amount(cell(27)).alias("commission"),
    )
    reason = (
        F.when(F.col("source_id").isNull(), "missing_id")
        .when(F.col("checkin_date").isNull() | F.col("checkout_date").isNull(), "missing_date")
        .when(F.col("status").isNull(), "bad_status")
        .when(F.year("checkin_date") > 2030, "year_gt_2030")
        .when(F.datediff("checkout_date", "checkin_date") > 365, "nights_gt_365")
    )
    booked = F.coalesce(F.col("booked_date"), F.date_sub(F.col("checkin_date"), 14))
    return rows.select(
        "file",
        "row_no",
        "client_id",
        "origin",
        "source_id",
        "property_ref",
        "status",
        "checkin_date",
        "checkout_date",
        F.to_timestamp(booked).alias("booked_at"),
        "adults",
        "children",
        "babies",
        _money(F.coalesce(F.col("with_vat"), F.col("without_vat"), F.lit(0))).alias("gross_total"),
        _money(F.col("commission")).alias("channel_commission"),
        reason.alias("reject_reason"),
    )


# ---------------------------------------------------------------- cleanings


def lodge_lookup(properties: DataFrame) -> DataFrame:
    """Upper-cased trimmed building and display name to property id; greatest id wins."""
    keys = properties.select(
        F.explode(
            F.array(
                F.upper(trimmed(F.col("building"))),
                F.upper(trimmed(F.col("display_name"))),
            )
        ).alias("lodge_key"),
        F.col("id"),
    ).filter(F.col("lodge_key").isNotNull())
    return keys.groupBy("lodge_key").agg(F.max("id").alias("property_id"))


def lodge_lookup_cleanings(sheet_cells: DataFrame, properties: DataFrame) -> DataFrame:
    """Legacy cleaning rows with their property resolved by lodge name (NULL on a miss).

    The lookup is one row per distinct name of a property dimension; Spark's
    size check decides whether it is broadcast.
    """
    rows = data_rows(sheet_cells, "Limpezas").select(
        "file",
        "row_no",
        trimmed(cell(2)).alias("source_id"),
        trimmed(cell(4)).alias("date_text"),
        sheet_date(cell(4), is_number(4)).alias("cleaning_date"),
        F.upper(trimmed(cell(5))).alias("lodge_key"),
    ).filter(F.col("lodge_key").isNotNull() & F.col("date_text").isNotNull())
    out = rows.join(lodge_lookup(properties), "lodge_key", "left")
    return out.select(
        "file", "row_no", "source_id", "cleaning_date", "property_id", F.lit("CO_L").alias("service_type")
    )


def orphan_count(resolved: DataFrame, key: str = "property_id") -> DataFrame:
    """One row: how many rows found no property."""
    return resolved.agg(F.count_if(F.col(key).isNull()).alias("orphans"))


LODGE_LOOKUP_CLEANINGS_SQL = """
WITH keys AS (
    SELECT upper(nullif(trim(building), '')) AS k, id FROM properties
    UNION ALL SELECT upper(nullif(trim(display_name), '')) AS k, id FROM properties
), m AS (SELECT k, max(id) AS property_id FROM keys WHERE k IS NOT NULL GROUP BY k),
r AS (
    SELECT file, row_no, cells, numeric, nullif(trim(cells[2]), '') AS source_id,
           nullif(trim(cells[4]), '') AS date_text, upper(nullif(trim(cells[5]), '')) AS lodge
    FROM sheet_cells WHERE sheet = 'Limpezas' AND row_no > 3
)
SELECT r.file, r.row_no, r.source_id,
       CASE WHEN coalesce(r.numeric[4], false) THEN
                CASE WHEN TRY_CAST(r.date_text AS DOUBLE) > 1 AND TRY_CAST(r.date_text AS DOUBLE) < 100000
                     THEN CAST(DATE '1899-12-30' + CAST(floor(TRY_CAST(r.date_text AS DOUBLE)) AS INTEGER) AS DATE) END
            ELSE coalesce(TRY_CAST(try_strptime(r.date_text, '%Y-%m-%d') AS DATE),
                          TRY_CAST(try_strptime(r.date_text, '%d/%m/%Y') AS DATE),
                          TRY_CAST(try_strptime(r.date_text, '%d-%m-%Y') AS DATE),
                          TRY_CAST(try_strptime(r.date_text, '%d.%m.%Y') AS DATE),
                          TRY_CAST(try_strptime(r.date_text, '%Y/%m/%d') AS DATE)) END AS cleaning_date,
       m.property_id, 'CO_L' AS service_type
FROM r LEFT JOIN m ON m.k = r.lodge
WHERE r.lodge IS NOT NULL AND r.date_text IS NOT NULL
"""


# ---------------------------------------------------------------- laundry, expenses, experiences


def load_laundry(sheets: DataFrame, home: DataFrame) -> DataFrame:
    """Company laundry rows, all on the property of `home` with the smallest id (NULL if it is empty).

    Needs a date and a total; the payment date is kept only when the paid flag
    is YES.
    """
    rows = data_rows(sheets, "Lavagens", {"Lavagens": 3}).select(
        "file", "row_no",
        sheet_date(cell(2), is_number(2)).alias("service_date"),
        _money(clean_amount(cell(6)), 12).alias("unit_price"),
        _money(clean_amount(cell(7)), 12).alias("total_paid"),
        F.when(F.upper(trimmed(cell(8))) == "YES", sheet_date(cell(9), is_number(9))).alias("paid_at"),
        trimmed(cell(11)).alias("notes"),
    ).filter(F.col("service_date").isNotNull() & F.col("total_paid").isNotNull())
    return rows.crossJoin(home.agg(F.min("id").alias("property_id"))).select(
        "file", "row_no", "property_id", "service_date", "unit_price", "total_paid", "paid_at", "notes"
    )


def load_expenses(sheets: DataFrame, properties: DataFrame) -> DataFrame:
    """Property expenses resolved by lodge name (NULL property for an orphan).

    Needs lodge, date and gross; VAT is gross minus net; the category is the
    upper-cased type, OTHER when blank; the payment date is kept on YES or SIM.
    """
    rows = data_rows(sheets, "Despesas", {"Despesas": 3}).select(
        "file", "row_no",
        sheet_date(cell(2), is_number(2)).alias("expense_date"),
        F.upper(trimmed(cell(3))).alias("lodge_key"),
        F.upper(F.coalesce(trimmed(cell(4)), F.lit("OTHER"))).alias("category"),
        trimmed(cell(8)).alias("supplier_name"),
        _money(clean_amount(cell(9)), 14).alias("amount_gross"),
        _money(clean_amount(cell(10)), 14).alias("amount_net"),
        F.when(F.upper(trimmed(cell(11))).isin("YES", "SIM"), sheet_date(cell(12), is_number(12))).alias("paid_at"),
        trimmed(cell(13)).alias("responsible_user"),
        trimmed(cell(14)).alias("invoice_ref"),
        trimmed(cell(15)).alias("description"),
    ).filter(F.col("lodge_key").isNotNull() & F.col("expense_date").isNotNull() & F.col("amount_gross").isNotNull())
    vat = (F.col("amount_gross") - F.col("amount_net")).cast("decimal(14,2)")
    return rows.join(lodge_lookup(properties), "lodge_key", "left").select(
        "file", "row_no", "property_id", "expense_date", "category", "supplier_name", "amount_gross", "amount_net",
        vat.alias("vat_amount"), "paid_at", "invoice_ref", "responsible_user", "description",
    )


LEGACY_LAUNDRY_SQL = f"""
SELECT file, row_no, (SELECT min(id) FROM properties) AS property_id, {sheet_date_sql("cells[2]", "numeric[2]")} AS service_date,
       CAST(round({amount_sql("cells[6]")}, 2) AS DECIMAL(12,2)) AS unit_price,
       CAST(round({amount_sql("cells[7]")}, 2) AS DECIMAL(12,2)) AS total_paid,
       CASE WHEN upper(trim(cells[8])) = 'YES' THEN {sheet_date_sql("cells[9]", "numeric[9]")} END AS paid_at,
       {blank_null("cells[11]")} AS notes
FROM ops_sheet_cells WHERE sheet = 'Lavagens' AND row_no > 3 AND service_date IS NOT NULL AND total_paid IS NOT NULL
"""

PROPERTY_EXPENSES_SQL = f"""
WITH keys AS (
    SELECT upper({blank_null("building")}) AS k, id FROM properties
    UNION ALL SELECT upper({blank_null("display_name")}), id FROM properties
), lodges AS (SELECT k, max(id) AS property_id FROM keys WHERE k IS NOT NULL GROUP BY k),
r AS (
    SELECT file, row_no, {sheet_date_sql("cells[2]", "numeric[2]")} AS expense_date, upper({blank_null("cells[3]")}) AS lodge,
           coalesce(upper({blank_null("cells[4]")}), 'OTHER') AS category, {blank_null("cells[8]")} AS supplier_name,
           CAST(round({amount_sql("cells[9]")}, 2) AS DECIMAL(14,2)) AS amount_gross,
           CAST(round({amount_sql("cells[10]")}, 2) AS DECIMAL(14,2)) AS amount_net,
           CASE WHEN upper({blank_null("cells[11]")}) IN ('YES', 'SIM') THEN {sheet_date_sql("cells[12]", "numeric[12]")} END AS paid_at,
           {blank_null("cells[14]")} AS invoice_ref
    FROM ops_sheet_cells WHERE sheet = 'Despesas' AND row_no > 3
)
SELECT file, row_no, property_id, expense_date, category, supplier_name, amount_gross, amount_net,
       CAST(amount_gross - amount_net AS DECIMAL(14,2)) AS vat_amount, paid_at, invoice_ref
FROM r LEFT JOIN lodges ON k = lodge WHERE lodge IS NOT NULL AND expense_date IS NOT NULL AND amount_gross IS NOT NULL
"""


def load_experience_bookings(sheet_cells: DataFrame, sheet: str = "Experiencias", header_row: int = 3) -> DataFrame:
    """Experience bookings with the activity classified by keyword (no match is EVENT,
    flagged `unmatched`).  Total is unit value x pax, or the unit value when pax is
    missing or 0."""
    rows = data_rows(sheet_cells, sheet, {sheet: header_row}).select(
        "file", "row_no",
        trimmed(cell(2)).alias("activity"),
        sheet_date(cell(3), is_number(3)).alias("booking_date"),
        sheet_date(cell(4), is_number(4)).alias("service_date"),
        trimmed(cell(8)).alias("guest_name"),
        int_truncated(cell(13)).alias("pax"),
        trimmed(cell(15)).alias("origin"),
        clean_amount(cell(17)).alias("value_per_pax"),
    ).filter(F.col("activity").isNotNull() & F.col("booking_date").isNotNull())
    code = classify_by_keyword(F.col("activity"), ACTIVITY_RULES)
    total = F.when(F.col("pax").isNotNull() & (F.col("pax") != 0), F.col("value_per_pax") * F.col("pax")).otherwise(
        F.col("value_per_pax")
    )
    return rows.select(
        "file", "row_no",
        F.coalesce(code, F.lit("EVENT")).alias("experience_code"),
        code.isNull().alias("unmatched"),
        "booking_date", "service_date", "pax",
        legacy_channel(F.col("origin")).alias("channel"),
        F.round(total, 2).try_cast("decimal(18,2)").alias("total_value"),
        "guest_name",
    )


def _sql_not_blank_row() -> str:
    from stayledger.plans.sqltext import blank_null

    return f"len(list_filter(cells, lambda x: {blank_null('x')} IS NOT NULL)) > 0"


def _legacy_stays_sql() -> str:
    from stayledger.plans.sqltext import amount, blank_null, sheet_date

    def num(i):
        return f"CAST(trunc({amount(f'cells[{i}]')}) AS INTEGER)"

    return f"""
WITH t AS (
    SELECT file, row_no, {blank_null('cells[2]')} AS source_id, {blank_null('cells[3]')} AS property_ref,
           {sheet_date('cells[6]', 'numeric[6]')} AS booked_date, upper({blank_null('cells[7]')}) AS st,
           {sheet_date('cells[11]', 'numeric[11]')} AS checkin_date, {sheet_date('cells[12]', 'numeric[12]')} AS checkout_date,
           {num(20)} AS adults, {num(21)} AS children, {num(22)} AS babies,
           {amount('cells[25]')} AS wv, {amount('cells[26]')} AS nv, {amount('cells[27]')} AS com
    FROM sheet_cells WHERE sheet = 'Reservas' AND row_no > 7 AND {_sql_not_blank_row()}
), s AS (
    SELECT *, CASE WHEN st LIKE '%CANCEL%' THEN 'CANCELLED'
                   WHEN st IN ('CONFIRMED', 'BOOKED', 'PAID') THEN 'CONFIRMED'
                   WHEN st IN ('COMPLETED', 'FINISHED', 'CHECKED-OUT') THEN 'COMPLETED'
                   WHEN st IN ('NO SHOW', 'NO-SHOW') THEN 'NO_SHOW'
                   WHEN st = 'PENDING' THEN 'PENDING' END AS status
    FROM t
)
SELECT file, row_no, source_id, property_ref, status, checkin_date, checkout_date,
       CAST(coalesce(booked_date, checkin_date - 14) AS TIMESTAMP) AS booked_at, adults, children, babies,
       CAST(round(coalesce(wv, nv, 0), 2) AS DECIMAL(10,2)) AS gross_total,
       CAST(round(com, 2) AS DECIMAL(10,2)) AS channel_commission,
       CASE WHEN source_id IS NULL THEN 'missing_id'
            WHEN checkin_date IS NULL OR checkout_date IS NULL THEN 'missing_date'
            WHEN status IS NULL THEN 'bad_status'
            WHEN year(checkin_date) > 2030 THEN 'year_gt_2030'
            WHEN checkout_date - checkin_date > 365 THEN 'nights_gt_365' END AS reject_reason
FROM s
"""


def _legacy_guests_sql() -> str:
    from stayledger.functions.countries import COUNTRIES
    from stayledger.plans.sqltext import blank_null

    countries = ", ".join(f"('{k}', '{v}')" for k, v in COUNTRIES.items())
    return f"""
WITH iso(name, code) AS (VALUES {countries}),
r AS (
    SELECT file, row_no, {blank_null('cells[2]')} AS client_id,
           nullif(concat_ws(' ', {blank_null('cells[3]')}, {blank_null('cells[4]')}), '') AS name,
           {blank_null('cells[6]')} AS country, {blank_null('cells[7]')} AS city0, {blank_null('cells[8]')} AS phone,
           lower({blank_null('cells[9]')}) AS email
    FROM sheet_cells WHERE sheet = 'Clientes' AND row_no > 2 AND {_sql_not_blank_row()}
), g AS (
    SELECT r.*, iso.code AS country_code, CASE WHEN city0 IN ('-', '.', '..', '...') THEN NULL ELSE city0 END AS city
    FROM r LEFT JOIN iso ON iso.name = r.country
    WHERE client_id IS NOT NULL AND NOT starts_with(client_id, 'Delete') AND contains(email, '@')
)
SELECT email,
       arg_min(name, (row_no, file)) FILTER (WHERE name IS NOT NULL) AS name,
       arg_min(phone, (row_no, file)) FILTER (WHERE phone IS NOT NULL) AS phone,
       arg_min(country_code, (row_no, file)) FILTER (WHERE country_code IS NOT NULL) AS country_code,
       arg_min(city, (row_no, file)) FILTER (WHERE city IS NOT NULL) AS city,
       list_sort(list_distinct(list(client_id))) AS client_ids
FROM g GROUP BY email
"""


def _legacy_contracts_sql() -> str:
    from stayledger.plans.sqltext import amount, blank_null

    years = "\n    UNION ALL ".join(
        f"SELECT doc_unico_id, {y} AS year, {amount(f'cells[pa{y}]')} AS pa, {amount(f'cells[ow{y}]')} AS owner FROM j"
        for y in LEGACY_YEARS
    )
    pos = ", ".join(
        f"max(pos) FILTER (WHERE h = 'PA % {y}') AS pa{y}, max(pos) FILTER (WHERE h = 'Owner % {y}') AS ow{y}"
        for y in LEGACY_YEARS
    )
    return f"""
WITH hc AS (
    SELECT file, {blank_null('u.x')} AS h, u.pos
    FROM sheet_cells, LATERAL (SELECT unnest(cells) AS x, generate_subscripts(cells, 1) AS pos) u
    WHERE sheet = 'Alojamentos' AND row_no = 2
), hp AS (SELECT file, {pos} FROM hc GROUP BY file),
r AS (
    SELECT file, row_no, cells, {blank_null('cells[2]')} AS doc_unico_id
    FROM sheet_cells WHERE sheet = 'Alojamentos' AND row_no > 2
), l AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY doc_unico_id ORDER BY row_no DESC, file DESC) AS rn
                   FROM r WHERE doc_unico_id IS NOT NULL) WHERE rn = 1
), j AS (SELECT l.*, hp.* EXCLUDE (file) FROM l LEFT JOIN hp USING (file)),
y AS (
    {years}
)
SELECT doc_unico_id, year, make_date(year, 1, 1) AS effective_from, make_date(year, 12, 31) AS effective_to,
       CAST(1 - round_even(owner, 4) AS DECIMAL(5,4)) AS manager_share,
       CAST(round_even(owner, 4) AS DECIMAL(5,4)) AS owner_share
FROM y WHERE pa IS NOT NULL AND owner IS NOT NULL AND abs(pa + owner - 1) <= 0.01
"""


LEGACY_STAYS_TYPED_SQL = _legacy_stays_sql()
LEGACY_GUESTS_LOAD_SQL = _legacy_guests_sql()
LEGACY_CONTRACTS_UNPIVOT_SQL = _legacy_contracts_sql()
