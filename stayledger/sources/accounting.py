"""Loaders for the accounting system: its reservation sheet, its booking-history
CSV export, cost centres and the company budget sheet.

All typing is native column expressions.  Per-key "last row" or "earliest"
choices are `max_by` / `min_by` aggregates, which Spark combines partially
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stayledger.functions.cleanse import (
    clean_amount,
    csv_amount,
    first_date,
    first_timestamp,
    first_token,
    history_channel,
    int_truncated,
    sheet_date,
    strip_ws,
    trimmed,
)
from stayledger.operators import merge
from stayledger.operators.text_match import ascii_key, containment_pairs
from stayledger.session import stage, work_folder
from stayledger.sources.sheets import cell, data_rows, is_number
from stayledger.sources.stored import StoredTable, replace_partition

RR_DATE_FORMATS = ("yyyy-MM-dd", "d/M/yyyy")
HISTORY_DATE_FORMATS = ("d/M/yyyy", "yyyy-MM-dd", "d-M-yyyy")
HISTORY_TIMESTAMP_FORMATS = ("d/M/yyyy HH:mm", "yyyy-MM-dd HH:mm:ss", "d/M/yyyy", "yyyy-MM-dd")


def _money(col: Column, precision: int = 10) -> Column:
    return F.round(col, 2).try_cast(f"decimal({precision},2)")


def _row_order() -> Column:
    return F.struct(F.col("row_no"), F.col("file"))


# ---------------------------------------------------------------- reservation sheet


def rr_sheet_stays_typed(sheet_cells: DataFrame) -> DataFrame:
    """Confirmed stays from the accounting reservation sheet, one row per ID (last row wins).

    Gross is the first non-zero of the before-VAT and guest-paid amounts, else 0;
    cleaning is the cleaning revenue cell; commission is made positive.
    """
    rows = data_rows(sheet_cells, "Reservations").select(
        "file",
        "row_no",
        sheet_date(first_token(cell(2)), is_number(2), RR_DATE_FORMATS).alias("created"),
        trimmed(cell(3)).alias("source_id"),
        trimmed(cell(4)).alias("platform"),
        trimmed(cell(6)).alias("property_label"),
        sheet_date(first_token(cell(8)), is_number(8), RR_DATE_FORMATS).alias("checkin_date"),
        sheet_date(first_token(cell(9)), is_number(9), RR_DATE_FORMATS).alias("checkout_date"),
        clean_amount(cell(10)).alias("guest_paid"),
        clean_amount(cell(11)).alias("before_vat"),
        clean_amount(cell(15)).alias("commission"),
        int_truncated(cell(18)).alias("adults"),
        int_truncated(cell(19)).alias("children"),
        clean_amount(cell(21)).alias("cleaning_revenue"),
    )
    rows = rows.filter(
        F.col("source_id").isNotNull() & F.col("checkin_date").isNotNull() & F.col("checkout_date").isNotNull()
    )
    fields = [c for c in rows.columns if c not in ("file", "row_no", "source_id")]
    last = rows.groupBy("source_id").agg(F.max_by(F.struct(*fields), _row_order()).alias("r")).select(
        "source_id", "r.*"
    )
    gross = F.coalesce(
        F.when(F.col("before_vat") != 0, F.col("before_vat")),
        F.when(F.col("guest_paid") != 0, F.col("guest_paid")),
        F.lit(0),
    )
    booked = F.coalesce(F.col("created"), F.date_sub(F.col("checkin_date"), 14))
    return last.select(
        "source_id",
        "property_label",
        "platform",
        "checkin_date",
        "checkout_date",
        F.to_timestamp(booked).alias("booked_at"),
        F.lit("CONFIRMED").alias("status"),
        _money(gross).alias("gross_total"),
        _money(F.col("cleaning_revenue")).alias("cleaning_fee_gross"),
        _money(F.abs(F.col("commission"))).alias("channel_commission"),
        "adults",
        "children",
    )


# ---------------------------------------------------------------- booking-history CSV


def property_label(raw: Column) -> Column:
    """The text after the first ' - ' of a property cell, else the whole value, trimmed."""
    parts = F.split(raw, " - ", 2)
    return strip_ws(F.when(F.size(parts) == 2, F.get(parts, 1)).otherwise(raw))


def history_screened(history_rows: DataFrame) -> DataFrame:
    """Typed CSV rows with a reject reason (NULL for rows that load)."""
    checkin = first_date(first_token(F.col("date_debut_reservation")), HISTORY_DATE_FORMATS)
    checkout = first_date(first_token(F.col("date_fin_reservation")), HISTORY_DATE_FORMATS)
    created = first_timestamp(trimmed(F.col("created_at")), HISTORY_TIMESTAMP_FORMATS)
    gross = csv_amount(F.col("chiffre_affaire"))
    typed = history_rows.select(
        F.col("id").alias("source_id"),
        checkin.alias("checkin_date"),
        checkout.alias("checkout_date"),
        F.coalesce(created, F.to_timestamp(checkin)).alias("booked_at"),
        F.when(F.coalesce(gross, F.lit(0)) == 0, "CANCELLED").otherwise("CONFIRMED").alias("status"),
        _money(F.coalesce(gross, F.lit(0))).alias("gross_total"),
        _money(F.coalesce(csv_amount(F.col("cleaning_fee")), F.lit(0))).alias("cleaning_fee_gross"),
        _money(F.abs(csv_amount(F.col("frais_plateforme")))).alias("channel_commission"),
        history_channel(F.col("sql_platform")).alias("channel"),
        property_label(F.col("rental_pk_as_float")).alias("property_label"),
        F.upper(F.trim(F.col("sql_platform"))).alias("_platform"),
    )
    reason = (
        F.when(F.col("checkin_date").isNull() | F.col("checkout_date").isNull(), "missing_date")
        .when(F.col("_platform") == "HOST STAY", "host_stay")
    )
    return typed.withColumn("reject_reason", reason).drop("_platform")


HISTORY_COLUMNS = (
    "source_id", "checkin_date", "checkout_date", "booked_at", "status", "gross_total",
    "cleaning_fee_gross", "channel_commission", "channel", "property_label",
)


def history_stays_typed(history_rows: DataFrame) -> DataFrame:
    """One stay per CSV id after screening; a re-exported id keeps its earliest booking time.

    Its other columns come from one of its rows: the earliest booked, then the
    smallest values column by column (NULLs first), so the choice is stable.
    """
    kept = history_screened(history_rows).filter(F.col("reject_reason").isNull())
    others = [c for c in HISTORY_COLUMNS if c not in ("source_id", "booked_at")]
    per_id = kept.groupBy("source_id").agg(
        F.min("booked_at").alias("booked_at"),
        F.min_by(F.struct(*others), F.struct("booked_at", *others)).alias("r"),
    )
    return per_id.select("source_id", "booked_at", "r.*").select(*HISTORY_COLUMNS)


def history_reject_counts(history_rows: DataFrame) -> DataFrame:
    s = history_screened(history_rows).filter(F.col("reject_reason").isNotNull())
    return s.groupBy("reject_reason").agg(F.count(F.lit(1)).alias("rows"))


# ---------------------------------------------------------------- cost centres

CC_TYPES = {"0001": "STRUCTURE", "0071": "COWORK", "0072": "PARK"}


def cost_centre_import(sheet_cells: DataFrame, default_year: int = 2026, default_type: str = "M") -> DataFrame:
    """Cost centres from the CC sheet, one row per (code, fiscal year), last row winning."""
    rows = data_rows(sheet_cells, "CC").select(
        "file",
        "row_no",
        trimmed(cell(1)).alias("code"),
        trimmed(cell(2)).alias("description"),
        trimmed(cell(3)).alias("year_text"),
        trimmed(cell(4)).alias("type_text"),
        F.lower(trimmed(cell(5))).alias("marker"),
    ).filter(F.col("code").isNotNull() & F.col("description").isNotNull())
    code = F.col("code")
    padded = F.when(code.rlike("^[0-9]+$") & (F.length(code) < 4), F.lpad(code, 4, "0")).otherwise(code)
    typed = rows.select(
        "file",
        "row_no",
        padded.alias("code_short"),
        F.coalesce(clean_amount(F.col("year_text")).try_cast("int"), F.lit(default_year)).alias("fiscal_year"),
        "description",
        F.coalesce(F.col("type_text"), F.lit(default_type)).alias("primavera_type"),
        F.coalesce(F.col("marker") != "saiu", F.lit(True)).alias("active"),
    )
    cc_type = F.lit("PROPERTY")
    for k, v in reversed(list(CC_TYPES.items())):
        cc_type = F.when(F.col("code_short") == k, F.lit(v)).otherwise(cc_type)
    last = typed.groupBy("code_short", "fiscal_year").agg(
        F.max_by(F.struct("description", "primavera_type", "active"), F.struct("file", "row_no")).alias("r")
    )
    return last.select(
        "code_short",
        "fiscal_year",
        "r.description",
        cc_type.alias("cc_type"),
        "r.primavera_type",
        "r.active",
    )


def cost_centre_distribution(cost_centres: DataFrame, year: int = 2026) -> DataFrame:
    """Active and inactive cost centres per type for one fiscal year."""
    return (
        cost_centres.filter(F.col("fiscal_year") == year)
        .groupBy("cc_type")
        .agg(
            F.count_if(F.col("active")).cast("bigint").alias("active"),
            F.count_if(~F.col("active")).cast("bigint").alias("inactive"),
        )
    )


COST_CENTRES = "entity_id string, code_short string, fiscal_year int, description string, cc_type string, primavera_type string, active boolean"


def load_cost_centres(sheet_cells: DataFrame, path: str, entity_id: str) -> DataFrame:
    """The company's cost centres stored under `path` after merging the sheet into them.

    A code keeps one row per company and year; the sheet's values replace stored ones.
    """
    incoming = cost_centre_import(sheet_cells).withColumn("entity_id", F.lit(entity_id))
    keys = ["entity_id", "code_short", "fiscal_year"]
    store = StoredTable(sheet_cells.sparkSession, path, StructType.fromDDL(COST_CENTRES))
    rules = dict.fromkeys([name for name in incoming.columns if name not in keys], merge.OVERWRITE)
    return store.merge(incoming, keys, rules)


# ---------------------------------------------------------------- company budget


def company_budget_import(sheet_cells: DataFrame, year: int = 2026, first_row: int = 4) -> DataFrame:
    """One budget line per (file, row, month) from the company budget sheet."""
    rows = sheet_cells.filter((F.col("sheet") == "Empresa") & (F.col("row_no") >= first_row)).select(
        "file",
        "row_no",
        F.regexp_replace(F.upper(trimmed(cell(2))), " ", "_").alias("category"),
        F.posexplode(F.slice(F.col("cells"), 4, 12)).alias("m", "text"),
    )
    rows = rows.filter(F.col("category").isNotNull())
    money = F.when(~F.col("text").contains("%"), F.col("text"))  # a share is no budget amount
    amount = F.round(clean_amount(money), 2).try_cast("decimal(12,2)")
    out = rows.select(
        "file",
        "row_no",
        "category",
        F.lit(year).alias("year"),
        (F.col("m") + 1).cast("int").alias("month"),
        amount.alias("amount"),
    )
    return out.filter(F.col("amount").isNotNull())


def load_company_budget(sheet_cells: DataFrame, path: str, budget_id: str) -> DataFrame:
    """All company budget lines stored under `path` after the sheet's lines replaced those of `budget_id`."""
    return replace_partition(company_budget_import(sheet_cells), path, "budget_id", budget_id)


COST_CENTRE_IMPORT_SQL = """
WITH r AS (
    SELECT file, row_no, nullif(trim(cells[1]), '') AS code, nullif(trim(cells[2]), '') AS description,
           nullif(trim(cells[3]), '') AS year_text, nullif(trim(cells[4]), '') AS type_text,
           lower(nullif(trim(cells[5]), '')) AS marker
    FROM sheet_cells WHERE sheet = 'CC' AND row_no >= 2
), t AS (
    SELECT file, row_no,
           CASE WHEN regexp_matches(code, '^[0-9]+$') AND length(code) < 4 THEN lpad(code, 4, '0') ELSE code END AS code_short,
           coalesce(TRY_CAST(TRY_CAST(year_text AS DECIMAL(24,6)) AS INTEGER), 2026) AS fiscal_year,
           description, coalesce(type_text, 'M') AS primavera_type, coalesce(marker <> 'saiu', true) AS active
    FROM r WHERE code IS NOT NULL AND description IS NOT NULL
), k AS (
    SELECT *, row_number() OVER (PARTITION BY code_short, fiscal_year ORDER BY file DESC, row_no DESC) AS rn FROM t
)
SELECT code_short, fiscal_year, description,
       CASE code_short WHEN '0001' THEN 'STRUCTURE' WHEN '0071' THEN 'COWORK' WHEN '0072' THEN 'PARK' ELSE 'PROPERTY' END AS cc_type,
       primavera_type, active
FROM k WHERE rn = 1
"""

COST_CENTRE_DISTRIBUTION_SQL = f"""
SELECT cc_type, count(*) FILTER (WHERE active) AS active, count(*) FILTER (WHERE NOT active) AS inactive
FROM ({COST_CENTRE_IMPORT_SQL}) c WHERE fiscal_year = 2026 GROUP BY cc_type
"""

COMPANY_BUDGET_IMPORT_SQL = """
WITH r AS (
    SELECT file, row_no, replace(upper(trim(cells[2])), ' ', '_') AS category, u.x AS text, u.m AS month
    FROM sheet_cells,
         LATERAL (SELECT unnest(cells[4:15]) AS x, generate_subscripts(cells[4:15], 1) AS m) u
    WHERE sheet = 'Empresa' AND row_no >= 4 AND trim(cells[2]) <> ''
), c AS (
    SELECT *, regexp_replace(text, '[\\s€]', '', 'g') AS s FROM r
), d AS (
    SELECT *, CASE WHEN contains(s, ',') AND contains(s, '.') THEN replace(replace(s, '.', ''), ',', '.')
                   ELSE replace(s, ',', '.') END AS n FROM c
)
SELECT file, row_no, category, 2026 AS year, CAST(month AS INTEGER) AS month,
       CAST(round(TRY_CAST(n AS DECIMAL(24,6)), 2) AS DECIMAL(12,2)) AS amount
FROM d WHERE TRY_CAST(n AS DECIMAL(24,6)) IS NOT NULL AND n <> ''
"""


# ---------------------------------------------------------------- property labels

ALIAS_COLUMNS = ("display_name", "canonical_name", "building", "doc_unico_id", "rental_ready_id", "guesty_id")


def property_aliases(properties: DataFrame, columns=ALIAS_COLUMNS) -> DataFrame:
    """Normalised name and ID aliases; an alias shared by several properties belongs to the smallest id."""
    a = properties.select("id", F.explode(F.array(*[ascii_key(F.col(c)) for c in columns])).alias("alias"))
    a = a.filter(F.col("alias").isNotNull() & (F.col("alias") != ""))
    return a.groupBy("alias").agg(F.min("id").alias("property_id"))


def resolve_labels(labels: DataFrame, properties: DataFrame) -> DataFrame:
    """(label, property_id, match_kind) for each distinct non-NULL `label`.

    Exact alias match first; otherwise the owner of the shortest alias that
    contains the label or is contained in it (then smallest id).  Containment
    candidates come from an equi-join on substrings, never a full product.  The
    distinct labels and aliases are written first, as each is read several times
    and may come from a long job.
    """
    folder = work_folder(labels.sparkSession, "labels")
    labels = labels.select("label").filter(F.col("label").isNotNull()).distinct()
    labels = stage(labels.withColumn("lk", ascii_key(F.col("label"))), f"{folder}/labels")
    aliases = stage(property_aliases(properties), f"{folder}/aliases")
    exact = labels.join(aliases, labels["lk"] == aliases["alias"]).select(
        "label", "property_id", F.lit("exact").alias("match_kind")
    )
    misses = labels.join(exact.select("label"), "label", "left_anti")
    cand = containment_pairs(misses, "lk", aliases, "alias")
    best = cand.groupBy("label").agg(F.min(F.struct(F.length("alias").alias("n"), "property_id")).alias("b"))
    contains = best.select("label", F.col("b.property_id").alias("property_id"), F.lit("contains").alias("match_kind"))
    matched = exact.unionByName(contains)
    return labels.select("label").join(matched, "label", "left")


def history_label(raw: Column) -> Column:
    """The history CSV's property label: text after the first ' - ', else the whole value, trimmed."""
    return property_label(raw)


def resolve_property_labels(history_rows: DataFrame, properties: DataFrame) -> DataFrame:
    """Each distinct property label of the history CSV resolved to a property."""
    labels = history_rows.select(history_label(F.col("rental_pk_as_float")).alias("label"))
    return resolve_labels(labels, properties)


def orphan_labels(resolved: DataFrame) -> DataFrame:
    """One row: labels that resolved to no property."""
    return resolved.agg(F.count_if(F.col("property_id").isNull()).alias("orphans"))


def _rr_sheet_sql() -> str:
    from stayledger.plans.sqltext import amount, blank_null

    def d(i):
        t = f"split_part({blank_null(f'cells[{i}]')}, ' ', 1)"
        serial = f"TRY_CAST({t} AS DOUBLE)"
        return (f"CASE WHEN coalesce(numeric[{i}], false) THEN CASE WHEN {serial} > 1 AND {serial} < 100000 "
                f"THEN CAST(DATE '1899-12-30' + CAST(floor({serial}) AS INTEGER) AS DATE) END "
                f"ELSE coalesce(CAST(try_strptime({t}, '%Y-%m-%d') AS DATE), CAST(try_strptime({t}, '%d/%m/%Y') AS DATE)) END")

    return f"""
WITH r AS (
    SELECT file, row_no, {d(2)} AS created, {blank_null('cells[3]')} AS source_id, {blank_null('cells[4]')} AS platform,
           {blank_null('cells[6]')} AS property_label, {d(8)} AS checkin_date, {d(9)} AS checkout_date,
           {amount('cells[10]')} AS paid, {amount('cells[11]')} AS pre_vat, {amount('cells[15]')} AS com,
           CAST(trunc({amount('cells[18]')}) AS INTEGER) AS adults, CAST(trunc({amount('cells[19]')}) AS INTEGER) AS children,
           {amount('cells[21]')} AS cleaning
    FROM sheet_cells WHERE sheet = 'Reservations' AND row_no > 1
), k AS (
    SELECT *, row_number() OVER (PARTITION BY source_id ORDER BY row_no DESC, file DESC) AS rn FROM r
    WHERE source_id IS NOT NULL AND checkin_date IS NOT NULL AND checkout_date IS NOT NULL
)
SELECT source_id, property_label, platform, checkin_date, checkout_date,
       CAST(coalesce(created, checkin_date - 14) AS TIMESTAMP) AS booked_at, 'CONFIRMED' AS status,
       CAST(round(coalesce(nullif(pre_vat, 0), nullif(paid, 0), 0), 2) AS DECIMAL(10,2)) AS gross_total,
       CAST(round(cleaning, 2) AS DECIMAL(10,2)) AS cleaning_fee_gross,
       CAST(round(abs(com), 2) AS DECIMAL(10,2)) AS channel_commission, adults, children
FROM k WHERE rn = 1
"""


def _history_sql() -> str:
    from stayledger.plans.sqltext import blank_null

    def d(col):
        t = f"split_part({blank_null(col)}, ' ', 1)"
        return (f"coalesce(CAST(try_strptime({t}, '%d/%m/%Y') AS DATE), CAST(try_strptime({t}, '%Y-%m-%d') AS DATE), "
                f"CAST(try_strptime({t}, '%d-%m-%Y') AS DATE))")

    def a(col):
        return f"TRY_CAST(nullif(replace(trim({col}), ',', '.'), '') AS DECIMAL(24,6))"

    ts = blank_null("created_at")
    created = ", ".join(f"try_strptime({ts}, '{f}')" for f in ("%d/%m/%Y %H:%M", "%Y-%m-%d %H:%M:%S", "%d/%m/%Y", "%Y-%m-%d"))
    label = "regexp_replace(CASE WHEN contains(rental_pk_as_float, ' - ') THEN substr(rental_pk_as_float, strpos(rental_pk_as_float, ' - ') + 3) ELSE rental_pk_as_float END, '^[\\s\u00a0]+|[\\s\u00a0]+$', '', 'g')"
    return f"""
WITH t AS (
    SELECT id AS source_id, {d('date_debut_reservation')} AS checkin_date, {d('date_fin_reservation')} AS checkout_date,
           coalesce({created}) AS created, {a('chiffre_affaire')} AS gross, {a('cleaning_fee')} AS cleaning,
           {a('frais_plateforme')} AS fee, upper(trim(sql_platform)) AS platform, {label} AS property_label
    FROM history_rows
), k AS (
    SELECT *, CAST(coalesce(created, CAST(checkin_date AS TIMESTAMP)) AS TIMESTAMP) AS booked_at,
           CAST(round(coalesce(gross, 0), 2) AS DECIMAL(10,2)) AS gross_total
    FROM t WHERE checkin_date IS NOT NULL AND checkout_date IS NOT NULL AND coalesce(platform, '') <> 'HOST STAY'
), o0 AS (
    SELECT *, CASE WHEN coalesce(gross, 0) = 0 THEN 'CANCELLED' ELSE 'CONFIRMED' END AS status,
           CAST(round(coalesce(cleaning, 0), 2) AS DECIMAL(10,2)) AS cleaning_fee_gross,
           CAST(round(abs(fee), 2) AS DECIMAL(10,2)) AS channel_commission,
           CASE platform WHEN 'AIRBNB' THEN 'AIRBNB' WHEN 'BOOKING' THEN 'BOOKING' WHEN 'BOOKING.COM' THEN 'BOOKING'
                WHEN 'VRBO' THEN 'VRBO' WHEN 'DIRECT' THEN 'DIRECT' WHEN 'MANUAL' THEN 'MANUAL' WHEN 'HOLIDU' THEN 'HOLIDU'
                ELSE 'OTHER' END AS channel
    FROM k
), o AS (
    SELECT *, min(booked_at) OVER (PARTITION BY source_id) AS first_booked,
           row_number() OVER (PARTITION BY source_id ORDER BY booked_at, checkin_date, checkout_date, status,
                              gross_total, cleaning_fee_gross NULLS FIRST, channel_commission NULLS FIRST,
                              channel, property_label NULLS FIRST) AS rn
    FROM o0
)
SELECT source_id, checkin_date, checkout_date, first_booked AS booked_at, status, gross_total, cleaning_fee_gross,
       channel_commission, channel, property_label
FROM o WHERE rn = 1
"""


RR_SHEET_STAYS_TYPED_SQL = _rr_sheet_sql()
HISTORY_STAYS_TYPED_SQL = _history_sql()


RESOLVE_PROPERTY_LABELS_SQL = """
WITH raw AS (SELECT rental_pk_as_float AS r FROM history_rows WHERE rental_pk_as_float IS NOT NULL),
lab AS (
    SELECT DISTINCT regexp_replace(CASE WHEN contains(r, ' - ') THEN substr(r, strpos(r, ' - ') + 3) ELSE r END,
                                   '^[\\s\u00a0]+|[\\s\u00a0]+$', '', 'g') AS label
    FROM raw
), l AS (SELECT label, regexp_replace(lower(strip_accents(label)), '[^a-z0-9]', '', 'g') AS lk FROM lab),
al AS (
    SELECT id, regexp_replace(lower(strip_accents(x)), '[^a-z0-9]', '', 'g') AS alias
    FROM (SELECT id, unnest([display_name, canonical_name, building, doc_unico_id, rental_ready_id, guesty_id]) AS x
          FROM properties)
), own AS (SELECT alias, min(id) AS property_id FROM al WHERE alias IS NOT NULL AND alias <> '' GROUP BY alias),
ex AS (SELECT l.label, own.property_id, 'exact' AS match_kind FROM l JOIN own ON own.alias = l.lk),
co AS (
    SELECT label, property_id, 'contains' AS match_kind FROM (
        SELECT l.label, own.property_id,
               row_number() OVER (PARTITION BY l.label ORDER BY length(own.alias), own.property_id) AS rn
        FROM l JOIN own ON l.lk <> '' AND (contains(own.alias, l.lk) OR contains(l.lk, own.alias))
        WHERE l.label NOT IN (SELECT label FROM ex)
    ) WHERE rn = 1
)
SELECT l.label, coalesce(ex.property_id, co.property_id) AS property_id, coalesce(ex.match_kind, co.match_kind) AS match_kind
FROM l LEFT JOIN ex USING (label) LEFT JOIN co USING (label)
"""
