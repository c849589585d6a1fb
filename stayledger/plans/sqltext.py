"""Small text helpers for the DuckDB reference SQL kept beside each query.

The reference SQL is an independent statement of what a query returns; tests
run it with DuckDB over the same Parquet tables and compare.  These helpers
spell the rounding rules once so every statement rounds the same way.
"""

from __future__ import annotations


def div(num: str, den: str, scale: int, precision: int = 12) -> str:
    """num / den rounded half away from zero to `scale` decimals; NULL when den is 0."""
    return (
        f"CAST(ROUND(CAST(CAST(({num}) AS DOUBLE) / NULLIF(CAST(({den}) AS DOUBLE), 0) AS DECIMAL(38,8)), "
        f"{scale}) AS DECIMAL({precision},{scale}))"
    )


def pct(part: str, whole: str, scale: int = 1, precision: int = 5) -> str:
    return div(f"100 * ({part})", whole, scale, precision)


def money(expr: str, precision: int = 14, scale: int = 2) -> str:
    return f"CAST(ROUND({expr}, {scale}) AS DECIMAL({precision},{scale}))"


LIVE = "status IN ('CONFIRMED', 'COMPLETED')"


def blank_null(expr: str) -> str:
    """Trimmed text, NULL when blank (white space includes tabs and no-break spaces)."""
    return f"nullif(regexp_replace({expr}, '^[\\s\u00a0]+|[\\s\u00a0]+$', '', 'g'), '')"


def amount(expr: str) -> str:
    """A money or share cell as DECIMAL(24,6): spaces, euro and percent removed; with both a
    comma and a dot the dots are thousands marks; a lone comma is the decimal mark."""
    s = f"regexp_replace({expr}, '[\\s\u00a0€%]', '', 'g')"
    n = (f"CASE WHEN contains({s}, ',') AND contains({s}, '.') THEN replace(replace({s}, '.', ''), ',', '.') "
         f"ELSE replace({s}, ',', '.') END")
    return f"TRY_CAST(nullif({n}, '') AS DECIMAL(24,6))"


def sheet_date(text: str, is_number: str) -> str:
    """A sheet cell as a date: day serials for numeric cells, else the text layouts in order."""
    t = blank_null(text)
    fmts = ["%Y-%m-%d", "%d/%m/%Y", "%d-%m-%Y", "%d.%m.%Y", "%Y/%m/%d"]
    parsed = ", ".join(f"CAST(try_strptime({t}, '{f}') AS DATE)" for f in fmts)
    serial = f"TRY_CAST({t} AS DOUBLE)"
    return (f"CASE WHEN coalesce({is_number}, false) THEN CASE WHEN {serial} > 1 AND {serial} < 100000 "
            f"THEN CAST(DATE '1899-12-30' + CAST(floor({serial}) AS INTEGER) AS DATE) END "
            f"ELSE coalesce({parsed}) END")
