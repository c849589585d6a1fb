"""Staged spreadsheet rows: data rows after each sheet's header and header bindings.

Workbooks land as one row per sheet row: `cells` holds the text of each cell
(position 1 is element 0) and `numeric` flags cells that were numbers, so a
date serial can be told from text.  A cell past the end of a short row reads as
NULL through `get`, never an error.

The header row of each known sheet is a fixed setting, applied as one CASE
expression, so selecting data rows is a narrow filter with no join or shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.functions.cleanse import trimmed

# Header row (1-based) of every sheet the loaders read; other sheets are ignored.
HEADER_ROWS = {
    "Alojamentos": 2,
    "Clientes": 2,
    "Reservas": 7,
    "Limpezas": 3,
    "Reservations": 1,
    "CC": 1,
    "Empresa": 3,
}


def header_row_of(sheet: Column, header_rows: dict[str, int] = HEADER_ROWS) -> Column:
    expr = None
    for name, row in header_rows.items():
        expr = F.when(sheet == name, F.lit(row)) if expr is None else expr.when(sheet == name, F.lit(row))
    return expr


def cell(i: int) -> Column:
    """Text of 1-based cell `i`; NULL past the end of the row."""
    return F.get(F.col("cells"), i - 1)


def is_number(i: int) -> Column:
    """Whether 1-based cell `i` held a number in the workbook."""
    return F.coalesce(F.get(F.col("numeric"), i - 1), F.lit(False))


def not_blank_row(cells: Column) -> Column:
    """At least one cell is neither NULL nor empty after trimming."""
    return F.exists(cells, lambda c: trimmed(c).isNotNull())


def sheet_data_rows(sheet_cells: DataFrame, header_rows: dict[str, int] = HEADER_ROWS) -> DataFrame:
    """Rows below each known sheet's header that hold at least one non-blank cell.

    Reading does not stop at a blank row; rows after a gap are kept.  Cells pass
    through unchanged (short rows stay short).
    """
    header = header_row_of(F.col("sheet"), header_rows)
    return (
        sheet_cells.filter(F.col("sheet").isin(*header_rows))
        .filter(F.col("row_no") > header)
        .filter(not_blank_row(F.col("cells")))
        .select("file", "sheet", "row_no", "cells", "numeric", F.size("cells").alias("n_cells"))
    )


def data_rows(sheet_cells: DataFrame, sheet: str, header_rows: dict[str, int] = HEADER_ROWS) -> DataFrame:
    """Data rows of one sheet (the filter on `sheet` reaches the Parquet scan)."""
    return sheet_data_rows(sheet_cells.filter(F.col("sheet") == sheet), {sheet: header_rows[sheet]})


def sheet_header_map(sheet_cells: DataFrame, header_rows: dict[str, int] = HEADER_ROWS) -> DataFrame:
    """(file, sheet, header, position) from each sheet's header row.

    Header text is trimmed with case kept; blank cells give no row.  When a
    header repeats in one row, the last (highest) position wins.
    """
    header = header_row_of(F.col("sheet"), header_rows)
    heads = sheet_cells.filter(F.col("sheet").isin(*header_rows)).filter(F.col("row_no") == header)
    cells = heads.select("file", "sheet", F.posexplode("cells").alias("pos", "text"))
    named = cells.select(
        "file", "sheet", trimmed(F.col("text")).alias("header"), (F.col("pos") + 1).alias("position")
    ).filter(F.col("header").isNotNull())
    return named.groupBy("file", "sheet", "header").agg(F.max("position").cast("int").alias("position"))


def header_positions(sheet_cells: DataFrame, sheet: str, names: list[str]) -> DataFrame:
    """One row per file of `sheet` with the position of each wanted header (NULL if absent).

    The result has one row per workbook file, so joining it to the data rows is
    a broadcast of a handful of rows.
    """
    hm = sheet_header_map(sheet_cells.filter(F.col("sheet") == sheet), {sheet: HEADER_ROWS[sheet]})
    hm = hm.filter(F.col("header").isin(*names))
    return hm.groupBy("file").pivot("header", names).agg(F.first("position"))


SHEET_DATA_ROWS_SQL = """
WITH h(sheet, header_row) AS (VALUES ('Alojamentos', 2), ('Clientes', 2), ('Reservas', 7), ('Limpezas', 3),
                                     ('Reservations', 1), ('CC', 1), ('Empresa', 3))
SELECT c.file, c.sheet, c.row_no, c.cells, CAST(len(c.cells) AS INTEGER) AS n_cells
FROM sheet_cells c JOIN h USING (sheet)
WHERE c.row_no > h.header_row
  AND len(list_filter(c.cells, lambda x: x IS NOT NULL AND trim(x) <> '')) > 0
"""

SHEET_HEADER_MAP_SQL = """
WITH h(sheet, header_row) AS (VALUES ('Alojamentos', 2), ('Clientes', 2), ('Reservas', 7), ('Limpezas', 3),
                                     ('Reservations', 1), ('CC', 1), ('Empresa', 3)),
cells AS (
    SELECT c.file, c.sheet, trim(u.x) AS header, CAST(u.pos AS INTEGER) AS position
    FROM sheet_cells c JOIN h ON h.sheet = c.sheet AND c.row_no = h.header_row,
         LATERAL (SELECT unnest(c.cells) AS x, generate_subscripts(c.cells, 1) AS pos) u
)
SELECT file, sheet, header, MAX(position) AS position FROM cells
WHERE header IS NOT NULL AND header <> ''
GROUP BY file, sheet, header
"""


def bind_headers(sheet_cells: DataFrame, sheet: str, header_row: int, spec: dict[str, tuple[str, int]]) -> DataFrame:
    """Data rows of `sheet` with one text column per `spec` entry.

    `spec` maps an output name to (header text, fallback position): the cell
    under that header (trimmed text, last duplicate wins) in the row's own
    file, else the fixed 1-based position.  Header positions are one row per
    file and are broadcast to the data rows.
    """
    names = sorted({h for h, _ in spec.values()})
    rows = data_rows(sheet_cells, sheet, {sheet: header_row})
    hm = sheet_header_map(sheet_cells.filter(F.col("sheet") == sheet), {sheet: header_row})
    pos = hm.filter(F.col("header").isin(*names)).groupBy("file").pivot("header", names).agg(F.first("position"))
    j = rows.join(pos, "file", "left")
    out = [F.col("file"), F.col("row_no")]
    for name, (header, fallback) in spec.items():
        p = F.coalesce(F.col(f"`{header}`"), F.lit(fallback))
        out.append(F.get(F.col("cells"), p - 1).alias(name))
        out.append(F.coalesce(F.get(F.col("numeric"), p - 1), F.lit(False)).alias(f"{name}__num"))
    return j.select(*out)
