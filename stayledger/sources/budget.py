"""The per-property budget workbook: blocks of monthly metrics per property.

A row with digits in the first cell and a name in the second opens a property's block;
the rows under it name a metric and hold the months in cells 4-15. The block that a row
belongs to is carried down with `last(ignorenulls)` over a file's rows in order; a sheet
is bounded by the workbook format's row limit, and so is that window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayledger.functions.cleanse import clean_amount, lookup, trimmed
from stayledger.operators import merge
from stayledger.operators.text_match import ACCENTED, PLAIN
from stayledger.plans import sqltext
from stayledger.plans.ingest import stable_id
from stayledger.sources.accounting import resolve_labels
from stayledger.sources.sheets import cell
from stayledger.sources.tables import Tables

#: Budget columns, their types, and the metrics that fill them, written without accents, spaces, hyphens and slashes.
BUDGET_COLUMNS = {
    "occupancy_pct": ("decimal(12,4)", "taxaocupacao"),
    "num_reservations": ("decimal(12,2)", "numeroreservas"),
    "avg_daily_rate": ("decimal(12,2)", "valordia"),
    "revenue_amount": ("decimal(14,2)", "receita"),
    "owner_share_amount": ("decimal(14,2)", "proprietario"),
    "platform_fees_amount": ("decimal(14,2)", "plataforma"),
    "marketing_amount": ("decimal(14,2)", "publicidade", "marketing"),
    "cleaning_amount": ("decimal(14,2)", "limpeza"),
    "maintenance_amount": ("decimal(14,2)", "manutencao"),
    "checkin_amount": ("decimal(14,2)", "checkin"),
    "onboarding_amount": ("decimal(14,2)", "onboarding"),
    "other_amount": ("decimal(14,2)", "outros"),
    "margin_amount": ("decimal(14,2)", "margem"),
    "margin_pct": ("decimal(12,4)", "margem%"),
}
METRIC_COLUMN = {metric: name for name, (_, *metrics) in BUDGET_COLUMNS.items() for metric in metrics}


def metric_key(header: Column) -> Column:
    return F.regexp_replace(F.lower(F.translate(header, ACCENTED, PLAIN)), "[\\s\\u00A0/-]", "")


def pivot_budget_blocks(sheets: DataFrame, year: int = 2026) -> DataFrame:
    """One line per block and month that has any value.

    Where a block repeats a metric, the last row with any number replaces the earlier
    one whole, months that it leaves empty included.
    """
    rows = sheets.filter((F.col("sheet") == "Casas") & (F.col("row_no") >= 2)).select(
        "file", "row_no", "cells", trimmed(cell(1)).alias("number"), trimmed(cell(2)).alias("name")
    )
    opens = F.coalesce(F.col("number").rlike("^[0-9]+$") & F.col("name").isNotNull(), F.lit(False))
    down = Window.partitionBy("file").orderBy("row_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    block = F.struct(F.col("row_no").alias("block_row"), F.col("name").alias("property_label"))
    rows = rows.withColumn("block", F.last(F.when(opens, block), ignorenulls=True).over(down))
    metrics = rows.filter(~opens & F.col("block").isNotNull()).select(
        "file",
        "row_no",
        "block.*",
        lookup(metric_key(F.col("name")), METRIC_COLUMN).alias("metric"),
        F.transform(F.sequence(F.lit(3), F.lit(14)), lambda place: clean_amount(F.get("cells", place))).alias("months"),
    )
    keys = ["file", "block_row", "property_label"]
    whole = metrics.filter(F.col("metric").isNotNull() & F.exists("months", lambda value: value.isNotNull()))
    last = whole.groupBy(*keys, "metric").agg(F.max_by("months", "row_no").alias("months"))
    values = last.select(*keys, "metric", F.posexplode("months").alias("place", "value")).filter(F.col("value").isNotNull())
    lines = values.withColumn("month", (F.col("place") + 1).cast("int")).groupBy(*keys, "month")
    wide = lines.pivot("metric", list(BUDGET_COLUMNS)).agg(F.first("value"))
    amounts = [
        F.round(name, 4 if name.endswith("_pct") else 2).try_cast(kind).alias(name) for name, (kind, *_) in BUDGET_COLUMNS.items()
    ]
    return wide.select("file", "block_row", "month", F.lit(year).alias("year"), "property_label", *amounts)


def property_budget_blocks(sheets: DataFrame, properties: DataFrame, year: int = 2026) -> DataFrame:
    """Budget lines with the property that their label names, or the label as a placeholder."""
    lines = pivot_budget_blocks(sheets, year)
    named = resolve_labels(lines.select(F.col("property_label").alias("label")), properties)
    named = named.select(F.col("label").alias("property_label"), "property_id")
    placeholder = F.when(F.col("property_id").isNull(), F.col("property_label")).alias("placeholder_label")
    return lines.join(named, "property_label", "left").select(
        "file", "block_row", "month", "year", "property_label", "property_id", placeholder, *BUDGET_COLUMNS
    )


def load_property_budget(
    lines: DataFrame, budgets: DataFrame, stored: DataFrame, entity_id: str, version: str, now: dt.datetime
) -> tuple[DataFrame, DataFrame]:
    """(budget headers, budget lines) after loading one version of a budget.

    A version that is not known yet gets a DRAFT header; a known one keeps its state. Lines
    are merged by budget, property or placeholder, year and month: a value in the workbook
    replaces the stored one, and an empty one leaves it.
    """
    is_version = (F.col("entity_id") == entity_id) & (F.col("version_name") == version)
    fresh = lines.groupBy(F.col("year").alias("fiscal_year")).agg(F.min("file").alias("source_file")).select(
        stable_id(F.lit("budget"), F.lit(entity_id), F.lit(version), F.col("fiscal_year")).alias("id"),
        F.lit(entity_id).alias("entity_id"), "fiscal_year", F.lit(version).alias("version_name"),
        F.lit("DRAFT").alias("status"), "source_file", F.lit(now).cast("timestamp").alias("created_at"),
    )
    new = fresh.join(budgets.filter(is_version).select("fiscal_year"), "fiscal_year", "left_anti")
    headers = budgets.unionByName(new, allowMissingColumns=True).select(*budgets.columns)
    target = headers.filter(is_version).groupBy(F.col("fiscal_year").alias("year")).agg(F.min("id").alias("budget_id"))
    owner = F.coalesce("property_id", F.concat(F.lit("label "), "placeholder_label"))
    types = dict(stored.dtypes)
    source = lines.join(target, "year").select(
        "budget_id", "year", "month", owner.alias("owner"), "property_id", "placeholder_label", "property_label",
        F.abs(F.xxhash64("budget_id", owner, "year", "month")).alias("id"), F.lit(now).cast("timestamp").alias("created_at"),
        F.struct("file", "block_row").alias("place"), *[F.col(name).try_cast(types[name]).alias(name) for name in BUDGET_COLUMNS],
    )
    keys = ["budget_id", "owner", "year", "month"]
    merged, _ = merge.upsert(
        stored.withColumn("owner", owner), source, keys, dict.fromkeys(BUDGET_COLUMNS, merge.TAKE_NEW), order="place"
    )
    return headers, merged.select(*stored.columns)


def run_property_budget_blocks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly budget lines of every property block in the budget workbook."""
    t = Tables(spark, base_dir)
    return property_budget_blocks(t.ops_sheet_cells, t.properties)


def _budget_sql() -> str:
    def column(name: str, kind: str, metrics: list[str]) -> str:
        wanted = ", ".join(f"'{metric}'" for metric in metrics)
        return f"CAST(round(max(value) FILTER (metric IN ({wanted})), {4 if name.endswith('_pct') else 2}) AS {kind}) AS {name}"

    columns = ",\n       ".join(column(name, kind, metrics) for name, (kind, *metrics) in BUDGET_COLUMNS.items())
    months = ", ".join(sqltext.amount(f"cells[{place}]") for place in range(4, 16))
    return f"""
WITH r AS (
    SELECT file, row_no, {sqltext.blank_null("cells[1]")} AS number, {sqltext.blank_null("cells[2]")} AS name, [{months}] AS months
    FROM ops_sheet_cells WHERE sheet = 'Casas' AND row_no >= 2
), opened AS (
    SELECT file, row_no AS block_row, name AS property_label FROM r WHERE regexp_full_match(number, '[0-9]+') AND name IS NOT NULL
), m AS (
    SELECT r.file, r.row_no, o.block_row, o.property_label, r.months,
           replace(regexp_replace(lower(strip_accents(r.name)), '[\\s /-]', '', 'g'), 'publicidade', 'marketing') AS metric
    FROM r ASOF JOIN opened o ON r.file = o.file AND r.row_no > o.block_row
    WHERE NOT coalesce(regexp_full_match(r.number, '[0-9]+') AND r.name IS NOT NULL, false)
), last_ones AS (
    SELECT * FROM m WHERE len(list_filter(months, lambda x: x IS NOT NULL)) > 0
    QUALIFY row_number() OVER (PARTITION BY file, block_row, metric ORDER BY row_no DESC) = 1
), v AS (
    SELECT file, block_row, property_label, metric, unnest(months) AS value, unnest(range(1, 13)) AS month FROM last_ones
)
SELECT file, block_row, CAST(month AS INTEGER) AS month, 2026 AS year, property_label,
       {columns}
FROM v WHERE value IS NOT NULL AND metric IN ({", ".join(f"'{metric}'" for metric in METRIC_COLUMN)})
GROUP BY file, block_row, month, property_label
"""


PIVOTED_BUDGET_SQL = _budget_sql()
