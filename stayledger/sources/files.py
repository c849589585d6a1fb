"""Readers for exports as they land: the booking-history CSV, PMS reservation JSON (a
dump array or API result pages) and PMS listing JSON, and tenant-scoped master reads.

Every reader declares its schema, so a changed export fails loudly instead of
silently retyping a column.  Nothing is inferred and nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.sources.pms import listings_flat
from stayledger.sources.tables import SCHEMAS, read_table

HISTORY_CSV_SCHEMA = SCHEMAS["history_rows"] + ", _corrupt_record string"


def read_history_csv(spark: SparkSession, paths) -> DataFrame:
    """The accounting system's booking-history CSV, every column as text.

    Malformed lines are kept with their raw text in `_corrupt_record` rather
    than failing the read.
    """
    return (
        spark.read.option("header", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema(HISTORY_CSV_SCHEMA)
        .csv(paths)
    )


def read_reservation_json(spark: SparkSession, paths, pages: bool = False) -> DataFrame:
    """PMS reservations from a JSON dump (one array per file) or from landed API pages
    (`{"results": [...], "count": n}` per file), as rows with the feed's schema."""
    if pages:
        page = spark.read.option("multiLine", True).schema(f"results array<struct<{_fields('pms_feed')}>>, count long")
        return page.json(paths).select(F.explode("results").alias("r")).select("r.*")
    return spark.read.option("multiLine", True).schema(SCHEMAS["pms_feed"]).json(paths)


def read_listing_json(spark: SparkSession, paths, pages: bool = False) -> DataFrame:
    """PMS listings from landed JSON, flattened (rows without an ID dropped, titles trimmed)."""
    if pages:
        page = spark.read.option("multiLine", True).schema(f"results array<struct<{_fields('pms_listings')}>>")
        raw = page.json(paths).select(F.explode("results").alias("r")).select("r.*")
    else:
        raw = spark.read.option("multiLine", True).schema(SCHEMAS["pms_listings"]).json(paths)
    return listings_flat(raw)


def _fields(name: str) -> str:
    """A table's DDL as struct fields (`a string, b int` -> `a: string, b: int`)."""
    schema = SparkSession.getActiveSession().createDataFrame([], SCHEMAS[name]).schema
    return ", ".join(f"`{f.name}`: {f.dataType.simpleString()}" for f in schema.fields)


def read_master(spark: SparkSession, base_dir: str, name: str, entities: DataFrame, entity_code: str) -> DataFrame:
    """A master table's rows of the company with `entity_code`.

    The company is looked up inside the plan, as one aggregated row, so nothing is
    collected. Reading a row fails with a clear error if no company has the code.
    """
    known = F.min(F.when(F.col("code") == entity_code, F.col("id")))
    unknown = F.raise_error(F.lit(f"unknown company code {entity_code!r}")).cast("string")
    company = entities.agg(F.coalesce(known.cast("string"), unknown).alias("_company"))
    rows = read_table(spark, base_dir, name)
    return rows.crossJoin(company).filter(F.col("entity_id") == F.col("_company")).drop("_company")
