"""Applies raw API pages of reservations as they land, and sets aside what cannot be read.

A page is JSON text: an object whose `results` lists reservations, or the bare list. Every
micro-batch writes its pages' outcomes, its bookings and its refused pages and records to
folders named by the batch, so a batch that is repeated after a failure replaces its own
output and no page counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.functions.cleanse import trimmed
from stayledger.session import configure

PAGE_SCHEMA = "page_id string, body string"

RECORD = (
    "_id: string, status: string, checkIn: string, checkOut: string, updatedAt: string, listingId: string, source: string, "
    "money: struct<fareAccommodation: decimal(18,6), fareCleaning: decimal(18,6)>"
)

OUTCOMES = "page_id string, outcome string, records bigint, bad_records bigint, gross_total decimal(18,2), latest_update timestamp"
BOOKINGS = (
    "source_id string, status string, checkin string, checkout string, listing_id string, source string, "
    "gross_total decimal(18,2), updated_at timestamp"
)
REFUSED_PAGES = PAGE_SCHEMA
REFUSED_RECORDS = "page_id string, record string"

PARSED_SCHEMA = f"{PAGE_SCHEMA}, applied boolean, records array<struct<{RECORD}>>"

#: For files of pages, which are large rows: a row group, which one task reads at once, holds few of them.
ROW_GROUPS = {"parquet.block.row.count.limit": 10}


def read_pages(pages: DataFrame) -> DataFrame:
    """Each page's reservations as `records`, or for a broken page, which is not `applied`, its text as `body`."""
    text = F.trim("body")
    whole = F.when(text.startswith("["), F.concat(F.lit('{"results":'), text, F.lit("}"))).otherwise(text)
    page = F.from_json(whole, f"results array<struct<{RECORD}>>, broken string", {"columnNameOfCorruptRecord": "broken"})
    records = F.when(F.col("page.broken").isNull(), F.col("page.results"))
    return pages.withColumn("page", page).select(
        "page_id", F.when(records.isNull(), F.col("body")).alias("body"), records.isNotNull().alias("applied"), records.alias("records")
    )


def records_of(pages: DataFrame) -> DataFrame:
    """One row per reservation; `source_id` is NULL where a record has no ID."""
    rows = pages.select("page_id", F.explode("records").alias("record"))
    fare = [F.coalesce(F.col(f"record.money.{name}"), F.lit(0)) for name in ("fareAccommodation", "fareCleaning")]
    return rows.select(
        "page_id",
        trimmed(F.col("record._id")).alias("source_id"),
        F.try_to_timestamp("record.updatedAt").alias("updated_at"),
        (fare[0] + fare[1]).alias("gross"),
        "record",
    )


def page_outcomes(pages: DataFrame) -> DataFrame:
    """Whether each page was applied, with its records and their total."""
    named = F.col("source_id").isNotNull()
    totals = records_of(pages).groupBy(F.col("page_id").alias("id")).agg(
        F.count("*").alias("records"),
        F.count_if(~named).alias("bad_records"),
        F.sum(F.when(named, F.col("gross"))).alias("gross"),
        F.max(F.when(named, F.col("updated_at"))).alias("latest_update"),
    )
    outcome = F.when(F.col("applied"), "applied").otherwise("quarantined").alias("outcome")
    return pages.select("page_id", "applied").join(totals, F.col("page_id") == F.col("id"), "left").select(
        "page_id",
        outcome,
        *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in ("records", "bad_records")],
        F.round(F.coalesce("gross", F.lit(0)), 2).cast("decimal(18,2)").alias("gross_total"),
        "latest_update",
    )


def newest_bookings(bookings: DataFrame) -> DataFrame:
    """One row per reservation: its newest version."""
    values = F.struct(*[name for name in bookings.columns if name != "source_id"])
    order = F.struct("updated_at", F.xxhash64(values))
    return bookings.groupBy("source_id").agg(F.max_by(values, order).alias("booking")).select("source_id", "booking.*")


class PageIntake:
    """Reads the pages that land in a folder into tables under `root`."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = configure(spark), root.rstrip("/")

    def apply_batch(self, batch: DataFrame, number: int) -> None:
        # Parsed once into files: in memory they would take many times that room in each task.
        parsed = f"{self.root}/parsed/batch={number}"
        read_pages(batch).write.mode("overwrite").options(**ROW_GROUPS).parquet(parsed)
        pages = self.spark.read.schema(PARSED_SCHEMA).parquet(parsed)
        records = records_of(pages)
        named = records.filter("source_id is not null").select(
            "source_id", "record.status", F.col("record.checkIn").alias("checkin"), F.col("record.checkOut").alias("checkout"),
            F.col("record.listingId").alias("listing_id"), "record.source",
            F.round("gross", 2).cast("decimal(18,2)").alias("gross_total"), "updated_at",
        )
        tables = {
            "pages": page_outcomes(pages),
            "bookings": newest_bookings(named),
            "refused_pages": pages.filter("not applied").select("page_id", "body"),
            "refused_records": records.filter("source_id is null").select("page_id", F.to_json("record").alias("record")),
        }
        for name, rows in tables.items():
            rows.write.mode("overwrite").parquet(f"{self.root}/{name}/batch={number}")

    def run(self, landing: str, files_at_once: int = 1000) -> None:
        """Applies all pages that landed since the last run, at most `files_at_once` files per batch, then stops."""
        landed = self.spark.readStream.schema(PAGE_SCHEMA).option("maxFilesPerTrigger", files_at_once).parquet(landing)
        writer = landed.writeStream.foreachBatch(self.apply_batch).option("checkpointLocation", f"{self.root}/checkpoint")
        writer.trigger(availableNow=True).start().awaitTermination()

    def table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}").drop("batch")

    def outcomes(self) -> DataFrame:
        return self.table("pages", OUTCOMES)

    def bookings(self) -> DataFrame:
        return newest_bookings(self.table("bookings", BOOKINGS))

    def refused_pages(self) -> DataFrame:
        return self.table("refused_pages", REFUSED_PAGES)

    def refused_records(self) -> DataFrame:
        return self.table("refused_records", REFUSED_RECORDS)
