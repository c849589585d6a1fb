"""Small hand-built tables for tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from stayledger.sources.tables import SCHEMAS


def feed(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """PMS feed versions; each dict names only the fields that matter to a test."""
    out = []
    for r in rows:
        money = {
            "fareAccommodation": Decimal(r.get("acc", "100")) if r.get("acc", "100") is not None else None,
            "fareCleaning": Decimal(r.get("cln", "10")) if r.get("cln", "10") is not None else None,
            "commission": Decimal(r["com"]) if r.get("com") is not None else None,
            "hostServiceFee": Decimal(r["fee"]) if r.get("fee") is not None else None,
            "hostPayout": Decimal(r.get("payout", "90")),
            "totalPaid": None,
            "netIncome": None,
            "commissionFormula": r.get("formula"),
            "netIncomeFormula": None,
            "currency": "EUR",
            "invoiceItems": [],
        }
        out.append(
            {
                "_id": r["id"],
                "status": r.get("status", "confirmed"),
                "checkIn": r.get("checkin", "2025-03-10"),
                "checkOut": r.get("checkout", "2025-03-12"),
                "createdAt": "2025-01-01T00:00:00.000Z",
                "updatedAt": r["updated"],
                "source": r.get("source", "airbnb2"),
                "listingId": r.get("listing", "L1"),
                "guestId": None,
                "confirmationCode": "GY-TEST",
                "nightsCount": 2,
                "guestsCount": r.get("guests", 2),
                "listing": None,
                "integration": {"platform": r.get("source", "airbnb2"), "type": "channel"},
                "guest": r.get("guest"),
                "money": money,
            }
        )
    return spark.createDataFrame(out, SCHEMAS["pms_feed"])


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Rows of a master table; columns not given are NULL."""
    schema = spark.createDataFrame([], SCHEMAS[name]).schema
    full = [{f.name: r.get(f.name) for f in schema.fields} for r in rows]
    return spark.createDataFrame(full, schema)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)
