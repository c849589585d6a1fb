"""Readers round-trip what they read; flag, keyword, payload and upsert rules on built rows
(all values are made up for the tests)."""

import datetime as dt
import json
from decimal import Decimal
from stayledger.operators import merge
from stayledger.sources import files
from tests.builders import feed, table


def test_history_csv_round_trip(spark, tmp_path):
    rows = table(spark, "history_rows", [
        {"id": "1", "sql_platform": "Airbnb", "chiffre_affaire": "1.234,50", "rental_pk_as_float": "80 - Casa, Azul"},
        {"id": "2", "sql_platform": "", "sql_guest_fullname": "  Zé Álvaro  "},
    ])
    path = str(tmp_path / "hist")
    rows.write.option("header", True).option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False).csv(path)
    back = files.read_history_csv(spark, path).drop("_corrupt_record")
    got = sorted(tuple(r) for r in back.collect())
    want = sorted(tuple(r) for r in rows.collect())
    def norm(t):
        # CSV writes NULL and the empty string alike
        return tuple("" if v is None else v for v in t)

    assert [norm(t) for t in got] == [norm(t) for t in want]


def test_reservation_json_dump_and_pages(spark, tmp_path):
    f = feed(spark, [{"id": "A", "updated": "2025-01-01T00:00:00Z"}, {"id": "B", "updated": "2025-01-02T00:00:00Z"}])
    recs = [json.loads(j) for j in f.toJSON().collect()]
    dump = tmp_path / "dump.json"
    dump.write_text(json.dumps(recs))
    pages = tmp_path / "pages"
    pages.mkdir()
    for i, r in enumerate(recs):
        (pages / f"p{i}.json").write_text(json.dumps({"results": [r], "count": len(recs)}))
    a = files.read_reservation_json(spark, str(dump))
    b = files.read_reservation_json(spark, str(pages), pages=True)
    for got in (a, b):
        assert got.exceptAll(f).count() == 0 and f.exceptAll(got).count() == 0


def test_upsert_rules(spark):
    target = spark.createDataFrame(
        [("k1", "a", None, 5, False, None), ("k2", "b", "x", 1, True, None)],
        "k string, name string, email string, n int, vip boolean, updated_at timestamp")
    source = spark.createDataFrame(
        [("k1", "A", "e@x", 3, True, 1), ("k1", "A2", "e2@x", 9, False, 2), ("k3", "c", None, 7, None, 1),
         ("k2", "b", None, 4, False, 1)],
        "k string, name string, email string, n int, vip boolean, seq int")
    now = dt.datetime(2026, 1, 1)
    merged, outcomes = merge.upsert(
        target, source, ["k"],
        {"name": merge.OVERWRITE, "email": merge.KEEP_OLD, "n": merge.LEAST, "vip": merge.ANY}, order="seq", now=now)
    got = {r.k: (r.name, r.email, r.n, r.vip, r.updated_at) for r in merged.collect()}
    assert got["k1"] == ("A2", "e2@x", 5, False, now)
    assert got["k2"] == ("b", "x", 1, True, None)
    assert got["k3"][:4] == ("c", None, 7, None)
    assert {r.k: r.outcome for r in outcomes.collect()} == {"k1": "updated", "k2": "unchanged", "k3": "inserted"}


def test_master_reads_are_scoped_to_the_tenant(spark, tmp_path):
    props = table(spark, "properties", [{"id": "p1", "entity_id": "E1"}, {"id": "p2", "entity_id": "E2"}])
    props.write.parquet(str(tmp_path / "properties.parquet"))
    entities = spark.createDataFrame([("E1", "PA"), ("E2", "XX")], "id string, code string")
    got = [r.id for r in files.read_master(spark, str(tmp_path), "properties", entities, "PA").collect()]
    assert got == ["p1"]


def test_listing_json_pages_are_flattened(spark, tmp_path):
    pages = tmp_path / "listings"
    pages.mkdir()
    (pages / "p0.json").write_text(json.dumps({"results": [
        {"_id": "L1", "title": "  T2 Casa  ", "active": None, "type": "SLT", "bedrooms": 2},
        {"_id": None, "title": "dropped", "type": "SLT"},
    ]}))
    got = [tuple(r) for r in files.read_listing_json(spark, str(pages), pages=True)
           .select("listing_id", "title", "active", "typology").collect()]
    assert got == [("L1", "T2 Casa", True, "T2")]
