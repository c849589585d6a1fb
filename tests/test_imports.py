"""Loads keep the master's invariants and are idempotent: a second run of the same
input routes every stay to the reservation the first run created or linked."""

import datetime as dt

from pyspark.sql import functions as F

from stayledger.plans import imports, ingest
from stayledger.plans.quality import check_constraints
from stayledger.sources import accounting
from stayledger.sources.tables import Tables


def _violations(t: dict, rule: str) -> int:
    v = check_constraints(t["reservations"], t["reservation_states"], t["properties"], t["owner_contracts"],
                          t["properties"].sparkSession.createDataFrame([], "id bigint, month int, property_id string, "
                                                                           "placeholder_label string"),
                          t["cleanings"])
    return v.filter(F.col("rule") == rule).count()


def test_rr_sheet_import_keeps_one_open_state_and_reruns_as_updates(spark, odd_dir, tmp_path):
    t = Tables(spark, odd_dir)
    before = imports.master_tables(t)
    after, routed = imports.rr_sheet_import(before, t.sheet_cells, t.ops_sheet_cells, stage_dir=str(tmp_path / "a"))
    after = {n: df.cache() for n, df in after.items()}
    outcomes = {r.outcome for r in routed.collect()}
    assert outcomes <= {"inserted", "updated", "matched", "skipped"}
    assert _violations(after, "one_open_state") <= _violations(before, "one_open_state")
    assert after["reservations"].groupBy("source_system", "source_id").count().filter("count > 1").count() == \
        before["reservations"].groupBy("source_system", "source_id").count().filter("count > 1").count()
    again, routed2 = imports.rr_sheet_import(after, t.sheet_cells, t.ops_sheet_cells, stage_dir=str(tmp_path / "b"))
    first = {r.source_id: r.reservation_id for r in routed.filter("outcome <> 'skipped'").collect()}
    second = {r.source_id: (r.outcome, r.reservation_id) for r in routed2.filter("outcome <> 'skipped'").collect()}
    assert set(first) == set(second)
    assert all(o == "updated" and second[k][1] == first[k] for k, (o, _) in second.items())


def test_rr_sheet_import_loads_every_labelled_stay_and_later_loads_keep_state_ids_unique(spark, sf_mid, tmp_path):
    t = Tables(spark, sf_mid)
    before = imports.master_tables(t)
    after, routed = imports.rr_sheet_import(before, t.sheet_cells, t.ops_sheet_cells, stage_dir=str(tmp_path / "a"))
    labelled = accounting.rr_sheet_stays_typed(t.sheet_cells).filter("trim(property_label) <> ''")
    loaded = routed.filter("outcome <> 'skipped'").select("source_id").distinct()
    assert loaded.count() == labelled.select("source_id").distinct().count() > 0
    later = imports.DEFAULT_NOW + dt.timedelta(days=1)
    again, _ = imports.rr_sheet_import(after, t.sheet_cells, t.ops_sheet_cells, now=later, stage_dir=str(tmp_path / "b"))
    states = again["reservation_states"]
    assert states.count() == states.select("id").distinct().count()
    assert again["properties"].count() == after["properties"].count() > before["properties"].count()


def test_load_deltas_add_up(spark, sf_small, tmp_path):
    t = Tables(spark, sf_small)
    before = imports.master_tables(t)
    after, routed = imports.rr_sheet_import(before, t.sheet_cells, t.ops_sheet_cells, stage_dir=str(tmp_path))
    d = {r.table_name: r for r in ingest.load_deltas(before, after, routed).collect()}
    r = d["reservations"]
    assert r.rows_added == r.inserted
    assert d["reservation_states"].rows_added == r.inserted + r.updated + r.matched


def _source_key_dups(t: dict) -> int:
    return t["reservations"].groupBy("source_system", "source_id").count().filter("count > 1").count()


def test_legacy_and_pms_imports_are_idempotent(spark, odd_dir, tmp_path):
    t = Tables(spark, odd_dir)
    before = imports.master_tables(t)
    runs = {
        "legacy": lambda m, d: imports.legacy_workbook_import(m, t.sheet_cells, t.ops_sheet_cells, stage_dir=d),
        "pms": lambda m, d: imports.pms_dump_import(m, t.pms_feed, t.pms_listings, stage_dir=d),
    }
    for name, run in runs.items():
        after, routed = run(before, str(tmp_path / f"{name}-1"))
        after = {n: df.cache() for n, df in after.items()}
        assert _source_key_dups(after) == _source_key_dups(before)
        assert _violations(after, "one_open_state") <= _violations(before, "one_open_state")
        again, routed2 = run(after, str(tmp_path / f"{name}-2"))
        first = {r.source_id: r.reservation_id for r in routed.filter("outcome <> 'skipped'").collect()}
        second = {r.source_id: (r.outcome, r.reservation_id) for r in routed2.filter("outcome <> 'skipped'").collect()}
        assert set(first) == set(second), name
        assert all(o == "updated" and rid == first[k] for k, (o, rid) in second.items()), name
        assert again["properties"].count() == after["properties"].count()
        booked = [r.reservation_id for r in again["reservation_events"].collect()]
        assert len(booked) == len(set(booked)) == routed.filter("outcome = 'inserted' and booked_at is not null").count()
        if name == "legacy":
            owners = [r.id for r in again["owners"].collect()]
            assert len(owners) == len(set(owners))
            assert {r.owner_id for r in again["properties"].filter("doc_unico_id is not null").collect()} >= set(owners)


def test_incremental_sync_applies_new_rows_once(spark, odd_dir, tmp_path):
    import datetime as dt

    from pyspark.sql import functions as F

    t = Tables(spark, odd_dir)
    master = imports.master_tables(t) | {"sync_runs": t.sync_runs}
    since = imports.feed_sync.last_successful_sync(t.sync_runs).first().since
    after, routed, _ = imports.pms_incremental_sync(
        master, t.pms_feed, t.pms_listings, now=dt.datetime(2026, 4, 29), stage_dir=str(tmp_path / "1")
    )
    new = t.pms_feed.filter(F.col("updatedAt").cast("timestamp") >= F.lit(since)).select("_id")
    assert {r.source_id for r in routed.collect()} <= {r._id for r in new.collect()}
    log = after["sync_runs"].orderBy(F.desc("id")).first()
    assert log.sync_type == "incremental" and log.reservations_fetched == new.count()
    assert after["quarantine"].count() <= log.skipped_unmapped

    after = {n: imports.stage(df, str(tmp_path / "kept" / n)) for n, df in after.items()}
    again, routed, _ = imports.pms_incremental_sync(
        after, t.pms_feed, t.pms_listings, now=dt.datetime(2026, 4, 30), stage_dir=str(tmp_path / "2")
    )
    assert routed.count() == 0
    assert again["quarantine"].count() == after["quarantine"].count()
    assert again["reservation_states"].count() == after["reservation_states"].count()


def test_routing_branches_on_built_rows(spark):
    from tests.builders import d, table

    res = table(spark, "reservations", [
        {"id": "r-own", "source_system": "rental_ready", "source_id": "S1", "property_id": "P"},
        {"id": "r-xref", "source_system": "guesty", "source_id": "G9", "property_id": "P", "rr_source_id": "S2"},
    ])
    cur = spark.createDataFrame(
        [("t1", "guesty", "P", "CONFIRMED", d("2025-05-01"), d("2025-05-04"), None),
         ("t2", "doc_unico", "P", "CANCELLED", d("2025-06-01"), d("2025-06-03"), None),
         ("t3", "guesty", "P", "CONFIRMED", d("2025-07-01"), d("2025-07-05"), "already")],
        "reservation_id string, source_system string, property_id string, status string, checkin_date date, "
        "checkout_date date, rr_source_id string")
    inc = spark.createDataFrame(
        [("S1", "P", "CONFIRMED", d("2025-01-01"), d("2025-01-02")),
         ("S2", None, "CONFIRMED", d("2025-01-01"), d("2025-01-02")),
         ("S3", "P", "CONFIRMED", d("2025-05-02"), d("2025-05-04")),   # one day off: distance 1
         ("S4", "P", "CONFIRMED", d("2025-05-01"), d("2025-05-04")),   # exact: wins t1
         ("S5", "P", "CANCELLED", d("2025-06-01"), d("2025-06-03")),
         ("S6", "P", "CONFIRMED", d("2025-07-01"), d("2025-07-05")),   # t3 already linked to this source
         ("S7", None, "CONFIRMED", d("2025-07-01"), d("2025-07-05"))],
        "source_id string, property_id string, status string, checkin_date date, checkout_date date")
    got = {r.source_id: (r.outcome, r.reservation_id) for r in
           ingest.route_incoming_stays(inc, res, cur, "rental_ready").collect()}
    assert got["S1"] == ("updated", "r-own") and got["S2"] == ("updated", "r-xref")
    assert got["S4"] == ("matched", "t1") and got["S3"][0] == "inserted"
    assert got["S5"] == ("matched", "t2") and got["S6"][0] == "inserted" and got["S7"] == ("skipped", None)
    api = {r.source_id: r.outcome for r in ingest.route_incoming_stays(
        inc, res, cur, "rental_ready", live_targets_only=True, link_cancellations=False).collect()}
    assert api["S5"] == "inserted" and api["S4"] == "matched"
