"""Feed history, cancellations, quarantine and the stream, on hand-built feeds."""

import os
import tempfile

from pyspark.sql import functions as F

from stayledger.streaming import feed_sync as fs
from tests.builders import feed, table


def test_money_tolerance_compares_with_last_kept_state(spark):
    # one-cent steps never open a state alone, but they add up against the kept state
    f = feed(spark, [
        {"id": "A", "updated": "2025-01-01T00:00:00Z", "acc": "100.00"},
        {"id": "A", "updated": "2025-01-02T00:00:00Z", "acc": "100.01"},
        {"id": "A", "updated": "2025-01-03T00:00:00Z", "acc": "100.02"},
        {"id": "A", "updated": "2025-01-04T00:00:00Z", "acc": "100.02"},
        {"id": "A", "updated": "2025-01-04T00:00:00Z", "acc": "100.02"},
        {"id": "A", "updated": "2025-01-05T00:00:00Z", "acc": "100.02", "status": "canceled"},
        {"id": "A", "updated": "2025-01-06T00:00:00Z", "acc": "100.02", "status": None},
    ])
    h = fs.pms_state_history(f).orderBy("effective_from").collect()
    assert [str(r.gross_total) for r in h] == ["110.00", "110.02", "110.02"]
    assert [r.status for r in h] == ["CONFIRMED", "CONFIRMED", "CANCELLED"]
    assert h[0].effective_to == h[1].effective_from and h[-1].effective_to is None
    ev = fs.pms_cancellation_events(f).collect()
    assert len(ev) == 1 and ev[0].previous_status == "CONFIRMED"


def test_cancellation_only_on_change(spark):
    f = feed(spark, [
        {"id": "B", "updated": "2025-01-01T00:00:00Z", "status": "canceled"},
        {"id": "B", "updated": "2025-01-02T00:00:00Z", "status": "cancelled", "acc": "50"},
        {"id": "B", "updated": "2025-01-03T00:00:00Z", "status": "confirmed"},
        {"id": "B", "updated": "2025-01-04T00:00:00Z", "status": "declined"},
    ])
    ev = fs.pms_cancellation_events(f).orderBy("event_at").collect()
    assert [r.previous_status for r in ev] == [None, "CONFIRMED"]


def test_cancellations_shuffle_the_feed_once(spark):
    f = feed(spark, [{"id": "A", "updated": "2025-01-01T00:00:00Z"}])
    plan = fs.pms_cancellation_events(f)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_history_of_copies_and_of_rows_without_id_time_or_dates(spark):
    rows = [
        {"id": "A", "updated": "2025-01-01T00:00:00Z"},
        {"id": "A", "updated": "2025-01-02T00:00:00Z", "status": "canceled", "acc": None, "cln": None},
        {"id": None, "updated": "2025-01-01T00:00:00Z", "checkin": None},
        {"id": None, "updated": "2025-01-03T00:00:00Z", "checkin": None, "status": "expired"},
        {"id": "B", "updated": None, "status": "canceled"},
        {"id": "B", "updated": "2025-01-04T00:00:00Z", "status": ""},
        {"id": "C", "updated": "2025-01-05T00:00:00Z", "status": None},
    ]
    f = feed(spark, rows * 3).repartition(5)
    h = fs.pms_state_history(f)
    got = {(r.source_id, r.effective_from and r.effective_from.day, r.status, r.effective_to and r.effective_to.day)
           for r in h.collect()}
    assert h.count() == len(got) == 6
    assert got == {
        ("A", 1, "CONFIRMED", 2), ("A", 2, "CANCELLED", None), (None, 1, "CONFIRMED", 3), (None, 3, "CANCELLED", None),
        ("B", None, "CANCELLED", 4), ("B", 4, "PENDING", None),
    }
    events = {(r.source_id, r.event_at and r.event_at.day, r.previous_status) for r in fs.pms_cancellation_events(f).collect()}
    assert events == {("A", 2, "CONFIRMED"), (None, 3, "CONFIRMED"), ("B", None, None)}
    assert fs.pms_cancellation_events(f.limit(0)).count() == 0


def test_quarantine_reasons_in_order(spark):
    f = feed(spark, [
        {"id": "1", "updated": "2025-01-01T00:00:00Z", "checkin": None},
        {"id": "2", "updated": "2025-01-01T00:00:00Z", "checkin": "2025-13-40"},
        {"id": "3", "updated": "2025-01-01T00:00:00Z", "checkout": "2025-03-10"},
        {"id": "4", "updated": "2025-01-01T00:00:00Z", "listing": None},
        {"id": "5", "updated": "2025-01-01T00:00:00Z", "listing": "GONE"},
        {"id": "6", "updated": "2025-01-01T00:00:00Z"},
        {"id": "6", "updated": "2025-01-01T00:00:00Z"},
    ])
    listings = spark.createDataFrame([("L1",), (None,)], "_id string")
    got = {r.source_id: r.reason for r in fs.feed_record_quarantine(f, listings).collect()}
    assert got == {"1": "no_checkin", "2": "no_checkin", "3": "bad_checkout", "4": "no_listing", "5": "unmapped_listing"}


def test_dry_run_counts(spark):
    f = feed(spark, [
        {"id": "1", "updated": "2025-01-01T00:00:00Z", "status": " Canceled "},
        {"id": "1", "updated": "2025-01-01T00:00:00Z", "status": " Canceled "},
        {"id": "2", "updated": "2025-01-01T00:00:00Z", "listing": None},
    ])
    r = fs.sync_dry_run(f).collect()[0]
    assert (r.fetched, r.distinct_reservations, r.cancelled, r.no_listing) == (3, 2, 2, 1)


def test_stream_equals_batch_over_any_cut_and_restart(spark):
    rows = []
    for i in range(12):
        rows.append({"id": f"R{i % 4}", "updated": f"2025-01-{i + 1:02d}T00:00:00Z", "acc": str(100 + i),
                     "status": "canceled" if i % 5 == 4 else "confirmed"})
    rows.append({"id": "R1", "updated": "2025-01-02T00:00:00Z", "acc": "999"})  # late-landed older version
    rows.append({"id": "R9", "updated": "2025-01-03T00:00:00Z", "status": None})  # bad record
    f = feed(spark, rows)
    want = fs.feed_batch_headers(f)
    land = tempfile.mkdtemp(prefix="land-")
    work = tempfile.mkdtemp(prefix="sync-")
    pdf = f.toPandas()
    cuts = [0, 5, 9, len(pdf)]
    sync = fs.FeedSync(spark, os.path.join(work, "master"))
    for k in range(len(cuts) - 1):
        spark.createDataFrame(pdf.iloc[cuts[k]:cuts[k + 1]], f.schema).coalesce(1).write.parquet(
            os.path.join(land, f"part-{k}")
        )
        # a restart after each landing resumes from the checkpoint
        sync.run(os.path.join(land, "*"), os.path.join(work, "ckpt"))
    got = sync.final_headers()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    runs = spark.read.parquet(os.path.join(work, "master", "runs"))
    assert runs.agg(F.sum("fetched")).collect()[0][0] == len(rows)
    assert runs.agg(F.sum("bad_records")).collect()[0][0] == 1


def test_daily_summary_status(spark):
    f = feed(spark, [
        {"id": "1", "updated": "2025-01-01T10:00:00Z"},
        {"id": "2", "updated": "2025-01-01T11:00:00Z", "listing": "X"},
        {"id": "3", "updated": "2025-01-02T11:00:00Z", "listing": "X"},
        {"id": "4", "updated": "2025-01-03T11:00:00Z"},
    ])
    listings = table(spark, "pms_listings", [{"_id": "L1", "type": "SLT"}])
    got = {str(r.run_date): (r.fetched, r.skipped_unmapped, r.states_created, r.status)
           for r in fs.daily_sync_summary(f, listings).collect()}
    assert got == {
        "2025-01-01": (2, 1, 2, "error"),
        "2025-01-02": (1, 1, 1, "error"),
        "2025-01-03": (1, 0, 1, "success"),
    }


def test_compaction_keeps_the_stream_result(spark):
    rows = []
    for i in range(16):
        rows.append({"id": f"R{i % 3}", "updated": f"2025-02-{i + 1:02d}T00:00:00Z", "acc": str(100 + 3 * i),
                     "status": "canceled" if i % 4 == 3 else "confirmed"})
    f = feed(spark, rows)
    want = fs.feed_batch_headers(f)
    land = tempfile.mkdtemp(prefix="land-")
    work = tempfile.mkdtemp(prefix="sync-")
    pdf = f.toPandas()
    for k in range(4):
        spark.createDataFrame(pdf.iloc[4 * k:4 * k + 4], f.schema).coalesce(1).write.parquet(os.path.join(land, f"part-{k}"))
    sync = fs.FeedSync(spark, os.path.join(work, "master"), compact_every=2)
    sync.run(os.path.join(land, "*"), os.path.join(work, "ckpt"), max_files_per_trigger=1)
    assert os.path.isdir(os.path.join(work, "master", "headers_snapshot"))
    got = sync.final_headers()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    hist = fs.pms_state_history(f).select("source_id", "effective_from", "status", "gross_total")
    states = sync.states().select("source_id", "effective_from", "status", "gross_total")
    assert states.exceptAll(hist).count() == 0 and hist.exceptAll(states).count() == 0


def test_incremental_slice_since_is_inclusive_and_utc(spark):
    import datetime as dt

    f = feed(spark, [
        {"id": "a", "updated": "2025-01-01T23:59:59.999Z"},
        {"id": "b", "updated": "2025-01-02T00:00:00.000Z"},
        {"id": "b", "updated": "2025-01-02T00:00:00.000Z"},
        {"id": "c", "updated": "2025-01-03T08:00:00Z"},
    ])
    got = [r._id for r in fs.incremental_slice(f, dt.datetime(2025, 1, 2)).collect()]
    assert sorted(got) == ["b", "b", "c"]
    assert fs.incremental_slice(f).count() == 4
    log = spark.createDataFrame(
        [("reservations", "success", dt.datetime(2025, 1, 2)), ("listings", "success", dt.datetime(2025, 1, 5)),
         ("reservations", "error", dt.datetime(2025, 1, 4))],
        "sync_type string, status string, finished_at timestamp")
    assert fs.last_successful_sync(log).collect()[0].since == dt.datetime(2025, 1, 2)


def test_stream_equals_batch_for_random_cuts(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    rows = []
    for i in range(15):
        rows.append({"id": f"R{i % 5}", "updated": f"2025-03-{(i * 7) % 28 + 1:02d}T0{i % 10}:00:00Z",
                     "acc": str(100 + (i % 4)), "status": ["confirmed", "canceled", "checked_out"][i % 3]})
    f = feed(spark, rows)
    want = fs.feed_batch_headers(f)
    pdf = f.toPandas()

    @settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.lists(st.integers(min_value=1, max_value=len(rows) - 1), max_size=3, unique=True))
    def run(cuts):
        bounds = [0, *sorted(cuts), len(rows)]
        land = tempfile.mkdtemp(prefix="land-")
        work = tempfile.mkdtemp(prefix="sync-")
        sync = fs.FeedSync(spark, os.path.join(work, "master"))
        for k in range(len(bounds) - 1):
            spark.createDataFrame(pdf.iloc[bounds[k]:bounds[k + 1]], f.schema).coalesce(1).write.parquet(
                os.path.join(land, f"part-{k}"))
            sync.run(os.path.join(land, "*"), os.path.join(work, "ckpt"))
        got = sync.final_headers()
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0

    run()


def test_history_has_exactly_one_open_state_per_reservation(spark, odd_dir):
    from stayledger.sources.tables import Tables

    h = fs.pms_state_history(Tables(spark, odd_dir).pms_feed)
    per = h.groupBy("source_id").agg(F.count_if(F.col("effective_to").isNull()).alias("open"))
    assert per.filter(F.col("open") != 1).count() == 0
    assert h.filter(F.col("effective_to").isNotNull() & (F.col("effective_to") <= F.col("effective_from"))).count() == 0


def test_stream_folds_each_batch_once_into_states_and_events(spark, monkeypatch):
    kept, turned_cancelled = [], fs.turned_cancelled
    monkeypatch.setattr(fs, "turned_cancelled", lambda states: kept.append(states.storageLevel) or turned_cancelled(states))
    first = [
        {"id": "A", "updated": "2025-01-01T00:00:00Z"},
        {"id": "A", "updated": "2025-01-01T00:00:00Z"},
        {"id": "B", "updated": "2025-01-01T00:00:00Z", "status": "canceled"},
        {"id": "C", "updated": "2025-01-01T00:00:00Z", "status": None, "listing": None},
        {"id": "D", "updated": "2025-01-01T00:00:00Z", "checkin": None, "acc": None, "cln": None},
    ]
    second = [
        {"id": "A", "updated": "2025-01-02T00:00:00Z", "status": "declined"},
        {"id": "A", "updated": "2025-01-03T00:00:00Z", "status": "expired", "acc": "50"},
        {"id": "B", "updated": "2025-01-02T00:00:00Z", "status": "cancelled", "acc": "50"},
        {"id": "B", "updated": "2025-01-01T00:00:00Z", "status": "canceled"},
    ]
    work = tempfile.mkdtemp(prefix="sync-")
    sync = fs.FeedSync(spark, os.path.join(work, "master"))
    for k, rows in enumerate((first, second)):
        feed(spark, rows).write.parquet(os.path.join(work, "land", f"part-{k}"))
        sync.run(os.path.join(work, "land", "*"), os.path.join(work, "ckpt"))
    assert [level.useMemory for level in kept] == [True, True]
    batch = fs.pms_state_history(feed(spark, first + second))
    assert sorted(sync.states().collect()) == sorted(batch.select(*sync.states().columns).collect())
    read = lambda name: spark.read.parquet(os.path.join(work, "master", name))
    events = {(r.source_id, r.event_at.day, r.previous_status) for r in read("events").collect()}
    assert events == {("A", 2, "CONFIRMED"), ("B", 1, None)}
    assert "previous_status" not in read("states").columns
    assert [(r.source_id, r.reason) for r in read("quarantine").collect()] == [("C", "no_status")]
    runs = read("runs").orderBy("batch_id").select("fetched", "bad_records", "states_created", "cancellations")
    assert [tuple(r) for r in runs.collect()] == [(5, 1, 3, 1), (4, 0, 3, 1)]


def test_stream_batches_hold_only_what_is_applied(spark):
    work = tempfile.mkdtemp(prefix="sync-")
    feed(spark, [{"id": "A", "updated": "2025-01-01T00:00:00Z"}]).write.parquet(os.path.join(work, "land"))
    sync, seen = fs.FeedSync(spark, os.path.join(work, "master")), []
    sync.apply_batch = lambda batch, number: seen.append(batch.schema)
    sync.run(os.path.join(work, "land"), os.path.join(work, "ckpt"))
    assert seen[0]["money"].dataType.names == ["fareAccommodation", "fareCleaning"]
    assert not {"guest", "listing", "integration"} & {*seen[0].names}
