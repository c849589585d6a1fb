"""Incremental application of the PMS reservation feed.

The feed is a change log: each landed row is one version of a reservation,
possibly re-landed or landing late.  The batch jobs here (state history,
cancellation events, slices, dry run, daily summary, quarantine) and the
Structured Streaming job share one definition of how a version maps to a
state, so a stream over any cut of the feed ends where the batch job does.

History is kept append-only: a state row carries `effective_from`, and
`effective_to` is the next state's start, derived with `lead` when read.  The
stream therefore only ever appends (per micro-batch, to a folder named by the
batch id, so a retried batch overwrites its own output and nothing else).
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from stayledger.session import checkpoint_dir, configure
from stayledger.sources.pms import api_date, feed_time, feed_versions
from stayledger.sources.tables import SCHEMAS

MONEY_TOLERANCE = 0.01
STATE_KEYS = ("status", "checkin_date", "checkout_date")


def _cents(col: Column) -> Column:
    return F.round(col, 2).try_cast("decimal(10,2)")


def state_versions(pms_feed: DataFrame) -> DataFrame:
    """Distinct applicable versions with the fields a state compares.

    They are dealt by reservation, not by version, so that the windows and
    groups of a reservation's history need no further shuffle.
    """
    v = feed_versions(pms_feed)
    acc = F.coalesce(F.col("money.fareAccommodation"), F.lit(0))
    cln = F.coalesce(F.col("money.fareCleaning"), F.lit(0))
    return v.select(
        "source_id",
        "updated_at",
        "status",
        "checkin_date",
        "checkout_date",
        _cents(acc + cln).alias("gross_total"),
        _cents(cln).alias("cleaning_fee_gross"),
    ).repartition("source_id").dropDuplicates(["source_id", "updated_at"])


def _fold_money(arr: Column) -> Column:
    """Keep the first version, then each one whose gross or cleaning moved by more
    than the tolerance from the last kept one (not from its predecessor)."""
    first = F.get(arr, 0)
    init = F.struct(
        first["gross_total"].alias("g"),
        first["cleaning_fee_gross"].alias("c"),
        F.array(first).alias("kept"),
    )
    tol = F.lit(MONEY_TOLERANCE)

    def step(acc, x):
        moved = (F.abs(x["gross_total"] - acc["g"]) > tol) | (F.abs(x["cleaning_fee_gross"] - acc["c"]) > tol)
        return F.when(
            moved,
            F.struct(
                x["gross_total"].alias("g"),
                x["cleaning_fee_gross"].alias("c"),
                F.array_append(acc["kept"], x).alias("kept"),
            ),
        ).otherwise(acc)

    return F.aggregate(F.slice(arr, 2, F.greatest(F.size(arr) - 1, F.lit(1))), init, step)["kept"]


def opened_states(versions: DataFrame) -> DataFrame:
    """The versions that open a state, before `effective_to` is attached.

    A version identical to its predecessor can never open a state and is
    dropped with `lag`.  A change of status or dates always opens one and
    starts a run; only inside a run (equal status and dates) does the money
    tolerance need the sequential comparison with the last kept state, so
    only runs are gathered and folded, never a reservation's whole history.
    """
    w = Window.partitionBy("source_id").orderBy("updated_at")
    compared = ("status", "checkin_date", "checkout_date", "gross_total", "cleaning_fee_gross")
    same = None
    for c in compared:
        e = F.col(c).eqNullSafe(F.lag(c).over(w))
        same = e if same is None else same & e
    v = versions.withColumn("_first", F.row_number().over(w) == 1).withColumn("_same", same)
    v = v.filter(F.col("_first") | ~F.col("_same")).drop("_first", "_same")
    key_change = None
    for c in STATE_KEYS:
        e = ~F.col(c).eqNullSafe(F.lag(c).over(w))
        key_change = e if key_change is None else key_change | e
    v = v.withColumn("_start", F.when(F.row_number().over(w) == 1, 1).when(key_change, 1).otherwise(0))
    v = v.withColumn("_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    element = F.struct("updated_at", "gross_total", "cleaning_fee_gross", *STATE_KEYS)
    runs = v.groupBy("source_id", "_run").agg(F.array_sort(F.collect_list(element)).alias("_vs"))
    kept = runs.select("source_id", F.explode(_fold_money(F.col("_vs"))).alias("k"))
    return kept.select(
        "source_id",
        F.col("k.updated_at").alias("effective_from"),
        *[F.col(f"k.{c}").alias(c) for c in STATE_KEYS],
        F.col("k.gross_total").alias("gross_total"),
        F.col("k.cleaning_fee_gross").alias("cleaning_fee_gross"),
    )


def with_validity(states: DataFrame) -> DataFrame:
    """Attach `effective_to`: the next state's start, NULL for the open one."""
    w = Window.partitionBy("source_id").orderBy("effective_from")
    return states.withColumn("effective_to", F.lead("effective_from").over(w))


def pms_state_history(pms_feed: DataFrame) -> DataFrame:
    """Slowly changing history of each PMS reservation, one row per opened state."""
    s = with_validity(opened_states(state_versions(pms_feed)))
    return s.select(
        "source_id", "effective_from", "effective_to", "status", "checkin_date", "checkout_date",
        "gross_total", "cleaning_fee_gross",
    )


def turned_cancelled(states: DataFrame) -> DataFrame:
    """The event of each CANCELLED state whose `previous_status` is another one or none."""
    return states.filter(
        (F.col("status") == "CANCELLED")
        & (F.col("previous_status").isNull() | (F.col("previous_status") != "CANCELLED"))
    ).select("source_id", F.col("effective_from").alias("event_at"), "previous_status")


def cancellation_events(history: DataFrame) -> DataFrame:
    """One event each time a reservation's state turns CANCELLED, with the status it left."""
    w = Window.partitionBy("source_id").orderBy("effective_from")
    prev = F.lag("status").over(w)
    return turned_cancelled(history.select("source_id", "effective_from", "status", prev.alias("previous_status")))


def pms_cancellation_events(pms_feed: DataFrame) -> DataFrame:
    return cancellation_events(pms_state_history(pms_feed))


# ---------------------------------------------------------------- run planning and monitoring


def last_successful_sync(sync_log: DataFrame) -> DataFrame:
    """Start of the next incremental window: the latest finish of a successful
    reservation run (listings-only runs do not move it)."""
    ok = sync_log.filter((F.col("status") == "success") & ~F.col("sync_type").startswith("listings"))
    return ok.agg(F.max("finished_at").alias("since"))


def incremental_slice(pms_feed: DataFrame, since=None) -> DataFrame:
    """Feed rows updated at or after `since` (all rows when it is None), copies included."""
    f = pms_feed
    if since is not None:
        f = f.filter(feed_time(F.col("updatedAt")) >= F.lit(since).cast("timestamp"))
    return f.select("_id", "updatedAt", "status", "checkIn", "checkOut", "listingId")


def sync_dry_run(pms_feed: DataFrame) -> DataFrame:
    """What a sync would fetch, writing nothing: rows, reservations, cancellations, listing-less rows."""
    s = F.lower(F.trim(F.col("status")))
    return pms_feed.agg(
        F.count(F.lit(1)).alias("fetched"),
        F.countDistinct("_id").alias("distinct_reservations"),
        F.count_if(s.isin("canceled", "cancelled")).cast("bigint").alias("cancelled"),
        F.count_if(F.col("listingId").isNull()).cast("bigint").alias("no_listing"),
    )


def _known_listings(pms_listings: DataFrame) -> DataFrame:
    return pms_listings.filter(F.col("_id").isNotNull()).select(F.col("_id").alias("_lid")).distinct()


def _with_listing_known(pms_feed: DataFrame, pms_listings: DataFrame) -> DataFrame:
    known = _known_listings(pms_listings).withColumn("_known", F.lit(True))
    return pms_feed.join(known, pms_feed["listingId"] == known["_lid"], "left").withColumn(
        "_known", F.coalesce(F.col("_known"), F.lit(False))
    ).drop("_lid")


def run_status(fetched: Column, skipped: Column) -> Column:
    return F.when(skipped == 0, "success").when(skipped * 2 >= fetched, "error").otherwise("partial_failure")


def daily_sync_summary(pms_feed: DataFrame, pms_listings: DataFrame) -> DataFrame:
    """Per UTC landing day: rows fetched, rows without a mapped listing, states opened and cancellations."""
    f = _with_listing_known(pms_feed, pms_listings).select(
        F.to_date(feed_time(F.col("updatedAt"))).alias("run_date"), "_known"
    ).filter(F.col("run_date").isNotNull())
    fetched = f.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("fetched"), F.count_if(~F.col("_known")).cast("bigint").alias("skipped_unmapped")
    )
    history = pms_state_history(pms_feed)
    states = history.groupBy(F.to_date("effective_from").alias("run_date")).agg(
        F.count(F.lit(1)).alias("states_created")
    )
    cancels = cancellation_events(history).groupBy(F.to_date("event_at").alias("run_date")).agg(
        F.count(F.lit(1)).alias("cancellations")
    )
    out = fetched.join(states, "run_date", "left").join(cancels, "run_date", "left")
    return out.select(
        "run_date",
        "fetched",
        "skipped_unmapped",
        F.coalesce(F.col("states_created"), F.lit(0)).cast("bigint").alias("states_created"),
        F.coalesce(F.col("cancellations"), F.lit(0)).cast("bigint").alias("cancellations"),
        run_status(F.col("fetched"), F.col("skipped_unmapped")).alias("status"),
    )


def quarantine_reason(checkin: Column, checkout: Column, listing: Column, known: Column) -> Column:
    ci = api_date(checkin)
    co = api_date(checkout)
    return (
        F.when(ci.isNull(), "no_checkin")
        .when(co.isNull() | (co <= ci), "bad_checkout")
        .when(listing.isNull(), "no_listing")
        .when(~known, "unmapped_listing")
    )


def with_quarantine_reason(pms_feed: DataFrame, pms_listings: DataFrame) -> DataFrame:
    f = _with_listing_known(pms_feed, pms_listings)
    reason = quarantine_reason(F.col("checkIn"), F.col("checkOut"), F.col("listingId"), F.col("_known"))
    return f.withColumn("reason", reason).drop("_known")


def feed_record_quarantine(pms_feed: DataFrame, pms_listings: DataFrame) -> DataFrame:
    """Feed rows that cannot be applied, each with the first reason that applies."""
    q = with_quarantine_reason(pms_feed, pms_listings).filter(F.col("reason").isNotNull())
    return q.select(
        F.col("_id").alias("source_id"),
        feed_time(F.col("updatedAt")).alias("updated_at"),
        F.col("listingId").alias("listing_id"),
        "reason",
    )


# ---------------------------------------------------------------- the stream

#: What a batch uses of the feed, besides its fares. Batches are kept in memory, and guests and invoices would fill most of it.
APPLIED_COLUMNS = (
    "_id", "status", "checkIn", "checkOut", "createdAt", "updatedAt", "source", "listingId", "confirmationCode", "guestsCount",
)

HEADER_COLUMNS = (
    "source_id", "listing_id", "status", "checkin_date", "checkout_date", "channel", "gross_total", "updated_at",
)


def header_rows(versions: DataFrame) -> DataFrame:
    acc = F.coalesce(F.col("money.fareAccommodation"), F.lit(0))
    cln = F.coalesce(F.col("money.fareCleaning"), F.lit(0))
    return versions.select(
        "source_id", "listing_id", "status", "checkin_date", "checkout_date", "channel",
        _cents(acc + cln).alias("gross_total"), "updated_at",
    )


def latest_by_source(df: DataFrame, order: str = "updated_at") -> DataFrame:
    cols = [c for c in df.columns if c != "source_id"]
    return df.groupBy("source_id").agg(F.max_by(F.struct(*cols), F.col(order)).alias("_v")).select(
        "source_id", "_v.*"
    )


class FeedSync:
    """Apply landed feed files to append-only master logs under `master_dir`.

    Layout (each a Parquet folder partitioned by `batch_id`):
      headers/  latest version per reservation seen in each batch
      states/   opened states (effective_to derived on read)
      events/   CANCELLED events
      runs/     one summary row per batch
      quarantine/  rows that could not be applied, with the reason
    """

    def __init__(self, spark: SparkSession, master_dir: str, compact_every: int = 20):
        self.spark = spark
        self.master_dir = master_dir.rstrip("/")
        self.compact_every = compact_every

    def _path(self, name: str) -> str:
        return f"{self.master_dir}/{name}"

    def _read_log(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(self._path(name))
        except AnalysisException:
            # nothing written yet: the log is empty
            return self.spark.createDataFrame([], schema)

    STATE_SCHEMA = (
        "source_id string, effective_from timestamp, status string, checkin_date date, checkout_date date, "
        "gross_total decimal(10,2), cleaning_fee_gross decimal(10,2), batch_id long"
    )
    HEADER_SCHEMA = (
        "source_id string, listing_id string, status string, checkin_date date, checkout_date date, "
        "channel string, gross_total decimal(10,2), updated_at timestamp, batch_id long"
    )

    def _snapshot_upto(self, name: str, before_batch: int | None) -> int | None:
        """The newest compacted snapshot of `name` covering only batches before `before_batch`.

        Snapshots are folders `upto=<batch>`; reading the partition values is a
        metadata listing, not a data scan.
        """
        try:
            snaps = self.spark.read.parquet(self._path(f"{name}_snapshot")).select("upto").distinct()
        except AnalysisException:
            return None
        if before_batch is not None:
            snaps = snaps.filter(F.col("upto") < before_batch)
        row = snaps.agg(F.max("upto")).first()
        return None if row is None or row[0] is None else int(row[0])

    def _current(self, name: str, schema: str, order: str, before_batch: int | None) -> DataFrame:
        """Latest row per reservation from the newest snapshot plus the log batches after it."""
        log = self._read_log(name, schema)
        upto = self._snapshot_upto(name, before_batch)
        if before_batch is not None:
            log = log.filter(F.col("batch_id") < before_batch)
        if upto is not None:
            snap = self.spark.read.schema(schema.replace("batch_id long", "upto long")).parquet(
                self._path(f"{name}_snapshot")
            ).filter(F.col("upto") == upto).drop("upto")
            log = log.filter(F.col("batch_id") > upto).drop("batch_id").unionByName(snap)
        else:
            log = log.drop("batch_id")
        return latest_by_source(log, order)

    def current_headers(self, before_batch: int | None = None) -> DataFrame:
        return self._current("headers", self.HEADER_SCHEMA, "updated_at", before_batch)

    def open_states(self, before_batch: int) -> DataFrame:
        return self._current("states", self.STATE_SCHEMA, "effective_from", before_batch)

    def compact(self, upto_batch: int) -> None:
        """Write the current headers and open states as of `upto_batch` (inclusive) as snapshots,
        so later batches read one snapshot plus the few batches after it, not the whole log."""
        for name, reader in (("headers", self.current_headers), ("states", self.open_states)):
            reader(upto_batch + 1).withColumn("upto", F.lit(upto_batch).cast("long")).write.mode("overwrite").parquet(
                f"{self._path(f'{name}_snapshot')}/upto={upto_batch}"
            )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        bad = batch.filter(F.col("status").isNull())
        versions = feed_versions(batch)
        current = self.current_headers(batch_id).select("source_id", F.col("updated_at").alias("_applied"))
        # late versions (older than what is applied) change nothing
        fresh = versions.join(current, "source_id", "left").filter(
            F.col("_applied").isNull() | (F.col("updated_at") > F.col("_applied"))
        ).drop("_applied")
        headers = latest_by_source(header_rows(fresh))
        # states: fold the fresh versions seeded with each reservation's open state
        seed = self.open_states(batch_id).select(
            "source_id", F.col("effective_from").alias("updated_at"), *STATE_KEYS, "gross_total",
            "cleaning_fee_gross", F.lit(True).alias("_seed"),
        )
        fresh_states = state_versions(batch).join(current, "source_id", "left").filter(
            F.col("_applied").isNull() | (F.col("updated_at") > F.col("_applied"))
        ).drop("_applied").withColumn("_seed", F.lit(False))
        touched = fresh.select("source_id").distinct()
        seeded = seed.join(touched, "source_id", "left_semi").unionByName(fresh_states)
        opened = opened_states(seeded.drop("_seed"))
        seed_keys = seed.select("source_id", F.col("updated_at").alias("effective_from"), F.lit(True).alias("_s"))
        opened_all = opened.join(seed_keys, ["source_id", "effective_from"], "left")
        w = Window.partitionBy("source_id").orderBy("effective_from")
        with_prev = opened_all.withColumn("previous_status", F.lag("status").over(w))
        # states and events are both written from these rows, so the history is folded once
        new_states = with_prev.filter(F.col("_s").isNull()).drop("_s").persist()
        events = turned_cancelled(new_states)

        def write(df: DataFrame, name: str) -> None:
            (
                df.withColumn("batch_id", F.lit(batch_id).cast("long"))
                .write.mode("overwrite")
                .parquet(f"{self._path(name)}/batch_id={batch_id}")
            )

        write(headers, "headers")
        write(new_states.drop("previous_status"), "states")
        write(events, "events")
        write(
            bad.select(F.col("_id").alias("source_id"), feed_time(F.col("updatedAt")).alias("updated_at"),
                       F.lit("no_status").alias("reason")),
            "quarantine",
        )
        summary = batch.agg(
            F.count(F.lit(1)).alias("fetched"),
            F.count_if(F.col("status").isNull()).cast("bigint").alias("bad_records"),
        ).crossJoin(new_states.agg(F.count(F.lit(1)).alias("states_created"))).crossJoin(
            events.agg(F.count(F.lit(1)).alias("cancellations"))
        )
        write(summary, "runs")
        new_states.unpersist()
        batch.unpersist()
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.compact(batch_id)

    def run(self, feed_path: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
        """Process every landed file not yet applied, then stop (`availableNow`)."""
        reader = self.spark.readStream.schema(SCHEMAS["pms_feed"])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        stream = reader.parquet(feed_path)
        fares = F.struct("money.fareAccommodation", "money.fareCleaning").alias("money")
        q = (
            stream.select(*APPLIED_COLUMNS, fares).writeStream.foreachBatch(lambda df, bid: self.apply_batch(df, bid))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()

    def final_headers(self) -> DataFrame:
        return self.current_headers().select(*HEADER_COLUMNS)

    def states(self) -> DataFrame:
        s = self._read_log("states", self.STATE_SCHEMA).drop("batch_id")
        return with_validity(s)


def as_stream_source(path: str) -> str:
    """A path the file stream source accepts: a folder as is, a single file as a
    one-alternative glob (`{name}`), so the source lists exactly that file."""
    head, _, name = path.rstrip("/").rpartition("/")
    if name.endswith(".parquet") and not any(ch in name for ch in "{}[]*?"):
        return f"{head}/{{{name}}}"
    return path


def pms_feed_sync_stream(spark: SparkSession, feed_path: str, work_dir: str | None = None) -> DataFrame:
    """Run the feed stream over `feed_path` into a fresh master and return its current headers.

    `work_dir` defaults to a new folder under the session's checkpoint folder,
    which on a cluster is the shared folder named by `spark.checkpoint.dir`.
    """
    configure(spark)
    base = work_dir or f"{checkpoint_dir(spark).rstrip('/')}/feed-sync-{uuid.uuid4().hex}"
    sync = FeedSync(spark, f"{base}/master")
    sync.run(as_stream_source(feed_path), f"{base}/checkpoint")
    return sync.final_headers()


def feed_batch_headers(pms_feed: DataFrame) -> DataFrame:
    """The batch statement of what the stream ends with: latest applied version per reservation."""
    return latest_by_source(header_rows(feed_versions(pms_feed))).select(*HEADER_COLUMNS)


_STATUS_SQL = ("CASE lower(status) WHEN 'confirmed' THEN 'CONFIRMED' WHEN 'reserved' THEN 'CONFIRMED' "
               "WHEN 'checked_in' THEN 'CONFIRMED' WHEN 'checked_out' THEN 'COMPLETED' WHEN 'closed' THEN 'COMPLETED' "
               "WHEN 'canceled' THEN 'CANCELLED' WHEN 'cancelled' THEN 'CANCELLED' WHEN 'declined' THEN 'CANCELLED' "
               "WHEN 'expired' THEN 'CANCELLED' ELSE 'PENDING' END")
_CHANNEL_SQL = ("CASE lower(source) WHEN 'airbnb2' THEN 'AIRBNB' WHEN 'airbnb' THEN 'AIRBNB' "
                "WHEN 'booking.com' THEN 'BOOKING' WHEN 'bookingcom' THEN 'BOOKING' WHEN 'vrbo' THEN 'VRBO' "
                "WHEN 'homeaway' THEN 'HOMEAWAY' WHEN 'expedia' THEN 'EXPEDIA' WHEN 'tripadvisor' THEN 'TRIPADVISOR' "
                "WHEN 'google' THEN 'GOOGLE' WHEN 'holidu' THEN 'HOLIDU' WHEN 'direct' THEN 'DIRECT' "
                "WHEN 'website' THEN 'DIRECT' WHEN 'manual' THEN 'MANUAL' ELSE 'OTHER' END")

INCREMENTAL_SLICE_SQL = "SELECT _id, updatedAt, status, checkIn, checkOut, listingId FROM pms_feed"

SYNC_DRY_RUN_SQL = """
SELECT count(*) AS fetched, count(DISTINCT _id) AS distinct_reservations,
       count(*) FILTER (WHERE lower(trim(status)) IN ('canceled', 'cancelled')) AS cancelled,
       count(*) FILTER (WHERE listingId IS NULL) AS no_listing
FROM pms_feed
"""

FEED_RECORD_QUARANTINE_SQL = """
WITH f AS (
    SELECT _id, updatedAt, listingId,
           CAST(try_strptime(substr(checkIn, 1, 10), '%Y-%m-%d') AS DATE) AS ci,
           CAST(try_strptime(substr(checkOut, 1, 10), '%Y-%m-%d') AS DATE) AS co
    FROM pms_feed
), r AS (
    SELECT *, CASE WHEN ci IS NULL THEN 'no_checkin'
                   WHEN co IS NULL OR co <= ci THEN 'bad_checkout'
                   WHEN listingId IS NULL THEN 'no_listing'
                   WHEN listingId NOT IN (SELECT _id FROM pms_listings WHERE _id IS NOT NULL) THEN 'unmapped_listing' END AS reason
    FROM f
)
SELECT _id AS source_id, CAST(updatedAt AS TIMESTAMPTZ) AS updated_at, listingId AS listing_id, reason
FROM r WHERE reason IS NOT NULL
"""

PMS_FEED_SYNC_STREAM_SQL = f"""
WITH v AS (
    SELECT *, row_number() OVER (PARTITION BY _id ORDER BY CAST(updatedAt AS TIMESTAMPTZ) DESC) AS rn
    FROM pms_feed WHERE status IS NOT NULL
)
SELECT _id AS source_id, listingId AS listing_id, {_STATUS_SQL} AS status,
       CAST(try_strptime(substr(checkIn, 1, 10), '%Y-%m-%d') AS DATE) AS checkin_date,
       CAST(try_strptime(substr(checkOut, 1, 10), '%Y-%m-%d') AS DATE) AS checkout_date,
       {_CHANNEL_SQL} AS channel,
       CAST(round(coalesce(money.fareAccommodation, 0) + coalesce(money.fareCleaning, 0), 2) AS DECIMAL(10,2)) AS gross_total,
       CAST(updatedAt AS TIMESTAMPTZ) AS updated_at
FROM v WHERE rn = 1
"""


# Reference statements for the history built from feed versions: a recursive fold
# over each reservation's versions in update order, comparing with the last kept state.
PMS_STATE_HISTORY_SQL = f"""
WITH RECURSIVE d AS (
    SELECT DISTINCT _id AS source_id, CAST(updatedAt AS TIMESTAMPTZ) AS t, {_STATUS_SQL} AS status,
           CAST(try_strptime(substr(checkIn, 1, 10), '%Y-%m-%d') AS DATE) AS ci,
           CAST(try_strptime(substr(checkOut, 1, 10), '%Y-%m-%d') AS DATE) AS co,
           CAST(round(coalesce(money.fareAccommodation, 0) + coalesce(money.fareCleaning, 0), 2) AS DECIMAL(10,2)) AS g,
           CAST(round(coalesce(money.fareCleaning, 0), 2) AS DECIMAL(10,2)) AS c
    FROM pms_feed WHERE status IS NOT NULL
), v AS (
    SELECT *, row_number() OVER (PARTITION BY source_id ORDER BY t) AS rn FROM d
), fold AS (
    SELECT source_id, rn, t, status, ci, co, g, c, true AS opened FROM v WHERE rn = 1
    UNION ALL
    SELECT v.source_id, v.rn, v.t,
           CASE WHEN x.ch THEN v.status ELSE f.status END, CASE WHEN x.ch THEN v.ci ELSE f.ci END,
           CASE WHEN x.ch THEN v.co ELSE f.co END, CASE WHEN x.ch THEN v.g ELSE f.g END,
           CASE WHEN x.ch THEN v.c ELSE f.c END, x.ch
    FROM fold f JOIN v ON v.source_id = f.source_id AND v.rn = f.rn + 1,
         LATERAL (SELECT (v.status IS DISTINCT FROM f.status OR v.ci IS DISTINCT FROM f.ci OR v.co IS DISTINCT FROM f.co
                          OR abs(v.g - f.g) > 0.01 OR abs(v.c - f.c) > 0.01) AS ch) x
)
SELECT source_id, t AS effective_from, lead(t) OVER (PARTITION BY source_id ORDER BY t) AS effective_to,
       status, ci AS checkin_date, co AS checkout_date, g AS gross_total, c AS cleaning_fee_gross
FROM fold WHERE opened
"""

PMS_CANCELLATION_EVENTS_SQL = f"""
SELECT source_id, effective_from AS event_at, previous_status FROM (
    SELECT *, lag(status) OVER (PARTITION BY source_id ORDER BY effective_from) AS previous_status
    FROM ({PMS_STATE_HISTORY_SQL}) h
) WHERE status = 'CANCELLED' AND (previous_status IS NULL OR previous_status <> 'CANCELLED')
"""

DAILY_SYNC_SUMMARY_SQL = f"""
WITH f AS (
    SELECT CAST(CAST(updatedAt AS TIMESTAMPTZ) AS DATE) AS run_date,
           (listingId IS NULL OR listingId NOT IN (SELECT _id FROM pms_listings WHERE _id IS NOT NULL)) AS unmapped
    FROM pms_feed
), a AS (SELECT run_date, count(*) AS fetched, count(*) FILTER (WHERE unmapped) AS skipped FROM f GROUP BY 1),
s AS (SELECT CAST(effective_from AS DATE) AS run_date, count(*) AS n FROM ({PMS_STATE_HISTORY_SQL}) h GROUP BY 1),
e AS (SELECT CAST(event_at AS DATE) AS run_date, count(*) AS n FROM ({PMS_CANCELLATION_EVENTS_SQL}) x GROUP BY 1)
SELECT a.run_date, a.fetched, a.skipped AS skipped_unmapped, coalesce(s.n, 0) AS states_created,
       coalesce(e.n, 0) AS cancellations,
       CASE WHEN a.skipped = 0 THEN 'success' WHEN a.skipped * 2 >= a.fetched THEN 'error' ELSE 'partial_failure' END AS status
FROM a LEFT JOIN s USING (run_date) LEFT JOIN e USING (run_date)
"""
