"""End-to-end jobs: enrichment, property deduplication, history import, stay routing
and the report bundles.

Each job composes the operators of the other modules and writes its outputs
as Parquet.  Between phases that feed each other (the three merge phases,
enrichment then its check) the intermediate tables are written and read back,
which cuts the lineage so a lost executor recomputes one phase, not the whole
chain.  Work folders live under the session's checkpoint folder, which on a
cluster is the shared folder named by `spark.checkpoint.dir`.
"""

from __future__ import annotations

import inspect

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stayledger.operators.current import current_stays_full
from stayledger.plans import costs, dedupe, enrich, ingest, reports
from stayledger.session import stage, work_folder
from stayledger.sources import accounting
from stayledger.sources.tables import Tables


# ---------------------------------------------------------------- enrichment


def post_import_enrich(tables: dict[str, DataFrame], as_of=None, rates: DataFrame | None = None) -> dict[str, DataFrame]:
    """Enriched master tables: property lifecycle and default attributes, revenue
    split on states missing it, cleanings linked to check-out stays and, when a
    cleaning rate card is given, priced where their cost is missing."""
    props, states, res, clean = (
        tables["properties"], tables["reservation_states"], tables["reservations"], tables["cleanings"]
    )
    cur = current_stays_full(res, states)
    life = enrich.property_lifecycle(props, cur, as_of).select(
        F.col("id").alias("_id"), F.col("status").alias("_status"), F.col("offboarded_at").alias("_off")
    )
    p = props.join(life, props["id"] == life["_id"], "left")
    p = p.withColumn("status", F.coalesce(F.col("_status"), F.col("status"))).withColumn(
        "offboarded_at", F.col("_off")
    ).drop("_id", "_status", "_off")
    p = enrich.default_property_attributes(p)
    split = enrich.revenue_split_backfill(states)
    s = states.join(split.select("id", *[F.col(c).alias(f"_n_{c}") for c in split.columns if c != "id"]), "id", "left")
    for c in ("net_stay", "liquido_split", "pa_revenue_gross", "owner_share", "pa_commission_rate"):
        s = s.withColumn(c, F.coalesce(F.col(f"_n_{c}"), F.col(c))).drop(f"_n_{c}")
    linked = enrich.link_cleanings(clean, cur).select(
        "id", F.col("service_type").alias("_st"), F.col("reservation_id").alias("_rid")
    )
    c = clean.join(linked, "id", "left")
    c = c.withColumn("service_type", F.coalesce(F.col("_st"), F.col("service_type"))).withColumn(
        "reservation_id", F.col("_rid")
    ).drop("_st", "_rid")
    c = c.select(*clean.columns)
    if rates is not None:
        c = costs.with_prices(c, p, rates)
    return {
        "properties": p.select(*props.columns),
        "reservation_states": s.select(*states.columns),
        "cleanings": c,
        "reservations": res,
    }


def run_post_import_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enrich, write the enriched tables, and report the gaps that remain (one row)."""
    t = Tables(spark, base_dir)
    tables = {n: getattr(t, n) for n in ("properties", "reservation_states", "reservations", "cleanings")}
    out = post_import_enrich(tables, rates=costs.rates_in_force(t.ops_sheet_cells))
    root = work_folder(spark, "enrich")
    staged = {n: stage(df, f"{root}/{n}") for n, df in out.items() if n != "reservations"}
    return enrich.residual_nulls(staged["reservation_states"], staged["cleanings"], staged["properties"])


# ---------------------------------------------------------------- property dedupe


def property_dedupe(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Three merge phases then stay supersession; returns (tables, merge map with phase).

    Each phase sees the previous phase's properties (a small table, staged per
    phase); the shared-stay phase reads current stays re-pointed through the
    earlier map on the fly.  The phases' maps are then chained into one, and
    each fact table is re-pointed and written once.  Phases are applied in
    turn rather than as connected components, which would merge more.
    """
    props = stage(enrich.clear_bogus_pms_ids(tables["properties"]).drop("cleared"), f"{root}/properties_0")
    cur = current_stays_full(tables["reservations"], tables["reservation_states"])
    maps = []

    def phase(merges: DataFrame, name: str, props_in: DataFrame) -> DataFrame:
        merges = stage(merges.select("victim_id", "survivor_id", F.lit(name).alias("phase")), f"{root}/map_{name}")
        maps.append(merges)
        return stage(dedupe.merge_properties_table(props_in, merges), f"{root}/properties_{name}")

    props = phase(dedupe.name_cluster_merge(props), "name_cluster", props)
    props = phase(dedupe.shared_stay_property_pairs(props, dedupe.repoint(cur, dedupe.compose_merges(maps))),
                  "shared_stays", props)
    props = phase(dedupe.token_similarity_merge(props), "shared_tokens", props)
    final = stage(dedupe.compose_merges(maps), f"{root}/map_final")
    out = dict(tables, properties=props)
    for name in ("reservations", "cleanings"):
        if name in tables:
            out[name] = stage(dedupe.repoint(tables[name], final), f"{root}/final/{name}")
    if "owner_contracts" in tables:
        out["owner_contracts"] = stage(
            dedupe.repoint_unique(tables["owner_contracts"], final, ["property_id", "effective_from"]),
            f"{root}/final/owner_contracts")
    if "budget_lines_property" in tables:
        out["budget_lines_property"] = stage(
            dedupe.repoint_unique(tables["budget_lines_property"], final, ["budget_id", "property_id", "year", "month"]),
            f"{root}/final/budget_lines_property")
    cur = current_stays_full(out["reservations"], tables["reservation_states"])
    superseded = stage(dedupe.supersede_duplicate_stays(cur), f"{root}/superseded")
    out["reservation_states"] = stage(
        dedupe.close_superseded_states(tables["reservation_states"], superseded), f"{root}/final/reservation_states"
    )
    out["reservation_events"] = stage(dedupe.superseded_note_events(superseded, cur), f"{root}/final/reservation_events")
    merge_map = maps[0]
    for m in maps[1:]:
        merge_map = merge_map.unionByName(m)
    return out, merge_map


def run_property_dedupe(spark: SparkSession, base_dir: str) -> DataFrame:
    """The merge map of every phase (victim, survivor, phase)."""
    t = Tables(spark, base_dir)
    tables = {
        n: getattr(t, n)
        for n in ("properties", "reservations", "reservation_states", "owner_contracts", "budget_lines_property", "cleanings")
    }
    _, merge_map = property_dedupe(spark, tables, work_folder(spark, "dedupe"))
    return merge_map


# ---------------------------------------------------------------- history import and routing

SOURCE = "rental_ready"


def resolve_history_stays(history_rows: DataFrame, properties: DataFrame) -> DataFrame:
    """Typed history stays with their property (NULL when the label resolves to none)."""
    stays = accounting.history_stays_typed(history_rows)
    labels = accounting.resolve_property_labels(history_rows, properties).select(
        F.col("label").alias("property_label"), "property_id"
    )
    return stays.join(labels, "property_label", "left")


def run_ingest_stays_routing(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    incoming = resolve_history_stays(t.history_rows, t.properties)
    routed = ingest.route_incoming_stays(incoming, t.reservations, t.current, SOURCE)
    return routed.select("source_id", "property_id", "checkin_date", "checkout_date", "outcome", "reservation_id")


# ---------------------------------------------------------------- report bundles

MASTER_EXPORT = ("reservation_export", "summary_by_year", "by_property")
MARKETING_REPORT = (
    "country_profile", "top_cities", "guest_value_audience", "seasonality_matrix", "channel_by_country",
    "top_properties", "repeat_guests", "lead_time_distribution", "direct_vs_ota", "headline_summary",
    "headline_by_year", "by_channel", "by_guest_country",
)


def _report(name: str, cur: DataFrame, properties: DataFrame, guests: DataFrame) -> DataFrame:
    fn = getattr(reports, name)
    args = {"cur": cur, "properties": properties, "guests": guests}
    params = [p for p in inspect.signature(fn).parameters if p in args]
    return fn(*[args[p] for p in params])


def write_report_tables(spark: SparkSession, reservations: DataFrame, states: DataFrame, properties: DataFrame,
                        guests: DataFrame, out_dir: str, names=MASTER_EXPORT + MARKETING_REPORT,
                        fmt: str = "parquet") -> DataFrame:
    """Write each named report as its own dataset from one persisted base of current stays.

    Returns one row per dataset with its path and row count.  Counts are
    observed while each dataset is written (`Observation`), so nothing is read
    back; only one number per dataset reaches the Spark driver.
    """
    cur = current_stays_full(reservations, states).persist()
    rows = []
    try:
        for name in names:
            path = f"{out_dir.rstrip('/')}/{name}"
            seen = Observation(name)
            report = _report(name, cur, properties, guests).observe(seen, F.count(F.lit(1)).alias("rows"))
            report.write.mode("overwrite").format(fmt).save(path)
            rows.append((name, path, int(seen.get["rows"])))
    finally:
        cur.unpersist()
    return spark.createDataFrame(rows, "dataset string, path string, rows long")


def write_report_bundle(spark: SparkSession, base_dir: str, names, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Write the named reports over the tables of a warehouse folder."""
    t = Tables(spark, base_dir)
    return write_report_tables(spark, t.reservations, t.reservation_states, t.properties, t.guests, out_dir, names, fmt)


def run_master_export_bundle(spark: SparkSession, base_dir: str) -> DataFrame:
    return write_report_bundle(spark, base_dir, MASTER_EXPORT, work_folder(spark, "master-export"))


def run_marketing_report_bundle(spark: SparkSession, base_dir: str) -> DataFrame:
    return write_report_bundle(spark, base_dir, MARKETING_REPORT, work_folder(spark, "marketing-report"))



def _routing_sql() -> str:
    from stayledger.operators.current import CURRENT_STAYS_FULL_SQL
    from stayledger.sources.accounting import HISTORY_STAYS_TYPED_SQL, RESOLVE_PROPERTY_LABELS_SQL

    return f"""
WITH inc AS (
    SELECT h.source_id, l.property_id, h.checkin_date, h.checkout_date
    FROM ({HISTORY_STAYS_TYPED_SQL}) h LEFT JOIN ({RESOLVE_PROPERTY_LABELS_SQL}) l ON l.label = h.property_label
), known AS (
    SELECT sid, min(id) AS known_id FROM (
        SELECT source_id AS sid, id FROM reservations WHERE source_system = 'rental_ready'
        UNION ALL SELECT rr_source_id AS sid, id FROM reservations WHERE rr_source_id IS NOT NULL
    ) GROUP BY sid
), k AS (SELECT inc.*, known.known_id FROM inc LEFT JOIN known ON known.sid = inc.source_id),
tgt AS (
    SELECT reservation_id AS target_id, property_id, checkin_date AS t_in, checkout_date AS t_out
    FROM ({CURRENT_STAYS_FULL_SQL}) c WHERE source_system <> 'rental_ready' AND rr_source_id IS NULL
), pairs AS (
    SELECT k.source_id, t.target_id,
           abs(t.t_in - k.checkin_date) + abs(t.t_out - k.checkout_date) AS distance
    FROM k JOIN tgt t ON t.property_id = k.property_id
     AND abs(t.t_in - k.checkin_date) <= 1 AND abs(t.t_out - k.checkout_date) <= 1
    WHERE k.known_id IS NULL AND k.property_id IS NOT NULL
), best AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_id ORDER BY distance, target_id) AS rn FROM pairs)
    WHERE rn = 1
), won AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY target_id ORDER BY distance, source_id) AS rn2 FROM best)
    WHERE rn2 = 1
)
SELECT k.source_id, k.property_id, k.checkin_date, k.checkout_date,
       CASE WHEN k.known_id IS NOT NULL THEN 'updated' WHEN k.property_id IS NULL THEN 'skipped'
            WHEN won.target_id IS NOT NULL THEN 'matched' ELSE 'inserted' END AS outcome,
       coalesce(k.known_id, won.target_id,
                CASE WHEN k.property_id IS NOT NULL
                     THEN substr(sha256(concat_ws(chr(31), 'rental_ready', k.source_id)), 1, 32) END) AS reservation_id
FROM k LEFT JOIN won USING (source_id)
"""


INGEST_STAYS_ROUTING_SQL = _routing_sql()
