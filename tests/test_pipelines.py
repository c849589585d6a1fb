"""End-to-end jobs: report bundles count what they write; enrichment leaves fewer gaps."""

from stayledger.plans import enrich, pipelines
from stayledger.sources.tables import Tables


def test_bundle_counts_equal_written_rows(spark, sf_small, tmp_path):
    t = Tables(spark, sf_small)
    out = pipelines.write_report_tables(spark, t.reservations, t.reservation_states, t.properties, t.guests,
                                        str(tmp_path), names=("by_channel", "headline_by_year", "reservation_export"))
    for r in out.collect():
        assert spark.read.parquet(r.path).count() == r.rows


def test_enrichment_fills_gaps(spark, odd_dir):
    t = Tables(spark, odd_dir)
    before = enrich.residual_nulls(t.reservation_states, t.cleanings, t.properties).collect()[0]
    tables = {n: getattr(t, n) for n in ("properties", "reservation_states", "reservations", "cleanings")}
    out = pipelines.post_import_enrich(tables)
    after = enrich.residual_nulls(out["reservation_states"], out["cleanings"], out["properties"]).collect()[0]
    assert after.open_states_no_pa <= before.open_states_no_pa
    assert after.properties_no_typology <= before.properties_no_typology
    assert after.properties_no_tier <= before.properties_no_tier
    assert after.cleanings_unlinked <= before.cleanings_unlinked
    assert out["reservation_states"].count() == t.reservation_states.count()
    assert out["cleanings"].count() == t.cleanings.count()


def test_history_import_states(spark, odd_dir, tmp_path):
    from decimal import Decimal

    from pyspark.sql import functions as F

    from stayledger.plans import imports

    t = Tables(spark, odd_dir)
    before = imports.master_tables(t)
    after, routed, states = imports.history_import(before, t.history_rows, stage_dir=str(tmp_path))
    routed = routed.filter(F.col("outcome") != "skipped")
    states = states.collect()
    assert len(states) == routed.count()
    assert len({s.reservation_id for s in states}) == len(states)
    booked = {r.reservation_id: r.booked_at for r in routed.collect()}
    for s in states:
        assert s.effective_from == booked[s.reservation_id]
        assert abs(s.pa_revenue_gross + s.owner_share - s.liquido_split) <= Decimal("0.01")
        assert s.nights >= 0 or s.checkout_date < s.checkin_date
    new = after["reservations"].join(before["reservations"], "id", "left_anti")
    assert new.count() == routed.filter(F.col("outcome") == "inserted").count()
    assert new.filter("entity_id is null").count() == 0
    refused = {r.reason: r.rows for r in after["refused_rows"].collect()}
    dateless = t.history_rows.filter("date_debut_reservation is null or date_fin_reservation is null").count()
    assert refused.get("missing_date", 0) >= dateless
    assert refused.get("host_stay", 0) > 0


def test_nightly_refresh_reports_every_step(spark, sf_small):
    from stayledger.plans import imports

    got = {r.step: r.rows for r in imports.run_nightly_refresh(spark, sf_small).collect()}
    assert set(got) == {"pms_sync", "property_dedupe", "post_import_enrich", "report_bundle"}
    assert got["report_bundle"] == 16 and all(v >= 0 for v in got.values())


def test_dedupe_leaves_no_dangling_property_keys(spark, odd_dir, tmp_path):
    from pyspark.sql import functions as F

    t = Tables(spark, odd_dir)
    names = ("properties", "reservations", "reservation_states", "owner_contracts", "budget_lines_property", "cleanings")
    tables = {n: getattr(t, n) for n in names}
    out, merge_map = pipelines.property_dedupe(spark, tables, str(tmp_path))
    victims = {r.victim_id for r in merge_map.collect()}
    kept = {r.id for r in out["properties"].collect()}
    assert not victims & kept
    before = {r.id for r in t.properties.collect()}
    for name in ("reservations", "cleanings", "owner_contracts", "budget_lines_property"):
        refs = {r.property_id for r in out[name].select("property_id").distinct().collect() if r.property_id}
        dangling_before = {r.property_id for r in tables[name].select("property_id").distinct().collect()
                           if r.property_id and r.property_id not in before}
        assert refs <= kept | dangling_before, name
        assert out[name].count() <= tables[name].count()
    dup = out["owner_contracts"].groupBy("property_id", "effective_from").count().filter("count > 1").count()
    dup_before = tables["owner_contracts"].groupBy("property_id", "effective_from").count().filter("count > 1").count()
    assert dup <= dup_before
    opened = out["reservation_states"].filter(F.col("effective_to").isNull()).count()
    assert opened <= tables["reservation_states"].filter(F.col("effective_to").isNull()).count()
