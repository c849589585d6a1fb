"""Property tests: split shares add up within a cent, and results do not depend on how the
input is partitioned."""

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stayledger.operators.current import current_stays_full
from stayledger.plans import enrich, reports
from stayledger.sources.tables import Tables
from tests.builders import table

money = st.decimals(min_value=Decimal("-5000"), max_value=Decimal("50000"), places=2, allow_nan=False,
                    allow_infinity=False)
rate = st.decimals(min_value=Decimal("0"), max_value=Decimal("1"), places=4, allow_nan=False, allow_infinity=False)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(money, money, money, money, st.one_of(st.none(), rate)), min_size=1, max_size=40))
def test_shares_add_to_the_split_within_a_cent(spark, rows):
    states = table(spark, "reservation_states", [
        {"id": i, "gross_total": g, "vat_stay": v, "cleaning_fee_gross": c, "channel_commission": k,
         "pa_commission_rate": r}
        for i, (g, v, c, k, r) in enumerate(rows)
    ])
    for r in enrich.revenue_split(states).collect():
        assert abs(r.pa_revenue_gross + r.owner_share - r.liquido_split) <= Decimal("0.01")


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    t = Tables(spark, odd_dir)
    base = reports.by_channel(current_stays_full(t.reservations, t.reservation_states)).collect()
    for n in (1, 7, 23):
        res = t.reservations.repartition(n, F.col("property_id"))
        sts = t.reservation_states.repartition(n)
        again = reports.by_channel(current_stays_full(res, sts)).collect()
        assert sorted(map(tuple, again)) == sorted(map(tuple, base))
