"""Text matching and stay linking against brute-force versions on built rows."""

import itertools
import random


from stayledger.operators.text_match import containment_pairs, word_sharing_pairs
from tests.builders import table


def test_containment_equals_all_pairs_check(spark):
    rnd = random.Random(7)
    alphabet = "abc"
    left = sorted({"".join(rnd.choice(alphabet) for _ in range(rnd.randint(1, 6))) for _ in range(40)})
    right = sorted({"".join(rnd.choice(alphabet) for _ in range(rnd.randint(1, 9))) for _ in range(40)}) + [""]
    l = spark.createDataFrame([(s,) for s in left], "lk string")
    r = spark.createDataFrame([(s,) for s in right], "rk string")
    got = {(x.lk, x.rk) for x in containment_pairs(l, "lk", r, "rk").collect()}
    want = {(a, b) for a, b in itertools.product(left, right) if a and b and (a in b or b in a)}
    assert got == want


def test_containment_of_texts_that_begin_alike(spark):
    head = "a very long common beginning of the name, "
    l = spark.createDataFrame([(head + "north",), (head + "south wing",)], "lk string")
    r = spark.createDataFrame([(f"the {head}south wing and pool",), (head,), (head + "south",)], "rk string")
    got = {(x.lk[len(head):], x.rk) for x in containment_pairs(l, "lk", r, "rk").collect()}
    assert got == {
        ("north", head), ("south wing", head), ("south wing", head + "south"),
        ("south wing", f"the {head}south wing and pool"),
    }


def test_word_sharing_equals_all_pairs_check(spark):
    rnd = random.Random(5)
    words = ["casa", "mar", "ribeira", "azul", "monte", "t2"]
    texts, names = (sorted({" ".join(rnd.choices(words, k=rnd.randint(1, 5))) for _ in range(40)}) for _ in range(2))
    l = spark.createDataFrame([(s,) for s in [*texts, ""]], "lk string")
    r = spark.createDataFrame([(s,) for s in names], "rk string")
    got = {(x.lk, x.rk) for x in word_sharing_pairs(l, "lk", r, "rk").collect()}
    assert got == {
        (a, b) for a, b in itertools.product(texts, names) if sum(len(w) > 3 and w in b.split() for w in a.split()) > 1
    }


def _cur(spark, rows):
    schema = ("reservation_id string, source_system string, property_id string, status string, "
              "checkin_date date, checkout_date date, gross_total decimal(10,2), booked_at timestamp, state_id bigint")
    return spark.createDataFrame(rows, schema)


def test_resolve_labels_exact_then_shortest_containing(spark):
    from stayledger.sources.accounting import resolve_property_labels

    hist = table(spark, "history_rows", [
        {"id": "1", "rental_pk_as_float": "800 - Casa Azul"},
        {"id": "2", "rental_pk_as_float": "Estúdio Mar"},
        {"id": "3", "rental_pk_as_float": "801 - Mar"},
        {"id": "4", "rental_pk_as_float": "   "},
        {"id": "5", "rental_pk_as_float": "Nowhere Lodge"},
    ])
    props = table(spark, "properties", [
        {"id": "P2", "display_name": "Casa Azul"},
        {"id": "P1", "display_name": "casa-azul"},
        {"id": "P3", "display_name": "Estudio Mar Grande", "building": "Mar Alto"},
        {"id": "P4", "display_name": "Grande Estúdio Mar e Sol"},
    ])
    got = {r.label: (r.property_id, r.match_kind) for r in resolve_property_labels(hist, props).collect()}
    assert got["Casa Azul"] == ("P1", "exact")
    assert got["Estúdio Mar"] == ("P3", "contains")
    assert got["Mar"] == ("P3", "contains")
    assert got[""] == (None, None)
    assert got["Nowhere Lodge"] == (None, None)


def test_no_broadcast_of_substrings_or_word_sets(spark):
    """A few long names have very many substrings, whatever Spark estimates from the size of the table."""
    from stayledger.operators.text_match import most_shared_words

    names = [(f"quinta ribeira {n} " + "casa do mar " * 9, f"P{n}") for n in range(30)]
    l, r = spark.createDataFrame(names, "lk string, l_id string"), spark.createDataFrame(names, "rk string, r_id string")
    for pairs in (containment_pairs(l, "lk", r, "rk"), most_shared_words(l, "lk", r, "rk", "r_id")):
        plan = pairs._jdf.queryExecution().executedPlan().toString()
        for part in plan.split("BroadcastExchange")[1:]:
            assert "explode" not in part.split("BroadcastExchange")[0].split("Join")[0]


def test_containment_broadcasts_only_the_lengths(spark):
    """Texts meet in merge joins, however small their table is; one row of lengths goes to every task."""
    l, r = (spark.sql(f"SELECT * FROM VALUES ('casa azul', '1'), ('azul', '2') AS t({s}k, {s}_id)") for s in "lr")
    plan = containment_pairs(l, "lk", r, "rk")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" not in plan and plan.count("SortMergeJoin") == 4


def test_most_shared_words_equals_all_pairs_check(spark):
    from stayledger.operators.text_match import most_shared_words

    rnd = random.Random(9)
    words = ["casa", "mar", "ribeira", "azul", "monte", "t2", *(f"word{n}" for n in range(14))]
    texts, names = (sorted({" ".join(rnd.choices(words[: rnd.choice([6, 20])], k=rnd.randint(1, 16))) for _ in range(60)}) for _ in range(2))
    l = spark.createDataFrame([(s,) for s in [*texts, ""]], "lk string")
    r = spark.createDataFrame([(s, f"P{rnd.randint(10, 40)}") for s in names], "rk string, id string")
    got = {x.lk: (-x.shared, x.id) for x in most_shared_words(l, "lk", r, "rk", "id").collect()}
    want = {}
    for a, (b, owner) in itertools.product(texts, r.collect()):
        if (shared := sum(len(w) > 3 and w in b.split() for w in a.split())) > 1:
            want[a] = min(want.get(a, (0, "")), (-shared, owner))
    assert got == want
