"""People behind customer ids, products bought together, and global ranks. Rows are made up."""

from __future__ import annotations

import random

import pytest

from martworks.operators.ranking import number_rows, rows_before
from martworks.plans.customers import build_identity_groups
from martworks.plans.products import build_bought_together


def test_chains_of_shared_addresses_are_one_person(spark):
    rng = random.Random(1)
    rows = [(i, f"p{i // 2}@x") for i in range(1, 40)] + [(i, f"q{(i + 1) // 2}@x") for i in range(1, 40)]  # one long chain
    rows += [(100 + i, " Desk@Shop ") for i in range(300)] + [(500, "desk@shop"), (500, None)]  # one very common address
    rows += [(600, "@x"), (601, "@x"), (602, "a@b@c"), (603, "a@b@c"), (604, ""), (605, ""), (606, None), (None, "p3@x")]
    rng.shuffle(rows)
    found = {r.customer_id: (r.person_id, r.person_ids) for r in build_identity_groups(
        spark.createDataFrame(rows + rows[:50], "customer_id long, email string")).collect()}
    assert found == ({i: (1, 39) for i in range(1, 40)} | {i: (100, 301) for i in [*range(100, 400), 500]}
                     | {i: (i, 1) for i in range(600, 607)})


@pytest.mark.parametrize("most_listed", [0, 3, 12, 1000])
def test_companions_do_not_depend_on_who_is_listed(spark, most_listed):
    rng = random.Random(2)
    bought = {(c, rng.randint(1, 40)) for c in range(60) for _ in range(rng.choice([1, 2, 3, 10]))}
    bought |= {(90, p) for p in range(1, 45)} | {(91, p) for p in range(10, 40)} | {(92, 99)}  # shared accounts
    buyers = {}
    for c, p in bought:
        buyers.setdefault(p, set()).add(c)
    expected = set()
    for p in buyers:
        common = sorted((-len(buyers[p] & buyers[q]), q) for q in buyers if q != p and buyers[p] & buyers[q])
        expected |= {(p, n, q, -c) for n, (c, q) in enumerate(common[:10], 1)}
    sales = spark.createDataFrame(sorted(bought) * 2, "customer_id long, product_id long")
    assert {tuple(r) for r in build_bought_together(sales, most_listed).collect()} == expected


def test_global_places_and_ranks(spark):
    rng = random.Random(3)
    values = [rng.choice([None, 1, 1, 1, 2, rng.randint(0, 500)]) for _ in range(2000)]
    df = spark.createDataFrame(list(enumerate(values)), "id long, v long").repartition(7)
    placed = sorted((r.place, r.v, r.id) for r in number_rows(df, "place", "v", "id").collect())
    in_order = sorted(enumerate(values), key=lambda r: (r[1] is not None, r[1] or 0, r[0]))
    assert placed == [(n, v, i) for n, (i, v) in enumerate(in_order, 1)]
    known = df.where("v is not null")
    for descending in (False, True):
        before = {r.v: r.worse for r in rows_before(known, "v", "worse", descending).collect()}
        assert before == {v: sum(w is not None and (w > v if descending else w < v) for w in values)
                          for v in values if v is not None}
