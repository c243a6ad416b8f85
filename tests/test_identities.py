"""People behind sales, against a plain union of everything they share. All names and numbers are made up."""

from __future__ import annotations

import os
import random

from tallyspark.operators.identities import customer_identities, with_contact_keys
from tallyspark.plans.reports import customer_identities_report

COLUMNS = "transaction_id long, customer_id long, email string, phone string, revenue double, transaction_date timestamp_ntz"


def people(spark, sales):
    found = customer_identities(with_contact_keys(spark.createDataFrame(sales, COLUMNS), "test-salt")).collect()
    assert len({r.person_id for r in found}) == len(found)
    return {r.person_id: r for r in found}


def plain_people(sales):
    """Smallest sale of the group of each sale."""
    above = {}

    def top(x):
        above.setdefault(x, x)
        while above[x] != x:
            above[x] = above[above[x]]
            x = above[x]
        return x

    for sale, customer, email, phone, *_ in sales:
        keys = [("sale", sale)]
        keys += [("customer", customer)] if customer is not None else []
        keys += [("email", email.strip().lower())] if email and email.strip() else []
        digits = "".join(c for c in phone or "" if c in "0123456789")
        keys += [("phone", digits[-10:])] if len(digits) >= 10 else []
        for key in keys[1:]:
            above[top(key)] = top(keys[0])
    groups = {}
    for sale, *_ in sales:
        groups.setdefault(top(("sale", sale)), []).append(sale)
    return {min(group): len(group) for group in groups.values()}


def test_spellings_guests_and_lone_sales(spark):
    sales = [
        (5, 1, " Ann@Example.com\t", None, 2.5, None),
        (3, None, "ann@example.COM", "+91 98765 43210", None, None),
        (4, 2, None, "09876543210", 1.0, None),
        (6, None, "  ", "12345", None, None),
        (7, None, None, "12345", 1.0, None),
    ]
    found = people(spark, sales)
    assert {k: (r.customer_ids, r.transactions, r.guest_transactions, r.revenue) for k, r in found.items()} == {
        3: (2, 3, 1, 3.5),
        6: (0, 1, 1, 0.0),
        7: (0, 1, 1, 1.0),
    }
    assert people(spark, []) == {}


def test_a_long_chain_is_one_person(spark):
    chain = [(i, None, f"mail{i // 2}@example.com", f"98765{(i + 1) // 2:05}", 1.0, None) for i in range(1000)]
    random.Random(1).shuffle(chain)
    found = people(spark, chain)
    assert {k: r.transactions for k, r in found.items()} == {0: 1000}


def test_a_widely_shared_phone_and_random_links(spark):
    rng = random.Random(2)
    sales = [
        (i, rng.choice([None, rng.randrange(900)]), rng.choice([None, f"m{rng.randrange(4000)}@example.com"]), "9876543210" if i % 3 == 0 else None, 1.0, None)
        for i in range(3000)
    ]
    assert {k: r.transactions for k, r in people(spark, sales).items()} == plain_people(sales)


def test_every_sale_has_one_person_and_no_contact_data_is_stored(spark, data_dir):
    found = customer_identities_report(spark, os.path.join(data_dir, "sf0.001"))
    assert found.selectExpr("sum(transactions)").first()[0] > 0
    folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    for path, _, names in os.walk(folder):
        for name in names:
            with open(os.path.join(path, name), "rb") as file:
                assert b"@example" not in file.read()
