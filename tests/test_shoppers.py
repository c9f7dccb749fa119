"""Shoppers, baskets, names and data discovery on rows made up for the tests."""

import datetime as dt
import itertools
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.rows import D, day, raw
from tillstack.operators import baskets, branches, matching, profiling, returning
from tillstack.plans import jobs
from tillstack.plans.models import Models


def test_pairs_of_items_with_one_large_basket_and_one_common_item(spark):
    bought = [(d, i) for d in range(60) for i in {1, d % 7 + 2, d % 5 + 20}] + [(100, i) for i in range(1, 400)] + [(101, 5)]
    returned = [(200, 1, 1), (200, 2, 1)]
    lines = spark.createDataFrame([(d, i, 0) for d, i in [*bought, *bought[:50]]] + returned, "document_id long, item_id long, is_return int")
    items, pairs, by = Counter(i for _, i in bought), Counter(), {}
    for d, i in bought:
        by.setdefault(d, set()).add(i)
    for basket in by.values():
        pairs.update(itertools.combinations(sorted(basket), 2))
    for share in ("0.1", "0.001"):
        want = {(a, b, n, items[a], items[b]) for (a, b), n in pairs.items() if n >= D(share) * len(by)}
        found = baskets.basket_affinity(lines, share).collect()
        assert {tuple(r)[:5] for r in found} == want and len(found) == len(want)
    pair = next(r for r in found if (r.item_a, r.item_b) == (1, 2))
    assert pair.confidence_ba == pair.baskets / items[2] and pair.lift == pytest.approx(pair.baskets * len(by) / (items[1] * items[2]))


def test_names_match_in_any_case_but_not_across_other_spaces(spark):
    items = raw(spark, "pos_items", [(1, " Crème  BRÛLÉE", None, None, None), (2, "milk", None, None, None), (3, "MILK ", None, None, None), (4, " ", None, None, None), (5, "a b", None, None, None)])
    lines = [(9, None, "crème\tbrûlée\r\n"), (9, 77, "Milk"), (9, None, "A B"), (9, None, "A B"), (9, None, "  "), (9, None, None), (9, 1, "milk"), (9, None, "crème brûlée")]
    found = matching.recover_line_items(raw(spark, "documentlines", [(*x, D("1"), None) for x in lines * 2]), items)
    want = [(lines[0], 1, 1), (lines[1], 2, None), (lines[2], 0, None), (lines[3], 1, 5), *((x, 0, None) for x in (lines[4], lines[5], lines[7]))]
    assert Counter((tuple(r)[:3], r.matches, r.recovered_item_id) for r in found.collect()) == Counter(dict.fromkeys(want, 2))


def test_till_closing_keeps_all_money(spark):
    header = lambda i, total, sequence: (i, dt.date(2024, 1, 5), D(total), sequence)
    docs = spark.createDataFrame([header(1, "9.00", 1), header(1, "8.00", 2), header(2, "1.00", 3)], "document_id long, receipt_date date, total_amount_inc_vat decimal(18,2), source_sequence long")
    branch = raw(spark, "documents_continue", [(1, 4, None), (1, 4, None)])
    money = raw(spark, "receiptlines_continue", [(1, 1, D("5")), (1, 1, D("5")), (1, None, D("-2")), (None, 3, D("7")), (99, 6, D("1")), (99, 2, None)])
    found = {r.store_id: r for r in branches.till_closing(docs, branch, money).filter("sale_date IS NOT NULL").collect()}
    assert (found[4].receipts, found[4].receipts_total, found[4].cash_amount, found[4].other_amount, found[4].difference) == (1, 9, 10, -2, 1)
    assert (found[None].unpaid_receipts, found[None].difference) == (1, 1)
    lost = branches.till_closing(docs, branch, money).filter("sale_date IS NULL").collect()
    assert [(r.receipts, r.credit_amount, r.other_amount, r.difference) for r in lost] == [(0, 7, 1, -8)]


def test_return_forecast_beats_the_constant_share_and_ignores_the_future(spark):
    receipts = Models(spark, os.path.join(data_root(), "sf0.1")).shopper_receipts.select("member_id", "receipt_date").persist()
    cutoff = receipts.agg(F.max("receipt_date")).first()[0] - dt.timedelta(days=60)
    chance = {r.member_id: r.return_probability for r in returning.member_return_forecast(receipts).collect()}
    later = {r.member_id for r in receipts.filter(F.col("receipt_date") > F.lit(cutoff)).select("member_id").distinct().collect()}
    share = len(later & {*chance}) / len(chance)
    error = sum((p - (m in later)) ** 2 for m, p in chance.items()) / len(chance)
    assert len(chance) > 500 and error <= 0.9 * share * (1 - share)
    past = receipts.filter(F.col("receipt_date") <= F.lit(cutoff))
    again = {r.member_id: r.return_probability for r in returning.member_return_forecast(past, cutoff).collect()}
    assert again == pytest.approx(chance)


def test_return_forecast_without_examples(spark):
    rows = [(1, dt.date(2024, 5, 1)), (2, dt.date(2024, 5, 2))]
    receipts = spark.createDataFrame(rows, "member_id long, receipt_date date")
    assert sorted(map(tuple, returning.member_return_forecast(receipts, "2024-05-02").collect())) == [(1, 0.5), (2, 0.5)]
    assert returning.member_return_forecast(receipts.limit(0)).count() == 0


def test_profile_and_join_keys_match_plain_python(spark):
    tables = {
        "orders": [(1, 7, " \n"), (1, 7, " \n"), (2, 7, "x"), (3, 8, "X"), (4, None, None), (5, 99, "x")] + [(k, 8, "") for k in range(6, 40)],
        "people": [(7, "a"), (8, "b"), (9, "c"), (10, "d")],
        "nobody": [],
    }
    schemas = {"orders": "id long, person int, note string", "people": "number long, name string", "nobody": "id long, name string"}
    frames = {t: spark.createDataFrame(rows, schemas[t]) for t, rows in tables.items()}
    want = set()
    for table, rows in tables.items():
        for place, column in enumerate(frames[table].columns):
            values = [r[place] for r in rows]
            counts = Counter(v for v in values if v is not None)
            blanks = sum(v is not None and not v.strip(" \t\r\n") for v in values) if column in ("note", "name") else None
            want.add((table, column, len(rows), values.count(None), blanks, len(counts), max(counts.values(), default=0)))
    assert {tuple(r) for r in profiling.profile_tables(frames).collect()} == want
    # 38 of 39 rows with a person hold one that exists; the few numbers of people match order ids by chance
    chance = ("people", "number", "orders", "id", 4, 4, 4 / 39)
    assert {tuple(r) for r in profiling.join_keys(frames).collect()} == {("orders", "person", "people", "number", 39, 38, 0.5), chance}
    assert [tuple(r) for r in profiling.join_keys(frames, matched="0.98").collect()] == [chance]


def test_receipt_ids_refer_to_receipts(spark, sf001):
    found = {(r.table_name, r.column_name, r.key_table, r.key_column) for r in jobs.discover_join_keys(spark, sf001).collect()}
    assert {("documentlines", "document_id", "pos_documents", "document_id"), ("deliveries", "item_id", "pos_items", "item_id")} <= found
