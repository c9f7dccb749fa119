"""Merging receipts into a stored sales fact; every row is made up for the tests."""

import os

from tests.rows import D, day, raw
from tillstack.plans.upsert import merge_sales_fact, read_sales_fact, sales_fact_from, store_sales_fact
from tillstack.sources.tables import RawTables, table_path

#: (receipt, business day, load sequence); each has two equal lines and one payment.
FIRST = [(1, "2024-01-05", 1), (2, "2024-01-20", 2), (3, "2024-02-03", 3), (4, "2024-03-01", 4), (5, None, 5)]


def _save(spark, folder, receipts, amount="5.00"):
    """Write the raw tables; `amount` is the price of every line of receipts loaded after the first ones."""
    price = lambda s: D("3.00") if s <= 5 else D(amount)
    tables = {
        "pos_documents": [(i, d and day(d), 60, 1, 2 * price(s), s) for i, d, s in receipts],
        "documentlines": [(i, 7, "x", D("1"), price(s)) for i, _, s in receipts for _ in range(2)],
        "receiptlines": [(i, 1, None, None) for i in {r[0] for r in receipts}],
    }
    for name, rows in tables.items():
        raw(spark, name, rows).write.mode("overwrite").parquet(table_path(folder, name))
    return RawTables(spark, folder)


def _files(path):
    return {m: sorted(f for f in os.listdir(os.path.join(path, m)) if f.startswith("part-")) for m in os.listdir(path) if "=" in m}


def _rows(df):
    return sorted(map(str, df.collect()))


def test_a_merge_moves_reloaded_receipts_and_leaves_other_months_alone(spark, scratch_dir):
    fact = f"{scratch_dir}/fact"
    store_sales_fact(spark, sales_fact_from(_save(spark, f"{scratch_dir}/a", FIRST)), fact, 5)
    before = _files(fact)
    # receipts 3 and 5 are loaded again with other dates and amounts instead of their old rows; 6 is new
    again = _save(spark, f"{scratch_dir}/b", [*FIRST[:2], FIRST[3], (3, "2024-01-07", 6), (5, "2024-01-08", 7), (6, "2024-04-01", 8)])
    assert merge_sales_fact(spark, again, fact) == 3
    merged = read_sales_fact(spark, fact)
    assert _rows(merged) == _rows(sales_fact_from(again)) and merged.count() == 12
    after = _files(fact)
    assert after["sale_month=2024-03-01"] == before["sale_month=2024-03-01"]
    assert after["sale_month=2024-01-01"] != before["sale_month=2024-01-01"]
    assert merge_sales_fact(spark, again, fact) == 0 and _files(fact) == after


def test_a_receipt_loaded_twice_is_not_counted_twice_over(spark, scratch_dir):
    fact = f"{scratch_dir}/fact"
    store_sales_fact(spark, sales_fact_from(_save(spark, f"{scratch_dir}/a", FIRST)), fact, 5)
    both = _save(spark, f"{scratch_dir}/b", [*FIRST, (4, "2024-02-09", 9)])
    assert merge_sales_fact(spark, both, fact) == 1
    assert _rows(read_sales_fact(spark, fact)) == _rows(sales_fact_from(both))


def test_keys_are_made_where_the_fact_is_stored(spark, scratch_dir):
    rows = sales_fact_from(_save(spark, f"{scratch_dir}/a", FIRST))
    store_sales_fact(spark, rows.drop("sales_key"), f"{scratch_dir}/fact", 5)
    assert _rows(read_sales_fact(spark, f"{scratch_dir}/fact")) == _rows(rows)
