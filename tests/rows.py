"""Small raw tables built by the tests; every row here is made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from tillstack.sources.tables import RAW_SCHEMAS


def raw(spark, table, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS[table])


def day(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def sales_tables(spark):
    """Five receipts: split payment, return printed after midnight, excluded payment,
    missing print time with a null item, and a receipt with no payment."""
    docs = raw(spark, "pos_documents", [
        (1, day("2024-01-05"), 37800, 1, D("30.00"), 7),
        (2, day("2024-01-05"), 90000, 2, D("-10.00"), 8),
        (3, day("2024-01-05"), 100, 1, D("5.00"), 9),
        (4, day("2024-01-06"), None, 1, D("9.00"), 10),
        (5, day("2024-01-06"), 100, 1, D("4.00"), 11),
        (None, day("2024-01-06"), 100, 1, D("4.00"), 12),
    ])
    lines = raw(spark, "documentlines", [
        (1, 2, "Milk", D("1"), D("10.50")),
        (1, 2, "Milk", D("1"), D("10.50")),
        (1, 3, "Bread", D("2"), D("9.00")),
        (2, 3, "Bread", D("-1"), D("-10.00")),
        (3, 2, "Milk", D("1"), D("5.00")),
        (4, 2, "Milk", D("1"), D("8.00")),
        (4, None, "generic", D("1"), D("1.00")),
        (5, 2, "Milk", D("1"), D("4.00")),
        (None, 2, "Milk", D("1"), D("4.00")),
        (99, 2, "Milk", D("1"), D("4.00")),
    ])
    pays = raw(spark, "receiptlines", [
        (1, 1, None, "1"),
        (1, 3, 4, ""),
        (2, 1, None, "1"),
        (3, 1, None, "2"),
        (4, 3, 2, None),
    ])
    cards = raw(spark, "creditcardstypes", [(2, "Visa "), (4, "Isracard")])
    return docs, lines, pays, cards


def punches(spark):
    """Punch histories for the pairing rules, as the punch table keeps them."""
    rows = [
        (1, "Ann", 1, "2024-01-05 08:00:00", 1),
        (1, "Ann", 2, "2024-01-05 16:30:59", 2),
        (2, "Ben", 91, "2024-01-05 22:00:00", 3),
        (2, "Ben", 2, "2024-01-06 06:00:00", 4),
        (3, "Cy", 1, "2024-01-05 08:00:00", 5),
        (3, "Cy", 1, "2024-01-05 09:00:00", 6),
        (3, "Cy", 5, "2024-01-05 10:00:00", 7),
        (3, "Cy", 2, "2024-01-05 12:00:00", 8),
        (3, "Cy", 2, "2024-01-05 13:00:00", 9),
        (4, "Dee", 1, "2024-01-01 00:00:00", 10),
        (4, "Dee", 2, "2024-01-06 03:00:00", 11),
        (5, "Eve", 1, "2024-01-05 08:00:00", 12),
        (6, "Fay", 1, "2024-01-05 08:00:00", 13),
        (6, "Fay", 2, "2024-01-05 08:00:00", 14),
        (None, None, 1, "2024-01-05 08:00:00", 15),
        (None, None, 2, "2024-01-05 09:00:00", 16),
    ]
    return raw(spark, "fact_attendance_event", [(e, n, c, day(t), s) for e, n, c, t, s in rows])
