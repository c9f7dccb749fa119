"""Data discovery: what the columns of some tables hold, and which refer to which keys."""

from __future__ import annotations

import functools
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _union(frames: list[DataFrame]) -> DataFrame:
    return functools.reduce(DataFrame.unionByName, frames)


def _named(name: str, column: str) -> list[Column]:
    return [F.lit(name).alias("table_name"), F.lit(column).alias("column_name")]


def _value(field: T.StructField) -> Column:
    """A text that tells the different values of a column apart."""
    column = F.col(f"`{field.name}`")
    return F.hex(column) if isinstance(field.dataType, T.BinaryType) else column.cast("string")


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, nulls, blanks, distinct values and the rows of the most frequent value, per table and column.

    Equal values are counted before they are shuffled, so a value on most of
    the rows is one row of each task.  A column of an empty table has a row too.
    """
    counted, names = [], []
    for name, df in tables.items():
        cells = F.array(*(F.struct(*_named(name, f.name), _value(f).alias("value"), F.lit(1).cast("bigint").alias("n")) for f in df.schema))
        names += [(name, f.name, isinstance(f.dataType, T.StringType)) for f in df.schema]
        counted.append(df.select(F.inline(cells)))
    values = _union(counted).groupBy("table_name", "column_name", "value").agg(F.sum("n").alias("n"))
    known, blank = F.col("value").isNotNull(), F.col("value").rlike(r"\A[ \t\r\n]*\z")
    columns = values.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(~known, F.col("n"))).alias("null_count"), F.sum(F.when(blank, F.col("n"))).alias("blank_count"),
        F.count("value").alias("distinct_count"), F.max(F.when(known, F.col("n"))).alias("top_count"),
    )
    listed = values.sparkSession.createDataFrame(names, "table_name string, column_name string, is_text boolean")
    count = lambda c: F.coalesce(c, F.lit(0).cast("bigint"))
    return listed.join(columns, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", count("row_count").alias("row_count"), count("null_count").alias("null_count"),
        F.when(F.col("is_text"), count("blank_count")).alias("blank_count"),
        count("distinct_count").alias("distinct_count"), count("top_count").alias("top_count"),
    )


def join_keys(tables: dict[str, DataFrame], unique: str = "0.9", matched: str = "0.95") -> DataFrame:
    """References between whole-number columns: each column with every key of another table that holds its values.

    A column is a key if it has at least ``unique`` times as many values as
    the table has different rows with one.  It refers to a key if at least
    ``matched`` of its rows hold a value of it.  ``key_coverage`` is the share of
    the key's values that occur in the column, which tells references from
    small codes that match by chance.

    Values are counted per column first, and a frequent value then is one row.
    Columns that hold a value learn of each other by a window over it, without
    a join.  Different rows are told apart by two hashes of all their columns.
    """
    names, values, different = [], [], []
    for name, df in tables.items():
        whole = [f.name for f in df.schema if isinstance(f.dataType, (T.IntegerType, T.LongType))]
        if not whole:
            continue
        places = {len(names) + i: F.col(f"`{c}`") for i, c in enumerate(whole)}
        names += [(place, name, c) for place, c in zip(places, whole)]
        cells = F.array(*(F.struct(F.lit(place).alias("place"), c.cast("bigint").alias("value")) for place, c in places.items()))
        values.append(df.select(F.inline(cells)).filter("value IS NOT NULL"))
        cols = [F.col(f"`{c}`") for c in df.columns]
        cols += [c.isNull() for c in cols]
        rows = df.select(F.xxhash64(*cols).alias("long"), F.hash(*cols).alias("short"), *(c.isNotNull().alias(f"has_{p}") for p, c in places.items())).distinct()
        counts = F.array(*(F.struct(F.lit(p).alias("key"), F.count_if(f"has_{p}").alias("key_rows")) for p in places))
        different.append(rows.agg(counts.alias("counts")).select(F.inline("counts")))
    counted = _union(values).groupBy("place", "value").agg(F.count("*").alias("n"))
    holders = F.sort_array(F.collect_set("place").over(Window.partitionBy("value")))
    alike = counted.select("place", "n", holders.alias("holders")).groupBy("place", "holders").agg(F.sum("n").alias("n"), F.count("*").alias("values"))
    pairs = alike.select("place", "n", "values", F.explode("holders").alias("key")).groupBy("place", "key").agg(
        F.sum("n").alias("matched_rows"), F.sum("values").alias("common")
    )
    # a column paired with itself has its own totals
    own = lambda total, column: F.max(F.when(F.col("place") == F.col("key"), F.col(total))).over(Window.partitionBy(column))
    sized = pairs.withColumns({"value_rows": own("matched_rows", "place"), "key_values": own("common", "key")}).join(_union(different), "key")
    found = sized.filter(
        (F.col("key_values") >= F.lit(Decimal(unique)) * F.col("key_rows")) & (F.col("matched_rows") >= F.lit(Decimal(matched)) * F.col("value_rows"))
    )
    listed = counted.sparkSession.createDataFrame(names, "place int, table_name string, column_name string")
    keys = listed.toDF("key", "key_table", "key_column")
    return found.join(F.broadcast(listed), "place").join(F.broadcast(keys), "key").filter("table_name != key_table").select(
        "table_name", "column_name", "key_table", "key_column", "value_rows", "matched_rows", (F.col("common") / F.col("key_values")).alias("key_coverage")
    )
