"""Product and employee dimensions with hashed surrogate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstack.operators.sales import category_names


def product_dimension(items: DataFrame, item_types: DataFrame) -> DataFrame:
    """One row per staged catalogue item, keyed by the MD5 of its id, with a category name."""
    names = category_names(item_types).select(
        "item_type_id", F.col("item_type_name").alias("category_name")
    )
    return items.join(F.broadcast(names), "item_type_id", "left").select(
        F.md5(F.col("item_id").cast("string")).alias("product_key"),
        "item_id",
        "item_name",
        "category_name",
    )


def employee_dimension(employees: DataFrame, attendance: DataFrame) -> DataFrame:
    """Every employee of the staff list or the punches, with the smallest non-null name."""
    people = employees.select("employee_id", "employee_name").unionByName(
        attendance.select("employee_id", "employee_name")
    )
    return (
        people.groupBy("employee_id")
        .agg(F.min("employee_name").alias("employee_name"))
        .select(
            F.md5(F.col("employee_id").cast("string")).alias("employee_key"),
            "employee_id",
            "employee_name",
        )
    )
