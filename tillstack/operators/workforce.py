"""Workforce: shift pairing, hours, productivity, staffing and punch reports.

A shift is an IN punch (codes 1 and 91) immediately followed, in the
employee's punch order, by an OUT punch (2 and 92).  Pairing needs each
punch's successor.  A window over one employee's whole history would put a
very active employee in one task, so the history is split by employee and
day: the successor is found inside the day, and the last punch of a day takes
the first punch of the employee's next day with punches, from a one-row-per-
day summary that is small whatever the volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstack.functions.columns import clock_hm, dec, md5_key
from tillstack.operators.staging import IN_CODES, MANUAL_CODES, OUT_CODES

PAIRED_CODES = IN_CODES + OUT_CODES


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _hour_bucket(ts: Column) -> Column:
    """Whole hours since 1970 of a wall-clock timestamp."""
    return F.floor(F.timestamp_diff("SECOND", _epoch(), ts) / 3600)


def _bucket_start(bucket: Column) -> Column:
    return F.timestamp_add("HOUR", bucket, _epoch())


def next_in_order(
    df: DataFrame,
    key: str,
    ts: str,
    seq: str,
    carry: list[str],
) -> DataFrame:
    """Add ``next_<c>`` for each ``carry`` column: the values of the next row of
    the same ``key`` in ``(ts, seq)`` order, null for the last row.

    Rows are windowed per key and calendar day; the last row of a day takes
    the first row of the key's next day from a per-day summary.
    """
    day = "_day"
    d = df.withColumn(day, F.to_date(ts))
    order = [F.col(ts).asc(), F.col(seq).asc()]
    w = Window.partitionBy(key, day).orderBy(*order)
    fields = list(dict.fromkeys([ts, seq, *carry]))
    nxt = d.select(
        "*",
        *[F.lead(c).over(w).alias(f"_in_day_{c}") for c in carry],
        F.lead(F.lit(True)).over(w).alias("_has_next_in_day"),
    )
    firsts = d.groupBy(key, day).agg(F.min(F.struct(*fields)).alias("_first"))
    following = firsts.select(
        key,
        day,
        F.lead("_first").over(Window.partitionBy(key).orderBy(day)).alias("_next_day_first"),
    )
    j = nxt.join(following, [key, day], "left")
    out = j.select(
        *df.columns,
        *[
            F.when(F.col("_has_next_in_day"), F.col(f"_in_day_{c}"))
            .otherwise(F.col(f"_next_day_first.{c}"))
            .alias(f"next_{c}")
            for c in carry
        ],
    )
    return out


SHIFT_COLUMNS = (
    "employee_id",
    "employee_name",
    "shift_date",
    "shift_start_ts",
    "shift_end_ts",
    "shift_start_time",
    "shift_end_time",
    "shift_duration_hhmm",
    "shift_start_hour",
    "shift_end_hour",
    "shift_duration_minutes",
    "shift_duration_hours",
    "start_sequence",
    "end_sequence",
    "is_cross_midnight",
    "is_manual_correction",
)


def work_shifts(punches: DataFrame) -> DataFrame:
    """Pair each employee's IN punch with an immediately following OUT punch.

    ``punches`` has the punch-table columns ``employee_id, employee_name,
    movementtype, attendancedatetime, sourcesequence``.  Unknown codes and
    null employees are dropped before ordering; ties in time are ordered by
    sequence.  IN, IN, OUT pairs the second IN; unpaired punches vanish and a
    shift has no length limit.
    """
    p = punches.filter(
        F.col("employee_id").isNotNull() & F.col("movementtype").isin(*PAIRED_CODES)
    ).select("employee_id", "employee_name", "movementtype", "attendancedatetime", "sourcesequence")
    paired = next_in_order(
        p, "employee_id", "attendancedatetime", "sourcesequence",
        ["movementtype", "attendancedatetime", "sourcesequence"],
    ).filter(F.col("movementtype").isin(*IN_CODES) & F.col("next_movementtype").isin(*OUT_CODES))
    start = F.col("attendancedatetime")
    end = F.col("next_attendancedatetime")
    secs = F.col("_secs")
    return paired.withColumn("_secs", F.timestamp_diff("SECOND", start, end)).select(
        "employee_id",
        "employee_name",
        F.to_date(start).alias("shift_date"),
        start.alias("shift_start_ts"),
        end.alias("shift_end_ts"),
        clock_hm(start).alias("shift_start_time"),
        clock_hm(end).alias("shift_end_time"),
        F.format_string("%02d:%02d", F.floor(secs / 3600), F.floor(secs / 60) % 60).alias("shift_duration_hhmm"),
        F.hour(start).alias("shift_start_hour"),
        F.hour(end).alias("shift_end_hour"),
        F.floor(secs / 60).cast("bigint").alias("shift_duration_minutes"),
        F.round(secs.cast(dec(20, 0)) / F.lit(3600), 2).cast(dec(18, 2)).alias("shift_duration_hours"),
        F.col("sourcesequence").alias("start_sequence"),
        F.col("next_sourcesequence").alias("end_sequence"),
        F.when(F.to_date(start) != F.to_date(end), 1).otherwise(0).alias("is_cross_midnight"),
        F.when(
            F.col("movementtype").isin(*MANUAL_CODES) | F.col("next_movementtype").isin(*MANUAL_CODES), 1
        ).otherwise(0).alias("is_manual_correction"),
    )


def normalized_punches(attendance: DataFrame) -> DataFrame:
    """Clean punches reduced to IN or OUT, one per employee, instant and direction.

    The kept row is the one with the lowest sequence (ties: lowest code); the
    name is the smallest non-null name listed for the employee.  The result
    has the punch-table columns :func:`work_shifts` needs under
    ``employee_id, attendance_datetime, source_sequence``.
    """
    code = F.col("movement_type")
    direction = F.when(code.isin(*IN_CODES), "IN").when(code.isin(*OUT_CODES), "OUT")
    d = attendance.filter(code.isin(*PAIRED_CODES)).select(
        "employee_id", "employee_name", "attendance_datetime", direction.alias("direction"),
        "source_sequence", code.alias("raw_movement_code"),
    )
    agg = d.groupBy("employee_id", "attendance_datetime", "direction").agg(
        F.min(F.struct("source_sequence", "raw_movement_code")).alias("_first"),
        F.min("employee_name").alias("employee_name"),
    )
    return agg.select(
        "employee_id",
        "employee_name",
        "attendance_datetime",
        F.col("direction").alias("movement_type"),
        F.col("_first.raw_movement_code").alias("raw_movement_code"),
        F.col("_first.source_sequence").alias("source_sequence"),
    )


def daily_employee_hours(shifts: DataFrame) -> DataFrame:
    """Hours and shift count per employee and shift start date."""
    return shifts.groupBy("shift_date", "employee_id").agg(
        F.sum("shift_duration_hours").alias("total_shift_hours"),
        F.count("*").alias("shift_count"),
    )


def shift_fact(shifts: DataFrame) -> DataFrame:
    """Shift fact keyed by the MD5 of employee and both punch sequences."""
    return shifts.select(
        md5_key(F.col("employee_id"), F.col("start_sequence"), F.col("end_sequence")).alias("shift_key"),
        "employee_id",
        "shift_date",
        "shift_duration_hours",
    )


def _shift_hours(shifts: DataFrame) -> DataFrame:
    """One row per shift and wall-clock hour bucket it touches (start hour to end hour)."""
    return shifts.withColumn(
        "_bucket",
        F.explode(
            F.sequence(
                _hour_bucket(F.col("shift_start_ts")).cast("bigint"),
                _hour_bucket(F.col("shift_end_ts")).cast("bigint"),
            )
        ),
    )


def _shift_days(shifts: DataFrame) -> DataFrame:
    """One row per shift and calendar day it touches: the part from ``_from`` until before ``_to``."""
    day = F.explode(F.sequence(F.to_date("shift_start_ts"), F.to_date("shift_end_ts")))
    midnight, next_midnight = (F.date_add("_day", n).cast("timestamp_ntz") for n in (0, 1))
    return (
        shifts.withColumn("_day", day)
        .withColumns({"_from": F.greatest("shift_start_ts", midnight), "_to": F.least("shift_end_ts", next_midnight)})
        .filter(F.col("_from") < F.col("_to"))
    )


def employee_productivity(shifts: DataFrame, sales_lines: DataFrame) -> DataFrame:
    """Hours worked and attributed sales per hour, per employee and shift date.

    Each receipt is split equally among all shifts with
    ``start <= receipt_datetime < end``.  Receipts never meet shifts: within
    each day, running totals over the moments at which something is sold or a
    shift starts or ends give the staff on duty and the sum of all shares so
    far.  A shift's sales are the difference of that sum between its end and
    its start.  A day has one row per moment, however many receipts and staff.
    """
    sold = sales_lines.filter(F.col("receipt_datetime").isNotNull()).groupBy(F.col("receipt_datetime").alias("_at")).agg(F.sum("line_total_inc_vat").alias("_amount"))
    parts = _shift_days(shifts.select("employee_id", "shift_date", "shift_start_ts", "shift_end_ts"))
    moment = lambda at, change: F.struct(F.col(at).alias("_at"), F.lit(change).alias("_change"))
    ends = parts.select("employee_id", "shift_date", "_day", F.inline(F.array(moment("_from", 1), moment("_to", -1))))
    changes = ends.groupBy("_day", "_at").agg(F.sum("_change").alias("_change"))
    moments = (
        changes.unionByName(sold.withColumn("_day", F.to_date("_at")), allowMissingColumns=True)
        .groupBy("_day", "_at").agg(F.sum("_change").alias("_change"), F.sum("_amount").alias("_amount"))
    )
    so_far = Window.partitionBy("_day").orderBy("_at")
    share = F.when(F.col("_staff") > 0, F.col("_amount").cast("double") / F.col("_staff"))
    totals = moments.withColumn("_staff", F.sum("_change").over(so_far)).select(
        "_day", "_at", F.coalesce(F.sum(share).over(so_far.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)).alias("_total")
    )
    attributed = ends.join(totals, ["_day", "_at"]).groupBy("employee_id", "shift_date").agg(F.sum(-F.col("_change") * F.col("_total")).alias("attributed"))
    hours = shifts.groupBy("employee_id", "shift_date").agg(F.sum("shift_duration_hours").alias("hours_worked"))
    sales = F.coalesce(F.col("attributed"), F.lit(0.0))
    return hours.join(attributed, ["employee_id", "shift_date"], "left").select(
        "employee_id",
        "shift_date",
        "hours_worked",
        sales.alias("attributed_sales"),
        F.when(F.col("hours_worked") != 0, sales / F.col("hours_worked").cast("double")).alias("sales_per_hour"),
    )


def hourly_staffing(shifts: DataFrame, sales_lines: DataFrame) -> DataFrame:
    """Receipts, sales and distinct staff on duty per calendar date and hour.

    A shift is on duty in hour ``[h, h+1)`` when it starts before the hour
    ends and ends after the hour starts.
    """
    lines = sales_lines.filter(F.col("receipt_datetime").isNotNull())
    traffic = lines.groupBy(
        F.to_date("receipt_datetime").alias("sale_date"), F.hour("receipt_datetime").alias("hour")
    ).agg(
        F.count_distinct("document_id").alias("receipts"),
        F.sum("line_total_inc_vat").alias("sales_amount"),
    )
    sh = _shift_hours(shifts.select("employee_id", "shift_start_ts", "shift_end_ts"))
    hour_start = _bucket_start(F.col("_bucket"))
    on_duty = sh.filter(
        (F.col("shift_start_ts") < F.timestamp_add("HOUR", F.lit(1), hour_start))
        & (F.col("shift_end_ts") > hour_start)
    ).select("employee_id", hour_start.alias("_hour_start"))
    staff = on_duty.groupBy(
        F.to_date("_hour_start").alias("sale_date"), F.hour("_hour_start").alias("hour")
    ).agg(F.count_distinct("employee_id").alias("staff_on_duty"))
    j = traffic.join(staff, ["sale_date", "hour"], "full_outer")
    return j.select(
        "sale_date",
        "hour",
        F.coalesce("receipts", F.lit(0).cast("bigint")).alias("receipts"),
        F.coalesce("sales_amount", F.lit(0).cast(dec(28, 2))).alias("sales_amount"),
        F.coalesce("staff_on_duty", F.lit(0).cast("bigint")).alias("staff_on_duty"),
    )


def shift_overlaps(shifts: DataFrame, zone: str | None = None) -> DataFrame:
    """Shifts that start before an earlier shift of the same employee has ended.

    With ``zone``, start and end are wall-clock times in that zone compared in
    UTC.  The running maximum of earlier ends is computed per employee and
    day, then completed with the maximum end of the employee's earlier days
    from a per-day summary, so no employee's history sits in one task.
    """
    s = shifts.select("employee_id", "start_sequence", "shift_start_ts", "shift_end_ts")
    if zone is not None:
        start = F.convert_timezone(F.lit(zone), F.lit("UTC"), F.col("shift_start_ts"))
        end = F.convert_timezone(F.lit(zone), F.lit("UTC"), F.col("shift_end_ts"))
    else:
        start, end = F.col("shift_start_ts"), F.col("shift_end_ts")
    s = s.withColumns({"_start": start, "_end": end, "_day": F.to_date(start)})
    w_day = Window.partitionBy("employee_id", "_day").orderBy("_start", "start_sequence").rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = s.withColumn("_prior_in_day", F.max(F.struct("_end", "shift_end_ts")).over(w_day))
    per_day = s.groupBy("employee_id", "_day").agg(F.max(F.struct("_end", "shift_end_ts")).alias("_day_max"))
    w_days = Window.partitionBy("employee_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    earlier_days = per_day.select("employee_id", "_day", F.max("_day_max").over(w_days).alias("_prior_days"))
    j = local.join(earlier_days, ["employee_id", "_day"], "left")
    prior = F.greatest(F.col("_prior_in_day"), F.col("_prior_days"))
    j = j.withColumn("_prior", prior).filter(F.col("_start") < F.col("_prior._end"))
    return j.select(
        "employee_id",
        "start_sequence",
        "shift_start_ts",
        "shift_end_ts",
        F.col("_prior.shift_end_ts").alias("overlapping_end"),
        F.floor(F.timestamp_diff("SECOND", F.col("_start"), F.col("_prior._end")) / 60).cast("bigint").alias("overlap_minutes"),
    )


def unpaired_punches(punches: DataFrame, shifts: DataFrame) -> DataFrame:
    """IN and OUT punches that start or end no shift, for payroll follow-up."""
    p = punches.filter(F.col("employee_id").isNotNull() & F.col("movementtype").isin(*PAIRED_CODES))
    used = shifts.select(F.col("start_sequence").alias("sourcesequence")).unionByName(
        shifts.select(F.col("end_sequence").alias("sourcesequence"))
    )
    issue = F.when(F.col("movementtype").isin(*IN_CODES), "in_without_out").otherwise("out_without_in")
    return p.join(used, "sourcesequence", "left_anti").select(
        "sourcesequence", "employee_id", "employee_name", "movementtype", "attendancedatetime", issue.alias("issue")
    )


def employee_hours_report(shifts: DataFrame) -> DataFrame:
    """Monthly hours per employee with shift count, corrections, overnight shifts and the longest shift."""
    return shifts.groupBy("employee_id", F.date_format("shift_date", "yyyy-MM").alias("month")).agg(
        F.min("employee_name").alias("employee_name"),
        F.count("*").alias("shifts"),
        F.sum("shift_duration_hours").alias("total_hours"),
        F.sum("is_manual_correction").cast("bigint").alias("manual_corrections"),
        F.sum("is_cross_midnight").cast("bigint").alias("cross_midnight"),
        F.max("shift_duration_hours").alias("longest_shift_hours"),
    )
