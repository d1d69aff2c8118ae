"""The indicator board replayed at the same local time on many days, in one plan.

A board at instant A reads four windows: today [local midnight, A], the
month [first of the month, A], the last hour and, for withdrawals, the last
30 days and 24 hours. Instead of one plan per day, every input row is routed
to the snapshots whose windows contain it, through an equi-join with the
snapshot grid (one row per requested day, broadcast: its size is the
request, not the data):

* created-time measures are first summed per (merchant, local day), split at
  the snapshot's time of day; month totals add whole earlier days of the
  month to the snapshot day's part, so only per-day aggregates fan out;
* the last-hour throughput and the trailing 24 h sums touch at most three
  candidate days per row;
* the 30-day baseline sums withdrawals once per (merchant, grain, bucket) and
  brings a merchant's buckets together, so what fans out is not shuffled;
  buckets lying wholly inside a snapshot's window fan out to it as they
  are, and only the two partial buckets at each window's ends are
  recomputed from the rows that fall inside.

Wall-clock windows are compared in local time, which is exact in zones
without daylight-saving folds inside the history (such as the default zone).
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysight.functions.time import (
    DEFAULT_TZ,
    at_local_time,
    local_date,
    half_day_wall,
    local_days,
    local_midnight,
    local_trunc,
    local_wall,
    trunc_wall,
    ts,
)
from paysight.operators.common import FAIL, FEE, PAID, PIX_METHODS, PIXOUT, merchant_names, ratio, unique_payments
from paysight.operators.withdrawals import BASELINE_MEASURES, GRAINS, RECENT_MEASURES, THIRTY_DAYS

ONE_HOUR = timedelta(hours=1)


def _bucket_start(wall: datetime, grain: str) -> datetime:
    if grain == "1h":
        return wall.replace(minute=0, second=0, microsecond=0)
    if grain == "12h":
        return wall.replace(hour=0 if wall.hour < 12 else 12, minute=0, second=0, microsecond=0)
    return wall.replace(hour=0, minute=0, second=0, microsecond=0)


def _bucket_keys(wall: str) -> Column:
    return F.array(
        F.struct(F.lit("1h").alias("grain"), trunc_wall("hour", wall).alias("b")),
        F.struct(F.lit("12h").alias("grain"), half_day_wall(wall).alias("b")),
        F.struct(F.lit("1d").alias("grain"), trunc_wall("day", wall).alias("b")),
    )


def _bucket_end(b: Column, grain: Column) -> Column:
    return (
        F.when(grain == "1h", b + F.expr("INTERVAL 1 HOUR"))
        .when(grain == "12h", b + F.expr("INTERVAL 12 HOURS"))
        .otherwise(b + F.expr("INTERVAL 1 DAY"))
    )


def indicator_board_daily_snapshots(
    payments: DataFrame,
    merchants: DataFrame,
    tz: str = DEFAULT_TZ,
    wall_time: time = time(17, 30),
    days: list[date] | None = None,
    first: date = date(2024, 1, 1),
    last: date = date(2024, 2, 14),
) -> DataFrame:
    """The indicator board at ``wall_time`` local on every requested day, with a leading day column."""
    spark = payments.sparkSession
    days = sorted(days or local_days(first, last))
    grid_rows = []
    edge_rows = []
    for d in days:
        a = at_local_time(d, wall_time, tz)
        s = a - THIRTY_DAYS
        a_wall = a.astimezone(_zone(tz)).replace(tzinfo=None)
        s_wall = s.astimezone(_zone(tz)).replace(tzinfo=None)
        grid_rows.append((d, a, local_midnight(d, tz), local_midnight(d.replace(day=1), tz), s, a_wall, s_wall))
        for g in GRAINS:
            first_b = _bucket_start(s_wall, g)
            if first_b != s_wall:
                edge_rows.append((d, g, first_b))
            edge_rows.append((d, g, _bucket_start(a_wall, g)))
    grid = spark.createDataFrame(
        grid_rows,
        "snap_day date, as_of timestamp, day_start timestamp, month_start timestamp, "
        "window_start timestamp, as_of_wall timestamp_ntz, window_start_wall timestamp_ntz",
    )
    edges = spark.createDataFrame(edge_rows, "snap_day date, grain string, b timestamp_ntz")
    g = F.broadcast(grid)

    hi = max(r[1] for r in grid_rows)
    lo_created = min(min(r[3] for r in grid_rows), min(r[1] for r in grid_rows) - ONE_HOUR)
    lo_final = min(r[4] for r in grid_rows)
    relevant = ((F.col("created_at") >= ts(lo_created)) & (F.col("created_at") <= ts(hi))) | (
        (F.col("status") == PAID)
        & (F.col("method") == PIXOUT)
        & (F.col("finalized_at") >= ts(lo_final))
        & (F.col("finalized_at") <= ts(hi))
    )
    # Each branch de-duplicates its own minimal projection (copies agree in every column).
    rows = payments.where(relevant)
    created = rows.where((F.col("created_at") >= ts(lo_created)) & (F.col("created_at") <= ts(hi)))
    activity = _activity(created, g, tz)
    throughput = _throughput(created, g, tz)
    w = unique_payments(
        rows.where(
            (F.col("status") == PAID)
            & (F.col("method") == PIXOUT)
            & (F.col("finalized_at") >= ts(lo_final))
            & (F.col("finalized_at") <= ts(hi))
        ).select("payment_id", "merchant_id", "amount", "finalized_at")
    )
    baseline = _baseline(w, g, F.broadcast(edges), tz)
    recent = _recent(w, g, tz)

    has_fee = F.col("fee_rows_today") > 0
    board = (
        activity.join(throughput, ["snap_day", "merchant_id"], "left")
        .join(baseline, ["snap_day", "merchant_id"], "left")
        .join(recent, ["snap_day", "merchant_id"], "left")
        .join(merchant_names(merchants), "merchant_id")
    )
    return board.select(
        F.col("snap_day").alias("day"),
        "merchant_id",
        "merchant",
        F.when(has_fee, F.coalesce(F.col("fee_today"), F.lit(0))).cast("decimal(28,2)").alias("daily_revenue"),
        F.when(has_fee, F.coalesce(F.col("pix_rate"), F.lit(0.0))).alias("pix_per_minute"),
        F.when(has_fee, F.col("pix_today")).cast("bigint").alias("pix_count"),
        F.when(F.col("fee_rows_month") > 0, F.col("fee_month")).cast("decimal(28,2)").alias("monthly_revenue"),
        F.when(F.col("rows_today") > 0, ratio(F.col("paid_today"), F.col("rows_today"))).alias("conversion_rate"),
        F.when(F.col("rows_today") > 0, ratio(F.col("fail_today"), F.col("rows_today"))).alias("failure_rate"),
        *BASELINE_MEASURES,
        *RECENT_MEASURES,
    )


def _zone(tz: str):
    from zoneinfo import ZoneInfo

    return ZoneInfo(tz)


def _activity(p: DataFrame, g: DataFrame, tz: str) -> DataFrame:
    """Today's and month-to-date measures per (snapshot day, merchant)."""
    fee = (F.col("status") == PAID) & (F.col("method") == FEE)
    pix = (F.col("status") == PAID) & F.col("method").isin(*PIX_METHODS)
    part = F.col("cut").isNotNull() & (F.col("created_at") <= F.col("cut"))
    cut = g.select(F.col("snap_day").alias("day"), F.col("as_of").alias("cut"))
    # Only what the sums read is compared between copies: the payment's day, whether it came before the cut, and what it is.
    rows = unique_payments(
        p.withColumn("day", local_date("created_at", tz))
        .join(cut, "day", "left")
        .where(part | fee)
        .select(
            "payment_id", "merchant_id", "day", part.alias("part"), fee.alias("fee"), pix.alias("pix"),
            (F.col("status") == PAID).alias("paid"), (F.col("status") == FAIL).alias("fail"), F.when(fee, F.col("amount")).alias("amount"),
        )
    )
    per_day = rows.groupBy("merchant_id", "day").agg(
        F.count_if(F.col("fee") & F.col("part")).alias("fee_rows_today"),
        F.sum(F.when(F.col("part"), F.col("amount"))).alias("fee_today"),
        F.count_if(F.col("pix") & F.col("part")).alias("pix_today"),
        F.count_if("part").alias("rows_today"),
        F.count_if(F.col("part") & F.col("paid")).alias("paid_today"),
        F.count_if(F.col("part") & F.col("fail")).alias("fail_today"),
        F.count_if("fee").alias("fee_rows_day"),
        F.sum("amount").alias("fee_day"),
    )
    # A day counts for its own snapshot up to the cut, and with all its fees for those of later days of its month.
    until = F.when(F.col("fee_rows_day") > 0, F.last_day("day")).otherwise(F.col("day"))
    fanned = (
        per_day.repartition("merchant_id")
        .select("*", F.explode(F.sequence("day", until)).alias("snap_day"))
        .join(g.select("snap_day"), "snap_day", "left_semi")
    )
    own = F.col("snap_day") == F.col("day")
    sums = fanned.groupBy("snap_day", "merchant_id").agg(
        *[F.sum(F.when(own, F.col(c)).otherwise(0)).alias(c) for c in ("fee_rows_today", "pix_today", "rows_today", "paid_today", "fail_today")],
        F.sum(F.when(own, F.col("fee_today"))).alias("fee_today"),
        F.sum(F.when(own, F.col("fee_rows_today")).otherwise(F.col("fee_rows_day"))).alias("fee_rows_month"),
        F.sum(F.when(own, F.col("fee_today")).otherwise(F.col("fee_day"))).alias("fee_month"),
    )
    return sums.where((F.col("fee_rows_month") > 0) | (F.col("rows_today") > 0))


def _candidates(col: str, tz: str, ahead: int) -> Column:
    day = local_date(col, tz)
    return F.explode(F.sequence(day, F.date_add(day, ahead))).alias("snap_day")


def _throughput(p: DataFrame, g: DataFrame, tz: str) -> DataFrame:
    """Average paid PIX/PIXOUT payments per active minute in each snapshot's last hour."""
    pix = p.where((F.col("status") == PAID) & F.col("method").isin(*PIX_METHODS)).select(
        "payment_id", "merchant_id", "created_at", _candidates("created_at", tz, 1)
    )
    inside = pix.join(g.select("snap_day", "as_of"), "snap_day").where(
        (F.col("created_at") <= F.col("as_of")) & (F.col("created_at") >= F.col("as_of") - F.expr("INTERVAL 1 HOUR"))
    )
    # Copies are removed last, as few payments fall into these hours.
    return (
        unique_payments(inside.select("payment_id", "snap_day", "merchant_id", "created_at"))
        .groupBy("snap_day", "merchant_id", local_trunc("minute", "created_at", tz).alias("minute"))
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("snap_day", "merchant_id")
        .agg(ratio(F.sum("n"), F.count("n")).alias("pix_rate"))
    )


def _recent(w: DataFrame, g: DataFrame, tz: str) -> DataFrame:
    """Trailing 1/12/24 h withdrawal sums per snapshot."""
    rows = w.select("merchant_id", "amount", "finalized_at", _candidates("finalized_at", tz, 2)).join(
        g.select("snap_day", "as_of"), "snap_day"
    )
    rows = rows.where(
        (F.col("finalized_at") <= F.col("as_of")) & (F.col("finalized_at") >= F.col("as_of") - F.expr("INTERVAL 24 HOURS"))
    )

    def since(hours: int) -> Column:
        return F.col("finalized_at") >= F.col("as_of") - F.expr(f"INTERVAL {hours} HOURS")

    return rows.groupBy("snap_day", "merchant_id").agg(
        F.sum(F.when(since(1), F.col("amount"))).cast("decimal(28,2)").alias("withdrawn_1h"),
        F.sum(F.when(since(12), F.col("amount"))).cast("decimal(28,2)").alias("withdrawn_12h"),
        F.sum("amount").cast("decimal(28,2)").alias("withdrawn_24h"),
    )


def _baseline(w: DataFrame, g: DataFrame, edges: DataFrame, tz: str) -> DataFrame:
    """The twelve 30-day baseline measures per snapshot."""
    keyed = w.select(
        "merchant_id", "amount", "finalized_at", local_wall("finalized_at", tz).alias("wall")
    ).select(
        "merchant_id", "amount", "finalized_at", F.explode(_bucket_keys("wall")).alias("k")
    ).select("merchant_id", "amount", "finalized_at", F.col("k.grain").alias("grain"), F.col("k.b").alias("b"))
    whole = keyed.groupBy("merchant_id", "grain", "b").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("v"))
    bounds = g.select("snap_day", "as_of_wall", "window_start_wall")
    partial = (
        keyed.join(edges, ["grain", "b"])
        .join(g.select("snap_day", "as_of", "window_start"), "snap_day")
        .where((F.col("finalized_at") >= F.col("window_start")) & (F.col("finalized_at") <= F.col("as_of")))
        .groupBy("snap_day", "merchant_id", "grain", "b")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("v"))
    )
    # Partial buckets know their snapshot; whole ones go to each snapshot whose window holds them.
    day = F.to_date("b")
    days = F.when(F.col("part_of").isNotNull(), F.array("part_of")).otherwise(F.sequence(day, F.date_add(day, 32)))
    inside = (F.col("b") >= F.col("window_start_wall")) & (_bucket_end(F.col("b"), F.col("grain")) <= F.col("as_of_wall"))
    buckets = (
        whole.unionByName(partial.withColumnRenamed("snap_day", "part_of"), allowMissingColumns=True)
        .repartition("merchant_id")
        .select("merchant_id", "grain", "b", "n", "v", "part_of", F.explode(days).alias("snap_day"))
        .join(bounds, "snap_day")
        .where(F.col("part_of").isNotNull() | inside)
    )
    measures = []
    for grain in GRAINS:
        on = F.col("grain") == grain
        v = F.when(on, F.col("v"))
        n = F.when(on, F.col("n"))
        measures += [
            ratio(F.sum(v), F.count(v)).alias(f"mean_{grain}_volume"),
            F.stddev_samp(v.cast("double")).alias(f"std_{grain}_volume"),
            ratio(F.sum(n), F.count(n)).alias(f"mean_{grain}_count"),
            F.stddev_samp(n.cast("double")).alias(f"std_{grain}_count"),
        ]
    return buckets.groupBy("snap_day", "merchant_id").agg(*measures)


def _daily_snapshots_sql() -> str:
    from paysight.operators.indicators import board_sql

    parts = [
        f"SELECT DATE '{d.isoformat()}' AS day, b.* FROM ({board_sql(at_local_time(d, time(17, 30)))}) b"
        for d in local_days(date(2024, 1, 1), date(2024, 2, 14))
    ]
    return "\nUNION ALL\n".join(parts)


# The same boards as separate board queries, one per day, stacked.
INDICATOR_BOARD_DAILY_SNAPSHOTS_SQL = _daily_snapshots_sql()
