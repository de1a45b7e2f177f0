"""Fraud scoring of card payments: credential, amount, location and velocity signals.

Velocity compares a card's spending in the three days before a payment with
the thirty days before that, from the card ledger. Per-payment look-backs are
range-framed window sums over one card's rows ordered by event time in
microseconds, so the ledger is read once and no pairs are materialised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.config import DEFAULT_FRAUD, MICROS_PER_DAY, FraudSettings
from ledgerflow.functions import rules


def _micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def history_sums_at(ledger: DataFrame, as_of, settings: FraudSettings = DEFAULT_FRAUD) -> DataFrame:
    """Per card: ``recent`` (after as_of - 3d, no upper bound) and ``baseline`` ([as_of - 33d, as_of - 3d])."""
    cut_recent = F.lit(as_of) - F.make_dt_interval(F.lit(settings.recent_days))
    cut_base = F.lit(as_of) - F.make_dt_interval(F.lit(settings.baseline_days))
    ts = F.col("time_stamp")
    return (ledger.where(F.col("card_num").isNotNull())
            .groupBy("card_num")
            .agg(F.sum(F.when(ts > cut_recent, F.col("transfer_value"))).cast("decimal(28,2)").alias("recent"),
                 F.sum(F.when((ts >= cut_base) & (ts <= cut_recent), F.col("transfer_value")))
                 .cast("decimal(28,2)").alias("baseline")))


def trailing_spend(payments: DataFrame, ledger: DataFrame, settings: FraudSettings = DEFAULT_FRAUD) -> DataFrame:
    """For each payment (``msg_id, card_num, time_stamp``), the ledger's recent and baseline spend at its time.

    recent: ledger rows of the card with ``time_stamp > t - 3d`` (rows after t count too);
    baseline: ``t - 33d <= time_stamp <= t - 3d``. Any status; null amounts ignored; empty sums null.
    Payments and ledger rows are unioned and summed with range frames per card.
    """
    probes = (payments.where(F.col("card_num").isNotNull() & F.col("time_stamp").isNotNull())
              .select("msg_id", "card_num", _micros(F.col("time_stamp")).alias("t"),
                      F.lit(None).cast("decimal(18,2)").alias("v")))
    hist = (ledger.where(F.col("card_num").isNotNull() & F.col("time_stamp").isNotNull())
            .select(F.lit(None).cast("long").alias("msg_id"), "card_num",
                    _micros(F.col("time_stamp")).alias("t"), F.col("transfer_value").alias("v")))
    both = probes.unionByName(hist)
    sums = look_back_sums(both, "card_num", "t", "v", "msg_id", settings)
    return sums.select("msg_id", "card_num", "recent", "baseline")


def look_back_sums(df: DataFrame, key: str, t: str, v: str, row_id: str, settings: FraudSettings = DEFAULT_FRAUD,
                   exclude_self: bool = False) -> DataFrame:
    """Add ``recent`` (rows of the key with time > t - 3d) and ``baseline`` (t - 33d <= time <= t - 3d).

    Both are differences of prefix sums ``S(x)`` = amounts of the key with time <= x, taken at
    x = t - 3d and x = t - 33d - 1us, and of the key's total. A prefix sum is split in two
    levels so that a very busy key is spread over its days: the sum of whole earlier days
    (a running sum over one small row per key and day) plus the running sum within x's day.
    Rows with a null amount count as no row; sums over no amount are null.
    ``row_id`` identifies the rows that get sums and are returned (unique where non-null; rows
    with a null ``row_id`` only contribute history). ``exclude_self`` removes the row's own amount from ``recent``.
    """
    d3 = settings.recent_days * MICROS_PER_DAY
    d33 = settings.baseline_days * MICROS_PER_DAY
    rows = df.withColumn("__row", F.col(row_id))
    hist = rows.where(F.col(v).isNotNull()).select(
        F.col(key).alias("__k"), F.col(t).alias("__x"), F.col(v).alias("__v"), F.lit(0).alias("__probe"),
        F.lit(None).cast("long").alias("__row"), F.lit(0).alias("__which"))
    points = rows.where(F.col("__row").isNotNull()).select(F.col(key).alias("__k"), "__row",
                                                           F.col(t).alias("__t")).select(
        "__k", "__row", F.explode(F.array(
            F.struct(F.lit(1).alias("which"), (F.col("__t") - F.lit(d3)).alias("x")),
            F.struct(F.lit(2).alias("which"), (F.col("__t") - F.lit(d33 + 1)).alias("x")))).alias("__p"))
    probes = points.select("__k", F.col("__p.x").alias("__x"), F.lit(None).cast(df.schema[v].dataType).alias("__v"),
                           F.lit(1).alias("__probe"), "__row", F.col("__p.which").alias("__which"))
    both = hist.unionByName(probes).withColumn("__day", F.floor(F.col("__x") / F.lit(MICROS_PER_DAY)))
    zero = F.lit(0)
    # Within one (key, day): amounts up to and including x (history sorts before a probe at the same time).
    w_in = (Window.partitionBy("__k", "__day").orderBy("__x", "__probe")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    within = (both.withColumn("__s_in", F.coalesce(F.sum("__v").over(w_in), zero))
                  .withColumn("__n_in", F.count("__v").over(w_in))
                  .where(F.col("__probe") == 1))
    # Whole days before x's day: one row per (key, day), cumulated per key.
    days = both.groupBy("__k", "__day").agg(F.coalesce(F.sum("__v"), zero).alias("__s_day"),
                                              F.count("__v").alias("__n_day"))
    w_days = Window.partitionBy("__k").orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("__k", "__day", F.coalesce(F.sum("__s_day").over(w_days), zero).alias("__s_before"),
                       F.coalesce(F.sum("__n_day").over(w_days), zero).alias("__n_before"))
    totals = hist.groupBy("__k").agg(F.sum("__v").alias("__s_all"), F.count("__v").alias("__n_all"))
    prefix = (within.join(days, ["__k", "__day"])
              .select("__row", "__which", (F.col("__s_before") + F.col("__s_in")).alias("__s"),
                      (F.col("__n_before") + F.col("__n_in")).alias("__n")))
    wide = (prefix.groupBy("__row")
            .agg(F.max(F.when(F.col("__which") == 1, F.col("__s"))).alias("__s3"),
                 F.max(F.when(F.col("__which") == 1, F.col("__n"))).alias("__n3"),
                 F.max(F.when(F.col("__which") == 2, F.col("__s"))).alias("__s33"),
                 F.max(F.when(F.col("__which") == 2, F.col("__n"))).alias("__n33")))
    out = (rows.where(F.col("__row").isNotNull()).join(wide, "__row", "left")
               .join(totals.withColumnRenamed("__k", key), key, "left"))
    own_sum = F.coalesce(F.col(v), zero) if exclude_self else zero
    own_n = F.col(v).isNotNull().cast("long") if exclude_self else zero
    s_all, n_all = F.coalesce(F.col("__s_all"), zero), F.coalesce(F.col("__n_all"), zero)
    s3, n3 = F.coalesce(F.col("__s3"), zero), F.coalesce(F.col("__n3"), zero)
    s33, n33 = F.coalesce(F.col("__s33"), zero), F.coalesce(F.col("__n33"), zero)
    n_recent = n_all - n3 - own_n
    n_base = n3 - n33
    return (out.withColumn("recent", F.when(n_recent > 0, s_all - s3 - own_sum).cast("decimal(28,2)"))
               .withColumn("baseline", F.when(n_base > 0, s3 - s33).cast("decimal(28,2)"))
               .drop("__row", "__s3", "__n3", "__s33", "__n33", "__s_all", "__n_all"))


def history_in_range(payments: DataFrame, ledger: DataFrame, settings: FraudSettings = DEFAULT_FRAUD) -> DataFrame:
    """Pairs (payment, ledger row of the same card with ``time_stamp >= t - 33d``).

    The join is an equi-join on (card, day): each payment is expanded to those days from
    ``t - 33d`` on at which its card has ledger rows, so a busy card's work is spread over its
    days and a wrong date far off adds no rows.
    """
    hist = (ledger.where(F.col("card_num").isNotNull() & F.col("time_stamp").isNotNull())
            .select(F.col("id").alias("history_id"), "card_num", F.col("time_stamp").alias("h_ts"),
                    "transfer_value", F.to_date("time_stamp").alias("day")))
    start = F.col("time_stamp") - F.make_dt_interval(F.lit(settings.baseline_days))
    probes = (payments.where(F.col("card_num").isNotNull() & F.col("time_stamp").isNotNull())
              .select("msg_id", "card_num", "time_stamp")
              .join(hist.select("card_num", "day").distinct(), "card_num")
              .where(F.col("day") >= F.to_date(start)))
    cut_recent = F.col("time_stamp") - F.make_dt_interval(F.lit(settings.recent_days))
    return (probes.join(hist, ["card_num", "day"])
            .where(F.col("h_ts") >= start)
            .select("msg_id", "history_id", F.col("h_ts").alias("time_stamp"), "transfer_value",
                    (F.col("h_ts") > cut_recent).alias("in_recent")))


def cvc_signal(cvc1: Column, cvc2: Column, s: FraudSettings = DEFAULT_FRAUD) -> Column:
    """``w_cvc`` when no card code is supplied at all."""
    return F.when(~rules.supplied(cvc1) & ~rules.supplied(cvc2), F.lit(s.w_cvc)).otherwise(F.lit(0.0))


def amount_signal(amount: Column, available: Column, s: FraudSettings = DEFAULT_FRAUD) -> Column:
    """``w_amount * amount / available`` in doubles; 0 when available is exactly 0."""
    a = amount.cast("double")
    f = available.cast("double")
    return (F.when(amount.isNull() | available.isNull(), F.lit(None).cast("double"))
             .when(available == 0, F.lit(0.0))
             .otherwise(F.lit(s.w_amount) * a / f))


def location_signal(location: Column, s: FraudSettings = DEFAULT_FRAUD) -> Column:
    """0 at home (exactly 'US'); ``w_location`` elsewhere, null included."""
    return F.when(location.eqNullSafe(F.lit(s.home_location)), F.lit(0.0)).otherwise(F.lit(s.w_location))


def velocity_signal(recent: Column, baseline: Column, s: FraudSettings = DEFAULT_FRAUD) -> Column:
    """0 below the recent floor; half weight on thin history; else ``(10 * recent / baseline - 1) * w``."""
    r = recent.cast("double")
    b = baseline.cast("double")
    return (F.when(recent.isNull() | (recent < s.recent_floor), F.lit(0.0))
             .when(baseline.isNull() | (baseline < s.baseline_floor), F.lit(s.thin_history_factor * s.w_velocity))
             .otherwise((F.lit(s.span_ratio) * r / b - F.lit(1.0)) * F.lit(s.w_velocity)))


def sampled(msg_id: Column, s: FraudSettings = DEFAULT_FRAUD) -> Column:
    """The fixed one-in-ten sample: ``msg_id mod 10 = 0``."""
    return F.pmod(msg_id, F.lit(s.sample_modulus)) == 0


def gated(base: Column, is_sampled: Column, s: FraudSettings = DEFAULT_FRAUD) -> Column:
    """Velocity counts when the base score exceeds the velocity threshold, or on the sample."""
    return F.coalesce(base > F.lit(s.threshold_velocity), F.lit(False)) | is_sampled


def base_columns(df: DataFrame, s: FraudSettings = DEFAULT_FRAUD) -> DataFrame:
    """Add cvc, amount, location_sig, their sum base, sampled and gated (whether velocity counts)."""
    out = (df.withColumn("cvc", cvc_signal(F.col("cvc1"), F.col("cvc2"), s))
             .withColumn("amount", amount_signal(F.col("transfer_value"), F.col("available"), s))
             .withColumn("location_sig", location_signal(F.col("location"), s))
             .withColumn("base", F.col("cvc") + F.col("amount") + F.col("location_sig"))
             .withColumn("sampled", sampled(F.col("msg_id"), s)))
    return out.withColumn("gated", gated(F.col("base"), F.col("sampled"), s))


def score_columns(df: DataFrame, s: FraudSettings = DEFAULT_FRAUD) -> DataFrame:
    """Add cvc, amount, location, velocity (gated), base, sampled, gated, score and fraud.

    Expects ``msg_id, cvc1, cvc2, transfer_value, available, location, recent, baseline``.
    """
    out = base_columns(df, s).withColumn("velocity_raw", velocity_signal(F.col("recent"), F.col("baseline"), s))
    out = out.withColumn("velocity", F.when(F.col("gated"), F.col("velocity_raw")).otherwise(F.lit(0.0)))
    out = out.withColumn("score", F.col("base") + F.col("velocity"))
    return out.withColumn("fraud", F.col("score") > F.lit(s.threshold_fraud))
