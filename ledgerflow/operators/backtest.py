"""Back-testing the fraud rules on disputed ledger history, and tuning them.

Disputed card payments with an investigation outcome are re-scored with the
deployed rules; the threshold and the signal weights are then chosen from the
confirmed outcomes. All counting is distributed; only a handful of weights or
one chosen threshold reach the driver.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.config import DEFAULT_FRAUD, FraudSettings
from ledgerflow.functions import rules
from ledgerflow.operators import fraud

_log = logging.getLogger(__name__)


def labelled_payments(ledger: DataFrame, disputes: DataFrame) -> DataFrame:
    """Ledger ids with at least one decided dispute; label true when any dispute confirmed fraud."""
    return (disputes.where(F.col("confirmed_fraud").isNotNull())
            .groupBy("card_txn_id").agg(F.max(F.col("confirmed_fraud").cast("int")).alias("lab"))
            .select(F.col("card_txn_id").alias("id"), (F.col("lab") == 1).alias("label")))


def backtest_signals(ledger: DataFrame, disputes: DataFrame, cards: DataFrame, accounts: DataFrame,
                     s: FraudSettings = DEFAULT_FRAUD) -> DataFrame:
    """Every labelled ledger row with its four ungated signals, base, gate and deployed score.

    Velocity history is the card's other ledger rows (no upper time bound); the funds
    stand-in is the opening available funds of the card's account.
    """
    labels = labelled_payments(ledger, disputes)
    # Look-backs need the history of the disputed cards only, and sums for the disputed payments only.
    disputed = ledger.join(labels, "id", "left_semi").select("card_num").distinct()
    hist = ledger.where(F.col("card_num").isNotNull() & F.col("time_stamp").isNotNull()).select(
        "id", "card_num", F.unix_micros("time_stamp").alias("t"), "transfer_value")
    hist = hist.join(disputed, "card_num", "left_semi").join(
        labels.select("id", F.col("id").alias("probe")), "id", "left")
    looks = fraud.look_back_sums(hist, "card_num", "t", "transfer_value", "probe", s, exclude_self=True).select(
        "id", "recent", "baseline")
    acct = accounts.select(F.col("id").alias("a_id"), F.col("balance").alias("a_balance"),
                           F.col("credit_limit").alias("a_limit"))
    df = (ledger.join(labels, "id")
          .join(cards.select(F.col("card_num").alias("c_card"), F.col("account_id").alias("c_acct")),
                F.col("card_num") == F.col("c_card"), "left")
          .join(acct, F.col("c_acct") == F.col("a_id"), "left")
          .join(looks, "id", "left"))
    avail = rules.available_funds(F.col("a_balance"), F.col("a_limit"))
    amount = F.when(F.col("a_id").isNotNull(), fraud.amount_signal(F.col("transfer_value"), avail, s))
    df = df.select("id", "label",
                   fraud.cvc_signal(F.col("cvc1"), F.col("cvc2"), s).alias("cvc"),
                   amount.alias("amount"),
                   fraud.location_signal(F.col("location"), s).alias("location"),
                   fraud.velocity_signal(F.col("recent"), F.col("baseline"), s).alias("velocity"),
                   fraud.sampled(F.col("id"), s).alias("sampled"))
    df = df.withColumn("base", F.col("cvc") + F.col("amount") + F.col("location"))
    df = df.withColumn("gated", fraud.gated(F.col("base"), F.col("sampled"), s))
    return df.withColumn("score", F.col("base") + F.when(F.col("gated"), F.col("velocity")).otherwise(F.lit(0.0)))


def fraud_backtest(signals: DataFrame, s: FraudSettings = DEFAULT_FRAUD) -> DataFrame:
    return signals.select("id", "score", (F.col("score") > s.threshold_fraud).alias("flagged"), "label")


def _cumulative_above(counts: DataFrame) -> DataFrame:
    """For each distinct score: positives and negatives among rows scoring strictly higher.

    Two-level scan: scores are grouped in buckets of 0.01, cumulated within a
    bucket, and bucket totals (few) are cumulated separately.
    """
    df = counts.withColumn("bucket", F.floor(F.col("score") * 100).cast("long"))
    w_in = Window.partitionBy("bucket").orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, -1)
    df = (df.withColumn("pos_in", F.coalesce(F.sum("pos").over(w_in), F.lit(0)))
            .withColumn("neg_in", F.coalesce(F.sum("neg").over(w_in), F.lit(0))))
    totals = df.groupBy("bucket").agg(F.sum("pos").alias("bp"), F.sum("neg").alias("bn"))
    w_b = Window.orderBy(F.col("bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offs = totals.select("bucket", F.coalesce(F.sum("bp").over(w_b), F.lit(0)).alias("pos_off"),
                         F.coalesce(F.sum("bn").over(w_b), F.lit(0)).alias("neg_off"))
    return (df.join(offs, "bucket")
            .select("score", (F.col("pos_in") + F.col("pos_off")).alias("tp"),
                    (F.col("neg_in") + F.col("neg_off")).alias("fp")))


def _f1(tp, fp, positives):
    precision = F.when(tp + fp > 0, tp / (tp + fp)).otherwise(F.lit(0.0))
    recall = F.when(positives > 0, tp / positives).otherwise(F.lit(0.0))
    f1 = F.when(precision + recall > 0, 2 * precision * recall / (precision + recall)).otherwise(F.lit(0.0))
    return precision, recall, f1


def tune_threshold(backtest: DataFrame, s: FraudSettings = DEFAULT_FRAUD) -> DataFrame:
    """The distinct score that, used as ``score > c``, maximises F1 (ties to the smallest)."""
    rows = backtest.where(F.col("score").isNotNull())
    counts = rows.groupBy("score").agg(F.count(F.when(F.col("label"), True)).alias("pos"),
                                       F.count(F.when(~F.col("label"), True)).alias("neg"))
    totals = rows.agg(F.count(F.when(F.col("label"), True)).alias("positives"),
                      F.count(F.when(F.col("label") & (F.col("score") > s.threshold_fraud), True)).alias("dtp"),
                      F.count(F.when(~F.col("label") & (F.col("score") > s.threshold_fraud), True)).alias("dfp"))
    tot = totals.first()
    positives = F.lit(float(tot["positives"]))
    cum = _cumulative_above(counts)
    precision, recall, f1 = _f1(F.col("tp").cast("double"), F.col("fp").cast("double"), positives)
    scored = cum.select(F.col("score").alias("threshold"), precision.alias("precision"), recall.alias("recall"),
                        f1.alias("f1"))
    best = scored.orderBy(F.col("f1").desc(), F.col("threshold").asc()).limit(1)
    _, _, dep = _f1(F.lit(float(tot["dtp"])), F.lit(float(tot["dfp"])), positives)
    return best.select("threshold", "precision", "recall", "f1", dep.alias("deployed_f1"))


FEATURES = ["cvc", "amount", "location", "velocity"]


def roc_auc(df: DataFrame, score_col: str) -> float:
    """Area under the ROC curve of ``score_col`` against ``label`` (ties count one half)."""
    per = df.groupBy(score_col).agg(F.count(F.when(F.col("label"), True)).alias("pos"),
                                    F.count(F.when(~F.col("label"), True)).alias("neg"))
    counts = _cumulative_above(per.withColumnRenamed(score_col, "score"))
    joined = counts.join(per.withColumnRenamed(score_col, "score"), "score")
    # Pairs (positive, negative) where the positive scores higher, plus half the ties.
    agg = joined.agg(F.sum(F.col("pos")).alias("P"), F.sum(F.col("neg")).alias("N"),
                     F.sum(F.col("neg") * F.col("tp") + 0.5 * F.col("pos") * F.col("neg")).alias("wins")).first()
    if not agg["P"] or not agg["N"]:
        return 0.5
    return float(agg["wins"]) / (float(agg["P"]) * float(agg["N"]))


def fit_weights(signals: DataFrame, s: FraudSettings = DEFAULT_FRAUD) -> DataFrame:
    """Linear weights for the four ungated signals that rank at least as well (ROC AUC) as the deployed gated score.

    Logistic regression proposes weights. If none of them reaches the deployed score on the same rows, single
    weights of the plain sum of signals are changed as long as that improves the ranking. Should even the best
    weights stay behind, as gating is not linear, a warning says so.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    rows = signals.where(F.col("score").isNotNull() & F.col("label").isNotNull()).select(
        *FEATURES, "score", "label").cache()
    data = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        rows.withColumn("y", F.col("label").cast("double")))

    def ranked(weights, intercept=0.0):
        fit = sum(F.lit(float(w)) * F.col(f) for w, f in zip(weights, FEATURES)) + F.lit(float(intercept))
        return roc_auc(rows.withColumn("fit", fit), "fit"), list(weights), intercept

    deployed = roc_auc(rows, "score")
    best = ranked([s.w_cvc, s.w_amount, s.w_location, s.w_velocity])
    if rows.select("label").distinct().count() == 2:
        for reg in (0.0, 0.01, 0.1):
            model = LogisticRegression(featuresCol="features", labelCol="y", regParam=reg, maxIter=200).fit(data)
            best = max(best, ranked(model.coefficients.toArray(), float(model.intercept)), key=lambda c: c[0])
    if best[0] < deployed:
        best = max(best, _climb(ranked, deployed), key=lambda c: c[0])
    if best[0] < deployed:
        _log.warning("fitted weights rank worse (AUC %.4f) than the deployed score (%.4f)", best[0], deployed)
    rows.unpersist()
    _, w, b = best
    names = ["w_cvc", "w_amount", "w_location", "w_velocity", "intercept"]
    return signals.sparkSession.createDataFrame(
        list(zip(names, [float(x) for x in [*w, b]])), "name string, weight double")


def _climb(ranked, target: float):
    """Change one weight at a time, from all ones, until the ranking reaches ``target`` or no change improves it."""
    best = ranked([1.0] * len(FEATURES))
    while best[0] < target:
        weights = best[1]
        tries = [ranked([w * factor if i == j else w for j, w in enumerate(weights)])
                 for i in reversed(range(len(weights))) if weights[i] for factor in (0.0, 0.1, 10.0)]
        top = max(tries, key=lambda c: c[0], default=best)
        if top[0] <= best[0]:
            break
        best = top
    return best
