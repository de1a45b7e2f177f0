"""Fitted fraud weights rank at least as well as the deployed score. All payments here are made up."""

import random

from ledgerflow.operators.backtest import fit_weights


def _auc(rows):
    fraud, clean = [x for x, label in rows if label], [x for x, label in rows if not label]
    return sum((f > c) + (f == c) / 2 for f in fraud for c in clean) / (len(fraud) * len(clean))


def test_weights_keep_up_with_a_score_that_gating_improves(spark):
    """Velocity is noise that gating leaves out, and one huge harmless payment misleads a regression."""
    rng = random.Random(4)
    rows = [(0.0, 0.1 + 0.2 * label + 0.1 * rng.random(), 0.0, rng.choice([0.0, 9.0]), bool(label))
            for label in (0, 1) for _ in range(40)] + [(0.0, 500.0, 0.0, 0.0, False)]
    signals = spark.createDataFrame([(*r[:4], r[0] + r[1] + r[2], r[4]) for r in rows],
                                    "cvc double, amount double, location double, velocity double, score double, label boolean")
    *w, intercept = [r.weight for r in fit_weights(signals).collect()]
    fitted = [(sum(a * b for a, b in zip(w, r)) + intercept, r[4]) for r in rows]
    assert _auc(fitted) >= _auc([(r[0] + r[1] + r[2], r[4]) for r in rows])
