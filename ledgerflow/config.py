"""Business constants: flows, required message keys, status codes, fraud settings."""

from __future__ import annotations

from dataclasses import dataclass

# Message type tags and the keys each type must carry (an explicit null counts as present).
REQUIRED_KEYS = {
    "transaction": ["origin_accounts_id", "destination_accounts_id", "memo", "transfer_value",
                    "time_stamp", "status"],
    "card_transaction": ["card_num", "merchant_account_id", "memo", "transfer_value", "pin", "cvc1",
                         "cvc2", "location", "time_stamp", "status"],
    "loan_payment": ["loan_id", "account_id", "amount", "time_stamp", "status"],
    "stock": ["ticker", "name", "price", "market_cap", "volume", "high", "low", "timestamp",
              "volatility", "percent_change", "status"],
}
FLOWS = list(REQUIRED_KEYS)

# Short flow names used in ledgers and reports, by message type.
FLOW_NAME = {"transaction": "transfer", "card_transaction": "card", "loan_payment": "loan",
             "stock": "stock"}

# Routing outcome for messages that reach no flow.
DEAD_LETTER = "dead_letter"

# Status codes. 0 is unprocessed and 1 accepted in every flow.
ACCEPTED = 1
INSUFFICIENT_FUNDS = -1
INACTIVE = -2
EXPIRED_CARD = -3
INVALID_CREDENTIALS = -4
INVALID_ACCOUNT_TYPE = -5
PAYMENT_TOO_LARGE = -6
NO_SUCH_CARD = -7
POTENTIAL_FRAUD = -8
ILLEGAL_NEGATIVE = -2  # stock ticks

# Status labels per flow: (flow, status) -> label.
STATUS_LABELS = {
    ("transfer", 1): "accepted", ("card", 1): "accepted", ("loan", 1): "accepted",
    ("stock", 1): "accepted",
    ("transfer", -1): "insufficient_funds", ("card", -1): "insufficient_funds",
    ("loan", -1): "insufficient_funds",
    ("transfer", -2): "inactive_account", ("card", -2): "inactive_account",
    ("loan", -2): "inactive_account_or_loan", ("stock", -2): "illegal_negative",
    ("card", -3): "expired_card",
    ("card", -4): "invalid_credentials",
    ("loan", -5): "invalid_account_type",
    ("loan", -6): "payment_too_large",
    ("card", -7): "no_such_card",
    ("card", -8): "potential_fraud",
}

# Account types allowed to repay a loan (exact match).
LOAN_PAYER_TYPES = ["Savings", "Checking"]

# Dead-letter reasons.
REASON_UNKNOWN_PARTY = "unknown_party"
REASON_MISSING_VALUE = "missing_value"
REASON_BAD_TICK = "bad_tick"
REASON_NO_RECIPIENT = "no_recipient"

# Deployed micro-batch interval, seconds.
BATCH_INTERVAL_SECONDS = 10

ALERT_SUBJECT = "Notification of Potential Fraud"


@dataclass(frozen=True)
class FraudSettings:
    """Fraud scoring parameters; defaults are the deployed values."""

    threshold_fraud: float = 1.0
    threshold_velocity: float = 0.3
    w_cvc: float = 0.2
    w_amount: float = 1.0
    w_location: float = 0.6
    w_velocity: float = 1.0
    sample_modulus: int = 10          # one payment in ten is sampled, by msg_id
    home_location: str = "US"
    recent_days: int = 3
    baseline_days: int = 33
    recent_floor: float = 10.0
    baseline_floor: float = 100.0
    thin_history_factor: float = 0.5
    span_ratio: float = 10.0


DEFAULT_FRAUD = FraudSettings()

MICROS_PER_DAY = 86_400_000_000
