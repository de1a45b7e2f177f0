"""Business rules as Column expressions, shared by batch, settlement and streaming code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow import config

EXPIRY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?\z"

# Stands for an issued PIN that is out of range; supplied PINs are never this.
UNMATCHED_PIN = -2147483648


def available_funds(balance: Column, credit_limit: Column) -> Column:
    """Spendable funds: ``balance - credit_limit`` when a non-zero limit is set, else ``balance``.

    Debt and limits are negative, so balance -2600 with limit -4204 leaves 1604.
    """
    has_limit = credit_limit.isNotNull() & (credit_limit != 0)
    return F.when(has_limit, balance - credit_limit).otherwise(balance).cast("decimal(19,2)")


def is_active(flag: Column) -> Column:
    """A null flag counts as inactive."""
    return F.coalesce(flag, F.lit(False))


def supplied(code: Column) -> Column:
    """A PIN or card code counts as supplied when non-null and not 0."""
    return code.isNotNull() & (code != 0)


def card_pin(pin_text: Column) -> Column:
    """The issued PIN as an integer; null when the card has none ('', '\\N', null, all zeros).

    A PIN too long to be supplied is still a PIN: it becomes one that no payment can match.
    """
    return F.when(pin_text.rlike(r"^0*[1-9][0-9]*\z"), F.coalesce(pin_text.try_cast("int"), F.lit(UNMATCHED_PIN)))


def parse_expiry(exp_text: Column) -> Column:
    """``YYYY-MM-DD`` (optionally followed by `` 00:00:00``) as a date; anything else null."""
    return F.when(exp_text.rlike(EXPIRY_PATTERN), F.substring(exp_text, 1, 10).try_cast("date"))


def expiry_start(exp_date: Column) -> Column:
    """00:00:00 UTC of the expiry date."""
    return F.concat(exp_date.cast("string"), F.lit("T00:00:00Z")).try_cast("timestamp")


def is_expired(time_stamp: Column, exp_date: Column) -> Column:
    """True when the payment is later than midnight UTC of the expiry date."""
    return time_stamp > expiry_start(exp_date)


def credential_mode(cvc1: Column, cvc2: Column) -> Column:
    return (F.when(supplied(cvc1), F.lit("present"))
             .when(supplied(cvc2), F.lit("online"))
             .otherwise(F.lit("none")))


def credentials_pass(pin: Column, cvc1: Column, cvc2: Column,
                     card_pin_value: Column, card_cvc1: Column, card_cvc2: Column) -> Column:
    """In person, cvc1 and (when the card has one) the PIN must match; online, cvc2 must match."""
    present_ok = (F.coalesce(cvc1 == card_cvc1, F.lit(False))
                  & (card_pin_value.isNull() | F.coalesce(pin == card_pin_value, F.lit(False))))
    online_ok = F.coalesce(cvc2 == card_cvc2, F.lit(False))
    return (F.when(supplied(cvc1), present_ok)
             .when(supplied(cvc2), online_ok)
             .otherwise(F.lit(True)))


def label_for(flow: Column, status: Column) -> Column:
    """Name of a status code within its flow."""
    expr = None
    for (flow_name, code), label in config.STATUS_LABELS.items():
        cond = (flow == flow_name) & (status == code)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def owner_full_name(first: Column, last: Column) -> Column:
    """First and last name as stored joined by one space; a null part is left out."""
    return F.when(first.isNull() & last.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat_ws(" ", first, last))


def alert_date(ts: Column) -> Column:
    """'Friday, 14 January 2022 at 03:43 AM'."""
    return F.date_format(ts, "EEEE, dd MMMM yyyy 'at' hh:mm a")


# Alert text; placeholders are name, account, amount, date, memo.
ALERT_TEMPLATE = ("Dear %s, a card payment from account %s of %s on %s (memo: %s) was flagged as "
                  "potential fraud. The account has been frozen; please contact us to restore it.")


def alert_body(full_name: Column, account_id: Column, amount: Column, date_text: Column,
               memo: Column) -> Column:
    return F.format_string(ALERT_TEMPLATE, F.coalesce(full_name, F.lit("customer")), account_id.cast("string"),
                           amount.cast("decimal(18,2)").cast("string"),
                           date_text, F.coalesce(memo, F.lit("")))
