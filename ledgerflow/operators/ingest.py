"""Ingest: collapse redeliveries, decode JSON, route by type and parse each flow.

The stream may deliver a record twice under the same ``msg_id``; every
operator here works on one row per ``msg_id``. Decoding parses the text once
into a ``map<string, variant>`` (see ``functions.json_values``) and the
routing and typed parsing read from that map.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow import config
from ledgerflow.functions import json_values as J

ENVELOPE = ["msg_id", "partition_key", "arrived_at", "raw"]


def dedupe_redeliveries(messages: DataFrame) -> DataFrame:
    """One row per ``msg_id`` with its envelope and the number of copies delivered.

    Copies of a ``msg_id`` are identical rows, so grouping by the whole
    envelope collapses them with a hash aggregate that also combines copies
    map-side before the shuffle.
    """
    return messages.groupBy(*ENVELOPE).agg(F.count(F.lit(1)).alias("copies"))


def unique_messages(messages: DataFrame) -> DataFrame:
    """The envelope with one row per ``msg_id``.

    Partitioned by ``msg_id``, so that later joins per message need not shuffle the texts again.
    """
    return messages.select(*ENVELOPE).repartition("msg_id").distinct()


def _required_keys_for(type_col: Column) -> Column:
    branches = None
    for flow, keys in config.REQUIRED_KEYS.items():
        arr = F.array(*[F.lit(k) for k in keys])
        branches = F.when(type_col == flow, arr) if branches is None else branches.when(type_col == flow, arr)
    return branches


def route(unique: DataFrame) -> DataFrame:
    """Decode and route each message.

    Adds ``m`` (the decoded map, null when the text is not a JSON object),
    ``type_value``, ``flow`` (the type, or ``dead_letter``) and ``reason``
    (malformed, no_type, unknown_type, missing_keys; null when routed).
    """
    # As the output of a generator the decoded map is computed once; filters cannot copy the parse.
    df = unique.select("*", F.explode(F.array(J.decode(F.col("raw")))).alias("m"))
    tv = J.type_value(F.col("m"))
    known = tv.isin(*config.FLOWS)
    missing = F.size(F.array_except(_required_keys_for(tv), F.map_keys(F.col("m")))) > 0
    reason = (F.when(F.col("m").isNull(), F.lit("malformed"))
               .when(~F.map_contains_key(F.col("m"), "type"), F.lit("no_type"))
               .when(tv.isNull() | ~known, F.lit("unknown_type"))
               .when(missing, F.lit("missing_keys")))
    return (df.withColumn("type_value", tv)
              .withColumn("reason", reason)
              .withColumn("flow", F.when(F.col("reason").isNull(), tv).otherwise(F.lit(config.DEAD_LETTER))))


def ingest(messages: DataFrame) -> DataFrame:
    """Deduplicated, decoded and routed messages: one row per ``msg_id``."""
    return route(unique_messages(messages))


def alongside(messages: DataFrame) -> DataFrame:
    """``messages`` to be joined with other rows per message by sorting both, however large they are.

    Spark takes decoded messages for far smaller than they are and would gather all of them on the driver.
    """
    return messages.hint("merge")


def decode_messages(messages: DataFrame) -> DataFrame:
    """``msg_id, type_value, keys`` for every message whose text is a JSON object."""
    df = unique_messages(messages).select("msg_id", F.explode(F.array(J.decode(F.col("raw")))).alias("m"))
    return (df.where(F.col("m").isNotNull())
              .select("msg_id", J.type_value(F.col("m")).alias("type_value"),
                      F.array_sort(F.array_distinct(F.map_keys(F.col("m")))).alias("keys")))


def route_by_type(routed: DataFrame) -> DataFrame:
    """Messages per routing outcome (four flows, dead letters by reason)."""
    return routed.groupBy("flow", "reason").agg(F.count(F.lit(1)).alias("messages"))


def _m(key: str) -> Column:
    return F.col("m")[key]


def _transfer_values() -> list[Column]:
    return [J.as_id(_m("origin_accounts_id")).alias("origin_accounts_id"),
            J.as_id(_m("destination_accounts_id")).alias("destination_accounts_id"),
            J.as_text(_m("memo")).alias("memo"),
            J.as_money(_m("transfer_value")).alias("transfer_value"),
            J.as_event_time(_m("time_stamp")).alias("time_stamp"),
            J.as_status(_m("status")).alias("status")]


def _card_payment_values() -> list[Column]:
    return [J.as_id(_m("card_num")).alias("card_num"),
            J.as_id(_m("merchant_account_id")).alias("merchant_account_id"),
            J.as_text(_m("memo")).alias("memo"),
            J.as_money(_m("transfer_value")).alias("transfer_value"),
            J.as_code(_m("pin")).alias("pin"),
            J.as_code(_m("cvc1")).alias("cvc1"),
            J.as_code(_m("cvc2")).alias("cvc2"),
            J.as_text(_m("location")).alias("location"),
            J.as_event_time(_m("time_stamp")).alias("time_stamp"),
            J.as_status(_m("status")).alias("status")]


def _loan_payment_values() -> list[Column]:
    return [J.as_id(_m("loan_id")).alias("loan_id"),
            J.as_id(_m("account_id")).alias("account_id"),
            J.as_money(_m("amount")).alias("amount"),
            J.as_event_time(_m("time_stamp")).alias("time_stamp"),
            J.as_status(_m("status")).alias("status")]


def _stock_tick_values() -> list[Column]:
    return [J.as_text(_m("ticker")).alias("ticker"),
            J.as_text(_m("name")).alias("name"),
            *[J.as_measure(_m(k)).alias(k) for k in ("price", "market_cap", "volume", "high", "low")],
            J.as_event_time(_m("timestamp")).alias("timestamp"),
            J.as_measure(_m("volatility")).alias("volatility"),
            J.as_measure(_m("percent_change")).alias("percent_change"),
            J.as_status(_m("status")).alias("status")]


VALUES = {"transaction": _transfer_values, "card_transaction": _card_payment_values,
          "loan_payment": _loan_payment_values, "stock": _stock_tick_values}


def with_values(routed: DataFrame) -> DataFrame:
    """Routed messages with the values of their flow in a column named after it, instead of the decoded map.

    Written once, this table serves every flow; each would otherwise decode all messages again.
    """
    return routed.select("msg_id", "arrived_at", "raw", "flow", "reason", *[
        F.when(F.col("flow") == flow, F.struct(*values())).alias(flow) for flow, values in VALUES.items()])


def _parse(routed: DataFrame, flow: str) -> DataFrame:
    """``msg_id`` and values of a flow's messages, routed ones or those of ``with_values``."""
    values = [f"{flow}.*"] if flow in routed.columns else VALUES[flow]()
    return routed.where(F.col("flow") == flow).select("msg_id", *values)


def parse_transfers(routed: DataFrame) -> DataFrame:
    return _parse(routed, "transaction")


def parse_card_payments(routed: DataFrame) -> DataFrame:
    return _parse(routed, "card_transaction")


def parse_loan_payments(routed: DataFrame) -> DataFrame:
    return _parse(routed, "loan_payment")


def parse_stock_ticks(routed: DataFrame) -> DataFrame:
    return _parse(routed, "stock")


def unprocessed(parsed: DataFrame) -> DataFrame:
    """Rows still to process: status is a JSON number equal to 0. Not deduplication."""
    return parsed.where(F.col("status") == 0)


def unprocessed_only(routed: DataFrame) -> DataFrame:
    """Per flow: counts of unprocessed and skipped (already processed) messages."""
    flows = routed.where(F.col("flow") != config.DEAD_LETTER)
    status = J.as_status(F.col("m")["status"])
    return (flows.groupBy("flow")
            .agg(F.count(F.when(status == 0, True)).alias("unprocessed"),
                 F.count(F.when(status.isNull() | (status != 0), True)).alias("skipped")))


def retry_duplicates(messages: DataFrame) -> DataFrame:
    """Payloads sent more than once under different sequence numbers (byte-equal text)."""
    unique = unique_messages(messages)
    return (unique.groupBy("raw")
            .agg(F.min("msg_id").alias("first_msg_id"),
                 F.count(F.lit(1)).alias("msg_ids"),
                 F.min("arrived_at").alias("first_arrival"),
                 F.max("arrived_at").alias("last_arrival"))
            .where(F.col("msg_ids") >= 2)
            .select("first_msg_id", "msg_ids", "first_arrival", "last_arrival", "raw"))


def event_time(routed: DataFrame) -> Column:
    """Event time of a routed message (``timestamp`` for stocks, ``time_stamp`` otherwise)."""
    key = F.when(F.col("flow") == "stock", F.lit("timestamp")).otherwise(F.lit("time_stamp"))
    return J.as_event_time(F.element_at(F.col("m"), key))


def late_messages(routed: DataFrame, interval_seconds: int = config.BATCH_INTERVAL_SECONDS) -> DataFrame:
    """Routed messages whose event time lies more than one batch interval before arrival."""
    df = (routed.where(F.col("flow") != config.DEAD_LETTER)
          .select("msg_id", "flow", event_time(routed).alias("event_time"), "arrived_at"))
    lateness = (F.unix_micros(F.col("arrived_at")) - F.unix_micros(F.col("event_time"))) / F.lit(1_000_000.0)
    return (df.where(F.col("event_time").isNotNull())
              .withColumn("lateness_seconds", lateness)
              .where(F.col("lateness_seconds") > F.lit(float(interval_seconds))))


def stock_archive(routed: DataFrame) -> DataFrame:
    """Raw text of every stock message, once per ``msg_id``, whatever its outcome."""
    return routed.where(F.col("flow") == "stock").select("msg_id", "arrived_at", "raw")


def ingest_outcomes(routed: DataFrame) -> DataFrame:
    return routed.select("msg_id", "flow", "reason")
