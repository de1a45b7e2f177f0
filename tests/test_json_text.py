"""Which texts count as JSON objects, and blanking secrets in them. All messages and codes here are made up."""

import json
import random
import re
import tempfile

from pyspark.sql import functions as F

from builders import card_payment, message, tables, transfer
from ledgerflow.functions.json_values import decode
from ledgerflow.functions.redaction import blank_secrets
from ledgerflow.plans import jobs
from ledgerflow.plans.context import Batch

OBJECTS = ['{"type":"stock","price":NaN,"name":"A\\u00e9\\"}"}', '{"pin": "0042", "a": [1, {"b": null}], "e": -1.5e3}', "{}"]


def is_object(text):
    """Whether Python's parser reads the text as one object. It alone takes other white space around a value."""
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


def mutated(rng):
    text = rng.choice(OBJECTS)
    for _ in range(rng.randint(1, 3)):
        at, other = rng.randrange(len(text) + 1), rng.choice(OBJECTS)
        text = rng.choice([
            text[:at] + rng.choice('{}[],:" 0') + text[at:], text[:at] + text[at + 1:], text[:at],
            text + rng.choice([",", "]", "},", ',"b":2', " ", "x"]) + other, f"[{text}]", "null," + text])
    return text


def test_only_whole_objects_are_decoded(spark):
    rng = random.Random(5)
    texts = OBJECTS + [mutated(rng) for _ in range(3000)] + [
        '{"type":"x","a":1},"b":2', 'null,"message":{"type":"stock"}', '{"a":{"b":1,"b":2}}', '{"a":1}],[{"a":1}']
    rows = spark.createDataFrame([(t,) for t in texts], "raw string").select(
        "raw", decode(F.col("raw")).isNotNull().alias("found")).collect()
    assert [r.raw for r in rows if r.found != is_object(r.raw)] == []
    assert 100 < sum(r.found for r in rows) < len(rows)


def blanked(spark, *texts):
    rows = spark.createDataFrame([(t,) for t in texts], "raw string")
    return [r[0] for r in rows.select(blank_secrets(F.col("raw"))).collect()]


def test_secrets_are_blanked_at_any_depth_and_nothing_else_changes(spark):
    text = r' { "pin" : "1\"2" , "memo":"\"pin\": 5 é","x\"pin":7.50,"a":[{"cvc1":12,"PIN":1}],"pin":[1,{"pin":"]"}],"cvc2":{"k":"}"},"pin":null}'
    want = r' { "pin" : null , "memo":"\"pin\": 5 é","x\"pin":7.50,"a":[{"cvc1":null,"PIN":1}],"pin":null,"cvc2":null,"pin":null}'
    assert blanked(spark, text, want, None) == [want, want, None]


def test_long_and_deep_values_are_blanked(spark):
    long = "\\n".join("a" * 50 for _ in range(20_000))
    deep = "[" * 500 + "]" * 500
    assert blanked(spark, f'{{"pin":"{long}","a":1}}', f'{{"memo":"{long}","cvc1":{deep}}}') == [
        '{"pin":null,"a":1}', f'{{"memo":"{long}","cvc1":null}}']


def without_secrets(value):
    if isinstance(value, dict):
        return {k: None if k in ("pin", "cvc1", "cvc2") else without_secrets(v) for k, v in value.items()}
    return [without_secrets(v) for v in value] if isinstance(value, list) else value


def test_the_job_scrubs_messages_and_ledger(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    raw = {r.msg_id: r.raw for r in spark.read.parquet(f"{folder}/messages.parquet").collect()}
    scrubbed = jobs.scrub_credentials(spark, folder)
    rows = scrubbed.collect()
    assert len(rows) == len(raw)
    for r in rows:
        if not is_object(raw[r.msg_id]):
            assert r.raw is None
        else:
            assert repr(json.loads(r.raw)) == repr(without_secrets(json.loads(raw[r.msg_id])))
            assert len(re.findall(r"\s", r.raw)) <= len(re.findall(r"\s", raw[r.msg_id]))


def test_scrubbed_messages_keep_their_route(spark):
    messages = [card_payment(1, 5, 6, 10, pin="0042", cvc1=123, cvc2=0), transfer(2, 1, 2, 5),
                message(3, None, raw='{"type":"card_transaction","pin":'), message(4, None, raw='{"pin":1}')]
    folder = tempfile.mkdtemp(prefix="ledgerflow-scrub-")
    for name, table in tables(spark, messages).items():
        table.write.parquet(f"{folder}/{name}.parquet")
    envelope = spark.read.parquet(f"{folder}/messages.parquet").drop("raw")
    scrubbed = jobs.scrub_credentials(spark, folder).join(envelope, "msg_id")

    def routes(frame):
        return {r.msg_id: (r.flow, r.reason) for r in Batch(spark, None, tables={"messages": frame}).routed.collect()}

    assert routes(scrubbed) == routes(spark.read.parquet(f"{folder}/messages.parquet"))
