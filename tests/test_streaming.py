"""The stream consumer against the arrival-order model, and its restart and replay guarantees."""

import os

import pytest

import model
from ledgerflow.streaming.consumer import StreamConsumer


@pytest.fixture(scope="module")
def small(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    return spark, folder, model.World(folder)


def _rows(df):
    return {r.msg_id: (r.flow, r.outcome, r.status) for r in df.collect()}


def _nan_safe(rows):
    return {tuple("nan" if isinstance(x, float) and x != x else x for x in r) for r in rows}


def test_a_stream_starts_with_the_settings_that_keep_tables_off_the_driver(small, tmp_path):
    spark, folder, _ = small
    spark.conf.unset("spark.sql.sources.fileCompressionFactor")
    StreamConsumer(spark, folder, str(tmp_path))
    assert spark.conf.get("spark.sql.sources.fileCompressionFactor") == "10"
