"""How much text Spark hands to a Python worker at once."""

from __future__ import annotations

from pyspark.sql import SparkSession

BATCH_BYTES = 4 << 20


def bound_batches(spark: SparkSession) -> None:
    """Send Arrow batches of about ``BATCH_BYTES``, or one row if that is longer.

    Spark's own bound is 10,000 rows, which for long texts takes hundreds of megabytes in the
    executor and again in each of its Python workers. The setting stays with the session.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
