"""Results of streams that write one folder per micro-batch.

A retried batch replaces only its own ``batch_id=<n>`` folder; no other output
is ever removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_batch(batch: DataFrame, batch_id: int, result_path: str) -> None:
    batch.write.mode("overwrite").parquet(f"{result_path.rstrip('/')}/batch_id={batch_id}")
