"""Running Python code of this package within Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from shelfspark.session import ship_package


def map_batches(rows: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema) -> DataFrame:
    """``rows`` mapped batch by batch, in tasks that can import this package."""
    ship_package(rows.sparkSession)
    return rows.mapInArrow(run, schema)
