"""Frequent items with bounded memory: mergeable Misra-Gries summaries.

Each partition keeps at most ``counters`` (key, count) pairs: its exact
counts reduced by the (counters+1)-th largest count (Misra-Gries).  The
partition summaries are merged with a grouped sum and reduced again by the
same rule.  Every estimate undercounts by at most n / (counters + 1), where
n is the number of input rows (Agarwal et al., "Mergeable summaries").
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.session import checkpoint_root


def misra_gries(df: DataFrame, key: str, counters: int) -> DataFrame:
    """Approximate counts ``(key, estimate)`` of the frequent values of ``key``.

    An estimate ``e`` of a value with true count ``c`` satisfies
    ``c - n/(counters+1) <= e <= c``; a value with ``c > n/(counters+1)`` is
    always present.
    """
    key_type = df.schema[key].dataType.simpleString()
    schema = f"{key} {key_type}, estimate bigint"

    # Defined inside the operator so that the Python workers receive the code
    # itself and do not need this package installed.
    def reduce_counts(counts: pd.Series) -> pd.Series:
        if len(counts) <= counters:
            return counts
        threshold = counts.nlargest(counters + 1).iloc[-1]
        reduced = counts - threshold
        return reduced[reduced > 0]

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        for batch in batches:
            batch_counts = batch[key].value_counts()
            counts = counts.add(batch_counts, fill_value=0).astype("int64")
            counts = reduce_counts(counts)
        yield pd.DataFrame({key: counts.index.to_numpy(), "estimate": counts.to_numpy(dtype="int64")})

    partial = df.select(key).filter(F.col(key).isNotNull()).mapInPandas(summarise, schema)
    # Kept, since a second run could see the rows in another order and reduce them otherwise.
    checkpoint_root(df.sparkSession)
    merged = partial.groupBy(key).agg(F.sum("estimate").alias("estimate")).checkpoint()
    # Second reduction: subtract the (counters+1)-th largest merged count.
    # Only that one number reaches the driver.
    top = merged.orderBy(F.desc("estimate")).limit(counters + 1).agg(
        F.count(F.lit(1)).alias("n"), F.min("estimate").alias("smallest")).first()
    threshold = top["smallest"] if top["n"] > counters else 0
    return (merged.select(key, (F.col("estimate") - F.lit(threshold)).cast("bigint").alias("estimate"))
            .filter(F.col("estimate") > 0))
