"""Split a stored table into batches by arrival time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_by_arrival_time(
    df: DataFrame, timestamp_col: str, num_batches: int
) -> list[DataFrame]:
    """Split ``df`` into ``num_batches`` batches covering equal intervals of ``timestamp_col``, oldest first.

    Rows with the same timestamp are in the same batch.
    """
    arrival_ts = F.col(timestamp_col)
    min_us, max_us = (
        df.agg(F.unix_micros(F.min(arrival_ts)), F.unix_micros(F.max(arrival_ts)))
        .fillna(0)
        .first()
    )
    span_us = max_us - min_us + 1
    bounds = [
        F.timestamp_micros(F.lit(min_us + span_us * i // num_batches))
        for i in range(num_batches + 1)
    ]
    return [
        df.where((arrival_ts >= start) & (arrival_ts < end))
        for start, end in zip(bounds, bounds[1:])
    ]
