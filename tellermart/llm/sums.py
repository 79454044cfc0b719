"""Sum fixed-shape arrays across partitions."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def sum_arrays(
    df: DataFrame,
    map_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Return the element-wise sum of the arrays that ``map_fn`` yields for each partition.

    Aggregation runs on the executors, so the driver collects one array regardless of task count.
    """

    def emit_nonzero_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for array in map_fn(batches):
            indices = np.flatnonzero(array)
            yield pa.record_batch(
                {"cell": indices, "value": array.flat[indices].astype(float)}
            )

    entries_df = df.mapInArrow(emit_nonzero_entries, "cell long, value double")
    indices, values = entries_df.groupBy("cell").sum("value").toArrow().columns
    total = np.zeros(shape)
    total.flat[indices.to_numpy()] = values.to_numpy()
    return total
