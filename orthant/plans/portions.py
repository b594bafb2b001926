"""Broadcast a typically small table to every task, in batches if it turns out to be large."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orthant.plans.joins import union_all
from orthant.plans.workspace import checkpoint, checkpoint_and_count


class BatchedRows:
    """Distinct rows split into batches of about ``batch_size`` rows or fewer.

    Input within the limit is collected once as a single batch. Larger input is hash-partitioned
    and processed sequentially, so that only one batch is in memory at a time.
    """

    def __init__(self, distinct_df: DataFrame, batch_size: int):
        self._head = distinct_df.limit(batch_size + 1).toArrow()
        self._stored, self.n_rows = None, self._head.num_rows
        if self.n_rows > batch_size:
            self._stored, self.n_rows = checkpoint_and_count(distinct_df)
        self._n_portions = self.n_rows // batch_size + 1

    def map(self, func: Callable[[pa.Table], DataFrame]) -> DataFrame:
        """Apply ``func`` to each batch and union the results."""
        checkpointed_df = self._stored
        if checkpointed_df is None:
            return func(self._head)
        batch_id = F.pmod(F.xxhash64(*checkpointed_df.columns), F.lit(self._n_portions))
        batches = (
            checkpointed_df.filter(batch_id == i).toArrow()
            for i in range(self._n_portions)
        )
        return union_all([checkpoint(func(batch)) for batch in batches])
