"""Streaming state persisted as a table between micro-batches.

Spark's per-key stateful operators send all rows for a key to one task. Storing state as a table lets
each batch be pre-aggregated, so even a hot hotel key is reduced to one row before it is merged with state.
"""

from pyspark.sql import DataFrame

from staylake import files
from staylake.streaming.subscription import Subscription


class DoubleBufferedState:
    """State stored in two checkpoint subdirectories that batches write alternately.

    Each batch reads one directory and overwrites the other, so a replayed batch sees the same input
    and storage does not grow with the number of batches.
    """

    def __init__(self, subscription: Subscription, schema: str):
        self._spark = subscription.spark
        self._schema = schema
        self._slots = [
            files.join(subscription.checkpoint, "carried", slot)
            for slot in ("even", "odd")
        ]

    def before(self, batch_id: int) -> DataFrame:
        """Return the state saved by the previous batch, or an empty DataFrame for the first batch."""
        paths = [files.literal(self._slot(batch_id - 1))] if batch_id else []
        return self._spark.read.schema(self._schema).parquet(*paths)

    def save(self, batch_id: int, state_df: DataFrame) -> DataFrame:
        """Write this batch's resulting state and return it read back from storage."""
        state_df.write.mode("overwrite").parquet(self._slot(batch_id))
        return self.before(batch_id + 1)

    def _slot(self, batch_id: int) -> str:
        return self._slots[batch_id % len(self._slots)]
