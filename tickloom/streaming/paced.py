"""Rate limiting for stateful streaming queries, using micro-batches of an exact size.

Spark's file source reads whole files, so each batch is staged and then published atomically to the query's input
folder. The next batch is written only after the query has processed the previous one. The query keeps running between
batches, so its state stays loaded.
"""

from collections import deque
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickloom import schemas
from tickloom.sources.files import ManagedFolder, stream_parquet, write_parquet
from tickloom.streaming.checkpoints import Checkpoint
from tickloom.streaming.runtime import CONTINUOUS_TRIGGER, Batch, start_foreach_batch


class RateLimitedAggregate:
    """Runs a streaming `aggregate` over the records passed to `feed`. `handler` receives each batch's updated rows."""

    def __init__(
        self,
        checkpoint: Checkpoint,
        aggregate: Callable[[DataFrame], DataFrame],
        handler: Callable[[Batch], None],
    ):
        self._polls = checkpoint / "polls"
        self._drafts = checkpoint / "drafts"
        self._handle = handler
        self._landed: ManagedFolder | None = None
        self._spent: deque[ManagedFolder] = deque()
        self._polls.make_folder()
        records = stream_parquet(
            checkpoint.spark, self._polls.path, schemas.RECORD_SCHEMA
        )
        self.query = start_foreach_batch(
            aggregate(records),
            self._handle_and_tidy,
            checkpoint.path,
            CONTINUOUS_TRIGGER,
            "update",
        )

    def feed(self, batch: Batch) -> None:
        """Submit `batch` and block until it is applied to the state. A batch replayed after a crash is applied only once."""
        prefix = f"{batch.batch_id:012d}-"
        if not self._polls.last_name(f"{prefix}*"):
            staging_folder = ManagedFolder(self._drafts, prefix)
            write_parquet(batch.rows, staging_folder.path)
            # A batch's folder marks it as submitted, so it must be retained until the next batch arrives.
            if self._landed:
                self._spent.append(self._landed)
            self._landed = ManagedFolder(self._polls, prefix)
            staging_folder.land(self._landed)
        self.query.processAllAvailable()
        if not self.query.isActive:
            raise RuntimeError(
                f"The aggregate was stopped during batch {batch.batch_id}."
            )

    def _handle_and_tidy(self, batch: Batch) -> None:
        """Handle `batch`, then delete processed folders. Runs on the query's thread to avoid racing with its file listing."""
        self._handle(batch)
        while self._spent:
            self._spent.popleft().discard()


class RateLimitedQuery:
    """Exposes an `upstream` query and its `downstream` query as one `StreamingQuery`. Progress comes from `downstream`."""

    def __init__(self, upstream: StreamingQuery, downstream: StreamingQuery):
        self._feeder = upstream
        self._fed = downstream

    def __getattr__(self, name: str) -> Any:
        return getattr(self._fed, name)

    @property
    def isActive(self) -> bool:
        return self._feeder.isActive

    def exception(self) -> Exception | None:
        return self._fed.exception() or self._feeder.exception()

    def processAllAvailable(self) -> None:
        self._feeder.processAllAvailable()

    def awaitTermination(self, timeout: int | None = None) -> bool | None:
        try:
            terminated = self._feeder.awaitTermination(timeout)
        except BaseException:
            self.stop()
            raise
        if terminated or timeout is None:
            self.stop()
        return terminated

    def stop(self) -> None:
        """Stop both queries, upstream first so that its last batch can finish."""
        self._feeder.stop()
        self._fed.stop()
