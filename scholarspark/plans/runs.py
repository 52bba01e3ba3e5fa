"""Logging of load attempts in the warehouse's ledger."""

import secrets
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime
from typing import Self

from scholarspark.operators.ledger import FAILED, RUNNING, SUCCESS
from scholarspark.runtime.records import from_records, format_utc_timestamp
from scholarspark.sources.catalog import LEDGER
from scholarspark.sources.warehouse import Transaction, Warehouse


@dataclass(frozen=True)
class LoadCounts:
    """Line counts for a load: fetched (total), inserted (new key) and updated (existing key)."""

    fetched: int = 0
    inserted: int = 0
    updated: int = 0


@dataclass(frozen=True)
class Run:
    """A load attempt, stored as one ledger row."""

    batch_id: str
    started_at: datetime
    search_text: str | None = None
    incremental_from: str | None = None
    status: str = RUNNING
    completed_at: datetime | None = None
    fetched_count: int = 0
    inserted_count: int = 0
    updated_count: int = 0
    error_message: str | None = None

    def succeeded(self, counts: LoadCounts) -> Self:
        count_fields = {
            f"{name}_count": value for name, value in asdict(counts).items()
        }
        return replace(
            self, status=SUCCESS, completed_at=datetime.now(UTC), **count_fields
        )

    def failed(self, error: Exception) -> Self:
        message = str(error) or type(error).__name__
        return replace(
            self, status=FAILED, completed_at=datetime.now(UTC), error_message=message
        )

    def log_success(self, transaction: Transaction, counts: LoadCounts) -> None:
        """Record success in the transaction that writes the run's works, so both are committed atomically."""
        log_runs(transaction, [self.succeeded(counts)])


def new_batch_id(started_at: datetime) -> str:
    """Generate a time-sortable batch ID from the UTC start time and eight random hex digits."""
    return f"{started_at:%Y%m%dT%H%M%SZ}_{secrets.token_hex(4)}"


def log_runs(transaction: Transaction, runs: Sequence[Run]) -> None:
    transaction.upsert(
        LEDGER, from_records(transaction.spark, list(map(asdict, runs)), LEDGER.schema)
    )


@contextmanager
def running(warehouse: Warehouse, runs: Sequence[Run]) -> Iterator[None]:
    """Commit the runs to the ledger as running. If the block raises, mark them as failed and re-raise."""
    with warehouse.transaction() as transaction:
        log_runs(transaction, runs)
    try:
        yield
    except Exception as error:
        with warehouse.transaction() as transaction:
            log_runs(transaction, [run.failed(error) for run in runs])
        raise


@contextmanager
def logged_run(
    warehouse: Warehouse,
    search_text: str | None = None,
    mark: datetime | None = None,
    batch_id: str | None = None,
) -> Iterator[Run]:
    """Start a run at the current time, log it as ``running``, and yield it."""
    now = datetime.now(UTC)
    run = Run(
        batch_id or new_batch_id(now), now, search_text, format_utc_timestamp(mark)
    )
    with running(warehouse, [run]):
        yield run
