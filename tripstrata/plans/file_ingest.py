"""Load staged monthly files into the raw layer, continuing past corrupt files.

Rows are keyed by their position in the file, so a load is a scan and four writes with no shuffle.
"""

import logging
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tripstrata.functions.months import month_range, resolve_run_date
from tripstrata.layout import TRIP_SCHEMA
from tripstrata.operators.conform import (
    SchemaMismatchError,
    conform_to_schema,
    validate_schema,
)
from tripstrata.operators.contexts import with_processed_date
from tripstrata.operators.joins import union_all
from tripstrata.plans.ingest import MONTHS_PER_COMMIT, build_load_report
from tripstrata.runtime.session import run_concurrently
from tripstrata.sources.monthly_file import (
    MonthlyFile,
    UnreadableFileError,
    input_faults,
)
from tripstrata.sources.raw_layer import RawLayer
from tripstrata.sources.staging import StagingFolder

logger = logging.getLogger(__name__)


class ValidatedMonth(NamedTuple):
    """A staged month that passed validation, with the signature of its source files."""

    file: MonthlyFile
    signature: str


def load_staged_months(
    staging_dir: str,
    start: str,
    end: str,
    layer: RawLayer,
    run_date: str | None = None,
    allow_drift: bool = False,
    months_per_commit: int = MONTHS_PER_COMMIT,
) -> DataFrame:
    """Incrementally load the staged months in a range and return each month's status.

    A month is `skipped` (already in the ledger), `missing` (not staged), `failed` (some of its
    data is unreadable), `rejected` (schema mismatch) or `loaded`. Only loaded months are written
    and recorded, so the next run retries those that did not load. With `allow_drift`, missing
    columns are filled with null and extra columns are dropped instead of rejecting the month.
    """
    months = month_range(start, end)
    folder = StagingFolder(layer.spark, staging_dir)
    loaded_months = layer.ledger.months()
    statuses = {
        month: "skipped" if month in loaded_months else "missing" for month in months
    }
    pending_months = folder.staged(
        [month for month in months if month not in loaded_months]
    )
    validated, errors = validate_staged_months(folder, pending_months, allow_drift)
    load_validated_months(validated, layer, run_date, months_per_commit)
    return build_ingest_report(layer, statuses, validated, errors)


def reload_months(
    folder: StagingFolder,
    months: Sequence[str],
    layer: RawLayer,
    run_date: str | None = None,
) -> None:
    """Load the staged `months` that are new or changed. Raise if any fails validation."""
    validated, errors = validate_staged_months(
        folder, find_changed_months(folder, months, layer)
    )
    for month, error in errors.items():
        raise type(error)(f"{folder.path(month)}: {error}") from error
    load_validated_months(validated, layer, run_date)


def find_changed_months(
    folder: StagingFolder, months: Sequence[str], layer: RawLayer
) -> list[str]:
    """Return the staged `months` that are not loaded yet or whose file signature has changed."""
    entries = layer.ledger.current()
    loaded = [month for month in months if month in entries]
    signatures = dict(
        zip(
            loaded,
            run_concurrently(
                layer.spark, [partial(folder.signature, m) for m in loaded]
            ),
        )
    )
    return [
        month
        for month in months
        if month not in entries or signatures[month] != entries[month].signature
    ]


def validate_staged_months(
    folder: StagingFolder, months: Sequence[str], allow_drift: bool = False
) -> tuple[dict[str, ValidatedMonth], dict[str, Exception]]:
    """Fully decode each month and validate its schema. Return valid months and errors by month."""
    validated, errors = {}, {}

    def validate_month(month: str) -> None:
        try:
            # Compute the signature first, so a file arriving mid-read marks the month as changed.
            signature = folder.signature(month)
            with input_faults():
                file = MonthlyFile(folder.spark, folder.path(month), mergeSchema="true")
                partial_columns = file.read_through()
            validate_schema(file.rows.schema, TRIP_SCHEMA, allow_drift)
            if partial_columns and not allow_drift:
                raise SchemaMismatchError(
                    f"some files lack {', '.join(sorted(partial_columns))}"
                )
            validated[month] = ValidatedMonth(file, signature)
        except (UnreadableFileError, SchemaMismatchError) as error:
            logger.warning("%s: %s", folder.path(month), error)
            errors[month] = error

    run_concurrently(folder.spark, [partial(validate_month, month) for month in months])
    return validated, errors


def load_validated_months(
    validated_months: Mapping[str, ValidatedMonth],
    layer: RawLayer,
    run_date: str | None = None,
    months_per_commit: int = MONTHS_PER_COMMIT,
) -> None:
    """Write validated months to the raw layer, overwriting any existing data for them."""
    run_date = resolve_run_date(run_date)
    signatures = {
        month: validated.signature for month, validated in validated_months.items()
    }
    for batch in batched(sorted(validated_months), months_per_commit):
        keyed_df = union_all(
            _read_with_keys(validated_months[month].file, month) for month in batch
        )
        layer.load(
            with_processed_date(keyed_df, run_date),
            batch,
            run_date,
            signatures=signatures,
        )


def build_ingest_report(
    layer: RawLayer,
    statuses: Mapping[str, str],
    loaded: Mapping[str, ValidatedMonth],
    errors: Mapping[str, Exception],
) -> DataFrame:
    """Build the load report, overriding `statuses` for loaded, rejected and failed months."""
    outcomes = dict.fromkeys(loaded, "loaded") | {
        month: "rejected" if isinstance(error, SchemaMismatchError) else "failed"
        for month, error in errors.items()
    }
    counts = {month: validated.file.count() for month, validated in loaded.items()}
    return build_load_report(layer.spark, {**statuses, **outcomes}, counts)


def _read_with_keys(file: MonthlyFile, month: str) -> DataFrame:
    trips = conform_to_schema(file.with_trip_id(), TRIP_SCHEMA, keep=["trip_id"])
    return trips.withColumn("source_month", lit(month))
