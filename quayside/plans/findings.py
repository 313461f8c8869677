"""Write data quality findings, log warnings and optionally fail the job."""

import logging
from collections.abc import Callable, Collection, Mapping

from pyspark.sql import DataFrame

from quayside.errors import DataQualityError
from quayside.runtime import run_concurrently, snapshot_all
from quayside.sources.buckets import Buckets
from quayside.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

Tables = Mapping[str, DataFrame]


def report(
    warehouse: Warehouse,
    findings: Tables,
    *,
    stop: bool = False,
    harmless: Collection[str] = (),
) -> None:
    """Write each check's findings to `quality.<name>`. With `stop`, raise if any check not in `harmless` has rows."""
    row_counts = warehouse.overwrite_all(
        {f"quality.{name}": df for name, df in findings.items()}
    )
    violation_counts = {
        name: count for name in findings if (count := row_counts[f"quality.{name}"])
    }
    for name, count in violation_counts.items():
        log.warning(
            "%s: %d rows, see %s", name, count, warehouse.folder(f"quality.{name}")
        )
    fatal_counts = {
        name: count for name, count in violation_counts.items() if name not in harmless
    }
    if stop and fatal_counts:
        raise DataQualityError(fatal_counts)


def store_and_report(
    warehouse: Warehouse,
    tables: Tables,
    validate_inputs: Callable[[], Tables],
    *,
    stop: bool = False,
    buckets: Mapping[str, Buckets] | None = None,
) -> None:
    """Write `tables` and `report` on their inputs. The report runs first if `stop` is set, otherwise concurrently."""
    jobs = {
        "report": lambda: report(warehouse, validate_inputs(), stop=stop),
        "store": lambda: warehouse.overwrite_all(tables, buckets),
    }
    if stop:
        jobs.pop("report")()
    run_concurrently(warehouse.spark, jobs)


def store_and_check(
    warehouse: Warehouse,
    tables: Tables,
    validate: Callable[[Tables], Tables],
    *,
    stop: bool,
    harmless: Collection[str] = (),
    buckets: Mapping[str, Buckets] | None = None,
) -> None:
    """Write `tables`, computing each only once, and `report` the findings from `validate`.

    With `stop`, validation runs on a staging copy so that a failure leaves the existing tables intact.
    Otherwise staging is unnecessary and validation runs on the written tables.
    """
    if stop:
        staged = snapshot_all(tables)
        report(warehouse, validate(staged), stop=True, harmless=harmless)
        warehouse.overwrite_all(staged, buckets)
    else:
        warehouse.overwrite_all(tables, buckets)
        report(warehouse, validate({table: warehouse.read(table) for table in tables}))
