"""The scheduled daily refresh, with a run log that records the outcome of each run."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from starmart.errors import NoMonthError
from starmart.jobs.refresh import refresh
from starmart.operators.reshape import literal_frame
from starmart.plans.star import TABLE_KEYS, describe_tables
from starmart.schema import PERIOD
from starmart.sinks.lease import sole_writer
from starmart.sinks.partitioned import PartitionedTable
from starmart.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)

_RUN_LOG_SCHEMA = (
    StructType()
    .add("as_of", "date")
    .add("table_name", "string")
    .add(PERIOD, "string")
    .add("row_count", "long")
    .add("succeeded", "boolean")
    .add("failure", "string")
)


def run_daily_refresh(
    source: str, lookup: str, target: Warehouse, as_of: date, **options
) -> bool:
    """Run one day's refresh, log the published row counts, and return whether a month was found.

    ``options`` are passed to ``refresh``. Missed days are not backfilled. A failed run is logged
    with a null month, zero rows and the exception type in ``failure``, then the error is re-raised.
    Only ``NoMonthError`` is suppressed: with no month to load, the tables are left unchanged.
    """
    run_log = _get_run_log_table(target)

    def write_run_log(
        table_stats: DataFrame, period: str | None, failure: str | None
    ) -> None:
        outcome = {
            "as_of": as_of,
            PERIOD: period,
            "succeeded": not failure,
            "failure": failure,
        }
        entries = table_stats.withColumns(
            {name: lit(value) for name, value in outcome.items()}
        )
        run_log.replace_partitions(entries.to(_RUN_LOG_SCHEMA))

    with sole_writer(target.spark, run_log.path):
        try:
            period = refresh(source, lookup, target, as_of, **options).period
        except Exception as error:
            # Store only the exception type, since a connector's message may contain credentials.
            zero_counts = [(name, 0) for name in TABLE_KEYS]
            stats = literal_frame(
                target.spark, zero_counts, "table_name STRING, row_count BIGINT"
            )
            write_run_log(stats, None, type(error).__name__)
            if not isinstance(error, NoMonthError):
                raise
            log.warning("The run for %s failed: %s", as_of, error)
            return False
        write_run_log(
            describe_tables({name: target.read(name) for name in TABLE_KEYS}),
            period,
            None,
        )
        return True


def read_run_log(target: Warehouse) -> DataFrame:
    """Return one row per run date and table; a date that was rerun shows only its latest run."""
    return _get_run_log_table(target).read()


def _get_run_log_table(target: Warehouse) -> PartitionedTable:
    return PartitionedTable(
        target.spark, f"{target.work_folder}/runs", _RUN_LOG_SCHEMA, ["as_of"]
    )
