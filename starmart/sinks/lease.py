"""Lease-based single-writer locking for any shared file system."""

import logging
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

from starmart.errors import TargetBusyError
from starmart.files import list_folder, temporary_child, write_text

log = logging.getLogger(__name__)

LEASE_SECONDS = 600.0


@contextmanager
def sole_writer(
    spark: SparkSession, folder: str, lease_seconds: float = LEASE_SECONDS
) -> Iterator[None]:
    """Hold the write lease on ``folder`` for a ``with`` block, or raise ``TargetBusyError``.

    Each run writes its own lease file before checking for others, so if two runs race, at least
    one detects the conflict and aborts. A heartbeat thread renews the lease. A lease left by a
    crashed run expires after ``lease_seconds``, so no manual cleanup is needed.
    """
    lease_dir = f"{folder}/_leases"
    app_id = spark.sparkContext.applicationId
    with temporary_child(spark, lease_dir) as lease_path:
        write_text(spark, lease_path, app_id)
        mtimes = {entry.name: entry.modified for entry in list_folder(spark, lease_dir)}
        now = mtimes.pop(lease_path.rsplit("/", 1)[-1])
        conflicting_leases = [
            name for name, mtime in mtimes.items() if now - mtime < lease_seconds
        ]
        if conflicting_leases:
            raise TargetBusyError(
                f"Another run holds the lease {lease_dir}/{conflicting_leases[0]}"
            )

        stop_event = threading.Event()

        def run_heartbeat() -> None:
            while not stop_event.wait(lease_seconds / 5):
                try:
                    write_text(spark, lease_path, app_id)
                except Py4JError:
                    log.warning(
                        "Could not renew %s; trying again", lease_path, exc_info=True
                    )

        heartbeat_thread = threading.Thread(target=run_heartbeat, daemon=True)
        heartbeat_thread.start()
        try:
            yield
        finally:
            stop_event.set()
            heartbeat_thread.join()
