"""Preview the changes a refresh would make, without overwriting any table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, lit, when

from starmart.errors import StarmartError
from starmart.files import exists
from starmart.operators.dedup import merge_copies
from starmart.operators.reshape import union_by_name
from starmart.plans.dimensions import DIMENSIONS
from starmart.plans.star import (
    DATETIME_DIM,
    FACT_TABLE,
    TABLE_KEYS,
    StarSchema,
    empty_star,
    join_datetimes,
    prepare_star,
    drop_period,
)
from starmart.schema import DROPOFF, NULL_TOKENS, PICKUP
from starmart.sinks.manifest import read_manifest
from starmart.sinks.warehouse import Warehouse
from starmart.sources.landing import find_latest_month, read_months
from starmart.sources.lookup import read_zone_lookup


def preview_refresh(
    source: str,
    lookup: str,
    target: Warehouse,
    as_of: date,
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Return the trips and dimension members that ``refresh`` would add or remove in ``target``.

    The target is not modified. Raises on input that a refresh would reject, and also if the
    target's last load is incomplete, because its tables are then inconsistent with each other.
    """
    spark = target.spark
    records = read_months(spark, [find_latest_month(spark, source, as_of)])
    published = _read_published_star(target)
    incoming = prepare_star(records, read_zone_lookup(spark, lookup, null_tokens))
    return compare_stars(published, drop_period(incoming))


def compare_stars(old: StarSchema, new: StarSchema) -> DataFrame:
    """Return one row per trip or dimension member found in only one of two published star schemas.

    ``row_key`` is its key in that schema. Trips are matched by content, so a corrected trip appears
    as a removal and an addition, and a trip that was only renumbered is omitted.
    """
    sides = {False: old, True: new}
    trips = union_by_name(
        _get_tagged_trips(star, is_new) for is_new, star in sides.items()
    )
    members = union_by_name(
        _get_tagged_members(star, is_new) for is_new, star in sides.items()
    )
    change_kind = when(bool_and("is_new"), "added").when(~bool_or("is_new"), "removed")
    content_columns = trips.drop("is_new", "trip_id").columns
    changes = [
        merge_copies(
            trips,
            content_columns,
            {"change_kind": change_kind, "row_key": F.min("trip_id")},
        ).select(
            _table_name_column(FACT_TABLE),
            "change_kind",
            "row_key",
            PICKUP,
            DROPOFF,
            "total_amount",
        ),
        members.groupBy("table_name", "row_key").agg(change_kind.alias("change_kind")),
    ]
    return union_by_name(changes).where(col("change_kind").isNotNull())


def _read_published_star(target: Warehouse) -> StarSchema:
    if exists(target.spark, target.manifest_path()) and not read_manifest(target):
        raise StarmartError(
            "The last load of the target is under way or has broken off"
        )
    if not target.holds(FACT_TABLE):
        return drop_period(empty_star(target.spark))
    return {name: target.read(name) for name in TABLE_KEYS}


def _get_tagged_trips(star: StarSchema, is_new: bool) -> DataFrame:
    datetimes = star[DATETIME_DIM].select("datetime_id", PICKUP, DROPOFF)
    trips = join_datetimes(star[FACT_TABLE], datetimes).drop("datetime_id")
    return trips.withColumn("is_new", lit(is_new))


def _get_tagged_members(star: StarSchema, is_new: bool) -> DataFrame:
    keys = (
        star[dimension.table].select(
            _table_name_column(dimension.table), col(dimension.key).alias("row_key")
        )
        for dimension in DIMENSIONS
    )
    return union_by_name(keys).withColumn("is_new", lit(is_new))


def _table_name_column(table_name: str) -> Column:
    return lit(table_name).alias("table_name")
