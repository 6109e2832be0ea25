"""Slowly changing location dimension: current state, version history and point-in-time lookups.

A revision replaces all three attributes of a zone as of its ``effective_at``. Revisions may arrive
late, duplicated or out of order. Null tokens must already have been converted to null.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    explode,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import StructType

from starmart.functions.values import all_not_null
from starmart.operators.asof import as_of_join
from starmart.operators.joins import lookup_join
from starmart.schema import (
    PERIOD,
    PICKUP,
    POSITION,
    ROUTE,
    ZONE_SCHEMA,
    ZONE_ATTRIBUTES,
)
from starmart.sinks.alternating import DoubleBufferedTable
from starmart.sinks.lease import sole_writer
from starmart.storage import replace_table

_ATTRIBUTES_TYPE = StructType([ZONE_SCHEMA[name] for name in ZONE_ATTRIBUTES])
_REVISION_TYPE = (
    StructType()
    .add("effective_at", "timestamp_ntz")
    .add("revision_id", "long")
    .add("texts", _ATTRIBUTES_TYPE)
)
_MEMBER_SCHEMA = (
    StructType(list(ZONE_SCHEMA))
    .add("revision_id", "long")
    .add("outcome", "string")
    .add("listed", _ATTRIBUTES_TYPE)
    .add("revision", _REVISION_TYPE)
)


class LocationDimension:
    """SCD Type 1 dimension with one row per location id, holding its latest attributes.

    Each row also stores the lookup attributes and its latest revision. Merging revisions is then a
    max aggregation, so it is idempotent and independent of batch order.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = DoubleBufferedTable(spark, folder, _MEMBER_SCHEMA)

    def read(self) -> DataFrame:
        """Read members; ``outcome`` is ``unchanged``, ``updated``, ``inserted`` or ``inferred``."""
        return self._table.read().select(*ZONE_SCHEMA.names, "revision_id", "outcome")

    def add_listed(self, zones: DataFrame) -> None:
        """Upsert the lookup attributes, which apply unless a revision overrides them."""
        self._merge(
            zones.select("LocationID", struct(*ZONE_ATTRIBUTES).alias("newly_listed"))
        )

    def add_observed(self, records: DataFrame) -> None:
        """Insert an inferred member for each trip location id missing from the dimension."""
        ids = records.select(explode(array(*ROUTE)).alias("LocationID"))
        self._merge(ids.where(all_not_null("LocationID")).distinct())

    def apply_revisions(self, revisions: DataFrame) -> None:
        """Upsert each id's latest revision, ordered by ``effective_at`` then ``revision_id``."""
        revision = struct(
            "effective_at", "revision_id", struct(*ZONE_ATTRIBUTES).alias("texts")
        )
        self._merge(
            _filter_valid_revisions(revisions).select(
                "LocationID", revision.alias("revision")
            )
        )

    def _merge(self, changes: DataFrame) -> None:
        lookup_attributes = col("listed")
        revision = col("revision")
        attributes = coalesce(revision["texts"], lookup_attributes)
        outcome = (
            when(attributes.isNull(), "inferred")
            .when(lookup_attributes.isNull(), "inserted")
            .when(attributes != lookup_attributes, "updated")
            .otherwise("unchanged")
        )
        with sole_writer(self._table.spark, self._table.path):
            existing = self._table.read().withColumn(
                "newly_listed", lit(None).cast(_ATTRIBUTES_TYPE)
            )
            members = (
                existing.unionByName(changes, allowMissingColumns=True)
                .groupBy("LocationID")
                .agg(
                    coalesce(F.max("newly_listed"), F.max(lookup_attributes)).alias(
                        "listed"
                    ),
                    F.max(revision).alias("revision"),
                )
            )
            derived_columns = {
                **{name: attributes[name] for name in ZONE_ATTRIBUTES},
                "revision_id": revision["revision_id"],
                "outcome": outcome,
            }
            self._table.replace(members.withColumns(derived_columns))


def update_versions(zones: DataFrame, revisions: DataFrame, folder: str) -> DataFrame:
    """Apply a batch of revisions to the history in ``<folder>/versions`` and return the result.

    Every revision is also appended to ``<folder>/revisions``, because a no-op revision can become
    a separate version when a backdated revision is later inserted just before it.
    """
    spark = zones.sparkSession
    with sole_writer(spark, folder):
        revisions.write.mode("append").parquet(f"{folder}/revisions")
        all_revisions = spark.read.schema(revisions.schema).parquet(
            f"{folder}/revisions"
        )
        return replace_table(
            build_zone_versions(zones, all_revisions), f"{folder}/versions"
        )


def build_zone_versions(zones: DataFrame, revisions: DataFrame) -> DataFrame:
    """Build SCD Type 2 zone versions, from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).

    The lookup row is the first version and has a null ``valid_from``. A revision that leaves the
    attributes unchanged does not create a version.
    """
    changes = _deduplicate_revisions(revisions).withColumnRenamed(
        "effective_at", "valid_from"
    )
    zone_window = Window.partitionBy("LocationID").orderBy(
        asc_nulls_first("valid_from")
    )
    attributes = struct(*ZONE_ATTRIBUTES)
    return (
        zones.unionByName(changes, allowMissingColumns=True)
        .withColumn(
            "changed", ~attributes.eqNullSafe(lag(attributes).over(zone_window))
        )
        .where("changed")
        .select(
            "LocationID",
            row_number().over(zone_window).alias("version_no"),
            *ZONE_ATTRIBUTES,
            "valid_from",
            lead("valid_from").over(zone_window).alias("valid_to"),
        )
        .withColumn("is_current", col("valid_to").isNull())
    )


def join_zones_as_of_pickup(
    trips: DataFrame, zones: DataFrame, revisions: DataFrame
) -> DataFrame:
    """Join each trip to the borough and zone name in effect at its pickup time.

    Trips before a zone's first revision, or with a null pickup time, use the lookup attributes.
    """
    zone_id = col("LocationID").alias("PULocationID")
    zone_names = struct("Borough", "Zone")
    changes = _deduplicate_revisions(revisions).select(
        zone_id, "effective_at", "revision_id", zone_names.alias("revised")
    )
    pickups = trips.select(PERIOD, POSITION, "PULocationID", PICKUP)
    joined = as_of_join(pickups, changes, "PULocationID", PICKUP, "effective_at")
    return (
        lookup_join(
            joined, zones.select(zone_id, zone_names.alias("listed")), ["PULocationID"]
        )
        .withColumn("names", coalesce("revised", "listed"))
        .select(PERIOD, POSITION, "PULocationID", "revision_id", "names.*")
    )


def _filter_valid_revisions(revisions: DataFrame) -> DataFrame:
    return revisions.where(all_not_null("LocationID", "effective_at"))


def _deduplicate_revisions(revisions: DataFrame) -> DataFrame:
    """Keep the valid revision with the highest ``revision_id`` per zone and ``effective_at``."""
    latest_revision = F.max(struct("revision_id", *ZONE_ATTRIBUTES))
    return (
        _filter_valid_revisions(revisions)
        .groupBy("LocationID", "effective_at")
        .agg(latest_revision.alias("revision"))
        .select("LocationID", "effective_at", "revision.*")
    )
