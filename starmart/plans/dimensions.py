"""The four small dimensions, built from the codes and location ids in each month's trips."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from starmart.functions.values import code_to_label
from starmart.operators.reshape import explode_variants
from starmart.schema import PAYMENT_TYPE_NAMES, PERIOD, RATE_CODE_NAMES
from starmart.sources.lookup import with_zone_attributes


@dataclass(frozen=True)
class Dimension:
    """A dimension built from the distinct values of the trip column ``source``, including null.

    Member names come from ``labels`` if given, otherwise from the zone lookup. Unknown values are
    kept as members with null names, so every fact row has a matching dimension row.
    """

    role: str
    source: str
    labels: Mapping[int, str] | None = None

    @property
    def table(self) -> str:
        """The name of the published table."""
        return f"{self.role}_dim"

    @property
    def key(self) -> str:
        """The name of the key column in both this dimension and the fact table."""
        return f"{self.role}_id"

    def foreign_key(self) -> Column:
        """Return the source column aliased to its foreign key name in the star schema."""
        return col(self.source).alias(self.key)

    def build(self, members: DataFrame) -> DataFrame:
        """Build the dimension table from the output of ``extract_distinct_members``.

        Location dimensions also require the columns added by ``with_member_zones``.
        """
        member_id = col("member_id")
        if self.labels:
            attributes = {"name": code_to_label(member_id, self.labels)}
        else:
            attributes = {"borough": col("borough"), "zone": col("zone")}
        return members.where(col("table_name") == self.table).select(
            PERIOD,
            member_id.alias(self.key),
            *(expr.alias(f"{self.role}_{name}") for name, expr in attributes.items()),
        )


RATE_CODE = Dimension("rate_code", "RatecodeID", RATE_CODE_NAMES)
PICKUP_LOCATION = Dimension("pickup_location", "PULocationID")
DROPOFF_LOCATION = Dimension("dropoff_location", "DOLocationID")
PAYMENT_TYPE = Dimension("payment_type", "payment_type", PAYMENT_TYPE_NAMES)
DIMENSIONS = (RATE_CODE, PICKUP_LOCATION, DROPOFF_LOCATION, PAYMENT_TYPE)


def unpivot_members(
    records: DataFrame, dimensions: Sequence[Dimension] = DIMENSIONS
) -> DataFrame:
    """Unpivot to one ``(source_period, table_name, member_id)`` row per record and dimension."""
    variants = (
        {"table_name": lit(d.table), "member_id": col(d.source)} for d in dimensions
    )
    return records.select(PERIOD, explode_variants(*variants))


def extract_distinct_members(
    records: DataFrame, dimensions: Sequence[Dimension] = DIMENSIONS
) -> DataFrame:
    """Return each month's distinct dimension members in one scan of either raw records or trips."""
    return unpivot_members(records, dimensions).distinct()


def with_member_zones(members: DataFrame, zones: DataFrame) -> DataFrame:
    """Add each member's ``borough`` and ``zone`` from the zone lookup, or null if unmatched."""
    return with_zone_attributes(
        members, zones, "member_id", borough="Borough", zone="Zone"
    )
