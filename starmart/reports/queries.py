"""Report entry points for a data directory. ``target`` defaults to a new shared directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from starmart.operators.reshape import union_by_name
from starmart.reports import demand, estimates, fleet, revenue, routes
from starmart.reports.bundle import refresh_reports
from starmart.sinks.warehouse import FolderWarehouse
from starmart.sources.tables import read_records, read_trips, read_zones
from starmart.storage import new_folder, replace_table


def daily_zone_summary(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the daily pickup zone summary table used by dashboards."""
    summary = revenue.summarize_zone_days(
        read_trips(spark, data_dir), read_zones(spark, data_dir)
    )
    return replace_table(
        summary, f"{target or new_folder(spark, 'summary')}/daily_zone_summary"
    )


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips and revenue by month, pickup borough and payment label, with all subtotals."""
    return revenue.cube_revenue(
        read_trips(spark, data_dir), read_zones(spark, data_dir)
    )


def vendor_remittance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return taxes, surcharges and tolls collected and refunded, by vendor and month."""
    return revenue.sum_remittances(read_trips(spark, data_dir))


def airport_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly trips and revenue to and from each airport."""
    return revenue.count_airport_trips(
        read_records(spark, data_dir), read_zones(spark, data_dir)
    )


def fare_by_rate_and_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fare per mile by rate code and distance band."""
    return revenue.compare_fares_per_mile(read_trips(spark, data_dir))


def zone_payment_and_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment type breakdown and card tip rate for each pickup zone."""
    return revenue.compare_payments_and_tips(read_trips(spark, data_dir))


def weekday_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pickup demand by borough, weekday and hour."""
    return demand.rank_weekly_hours(
        read_trips(spark, data_dir), read_zones(spark, data_dir)
    )


def rolling_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-filled daily pickups per zone, with rolling 7-day totals and weekly growth."""
    return demand.compute_rolling_pickups(
        read_trips(spark, data_dir), read_zones(spark, data_dir)
    )


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly departures and arrivals per zone, with cumulative net inflow since midnight."""
    return demand.compute_net_zone_flows(read_trips(spark, data_dir))


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts between boroughs, with the count in the reverse direction."""
    return routes.count_borough_flows(
        read_trips(spark, data_dir), read_zones(spark, data_dir)
    )


def top_routes_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest routes for each month and pickup borough."""
    return routes.rank_busiest_routes(
        read_trips(spark, data_dir), read_zones(spark, data_dir)
    )


def route_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact median and p90 travel times by route and quarter of the day."""
    return routes.measure_travel_times(read_trips(spark, data_dir))


def peak_trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily peak concurrent trips, a lower bound on the active fleet size."""
    return fleet.find_daily_peaks(read_trips(spark, data_dir))


def next_pickup_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean wait from a dropoff to the next pickup in the same zone."""
    return fleet.measure_waits(read_trips(spark, data_dir))


def shareable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count single-rider trips on the same route that start within five minutes of each other."""
    return fleet.count_shareable_trips(read_trips(spark, data_dir))


def publish_reports(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate once, publish all exact reports and return each stored table's row count."""
    warehouse = FolderWarehouse(spark, target or new_folder(spark, "reports"))
    tables = refresh_reports(
        read_records(spark, data_dir), read_zones(spark, data_dir), warehouse
    )
    return union_by_name(
        warehouse.read(table.name).select(
            lit(table.name).alias("table_name"), count("*").alias("row_count")
        )
        for table in tables
    )


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of fares, tips, totals and distances, by month and overall."""
    return estimates.estimate_quantiles(read_records(spark, data_dir))


def approx_distinct_records(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update the stored sketches and estimate distinct records and routes, by month and to date."""
    sketches = estimates.DistinctSketches(
        spark, target or new_folder(spark, "sketches")
    )
    sketches.update(read_records(spark, data_dir))
    return sketches.estimates()


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return routes that account for at least 0.2% of raw records with both location ids."""
    return estimates.find_frequent_routes(read_records(spark, data_dir))
