"""Build all exact reports from a single deduplication pass and publish them together."""

from pyspark.sql import DataFrame

from starmart.operators.dedup import keep_first
from starmart.reports import demand, fleet, revenue, routes
from starmart.schema import POSITION
from starmart.sinks.lease import sole_writer
from starmart.sinks.warehouse import LoadedTable, Warehouse
from starmart.sources.lookup import require_unique_ids
from starmart.storage import scratch_folder, materialize


def build_reports(trips: DataFrame, zones: DataFrame) -> dict[str, DataFrame]:
    """Build the reports from deduplicated trips, keyed by query name."""
    return {
        "daily_zone_summary": revenue.summarize_zone_days(trips, zones),
        "revenue_cube": revenue.cube_revenue(trips, zones),
        "vendor_remittance": revenue.sum_remittances(trips),
        "airport_traffic": revenue.count_airport_trips(trips, zones),
        "fare_by_rate_and_distance": revenue.compare_fares_per_mile(trips),
        "zone_payment_and_tips": revenue.compare_payments_and_tips(trips),
        "weekday_hour_demand": demand.rank_weekly_hours(trips, zones),
        "rolling_zone_demand": demand.compute_rolling_pickups(trips, zones),
        "zone_net_flow": demand.compute_net_zone_flows(trips),
        "borough_flow_matrix": routes.count_borough_flows(trips, zones),
        "top_routes_by_borough": routes.rank_busiest_routes(trips, zones),
        "route_travel_times": routes.measure_travel_times(trips),
        "peak_trips_in_progress": fleet.find_daily_peaks(trips),
        "next_pickup_wait": fleet.measure_waits(trips),
        "shareable_trips": fleet.count_shareable_trips(trips),
    }


def refresh_reports(
    records: DataFrame, zones: DataFrame, target: Warehouse
) -> list[LoadedTable]:
    """Overwrite each report's table in ``target``.

    Deduplication compares entire records and dominates the cost of a standalone report. Here it
    runs once, and each report reads only the columns it needs from the materialized trips.
    """
    require_unique_ids(zones)
    with sole_writer(target.spark, target.work_folder), scratch_folder(
        target.spark
    ) as scratch_dir:
        trips = materialize(keep_first(records, POSITION), scratch_dir)
        return target.publish(build_reports(trips, zones))
