"""Zone graph queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from starmart.network.communities import refine_communities
from starmart.network.edges import traffic_edges, travel_time_edges
from starmart.network.pagerank import pagerank
from starmart.network.paths import all_pairs_shortest_paths
from starmart.sources.tables import read_raw_zones, read_trips


def zone_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's PageRank score in the trip network."""
    ranks = pagerank(traffic_edges(read_trips(spark, data_dir)))
    return ranks.select("node", "score", "weight_out", "weight_in").toDF(
        "location_id", "score", "trips_out", "trips_in"
    )


def zone_fastest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fastest path for each connected zone pair, including pairs with no direct trips."""
    paths = all_pairs_shortest_paths(travel_time_edges(read_trips(spark, data_dir)))
    return paths.toDF("from_id", "to_id", "path_seconds", "legs", "direct_seconds")


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster zones into service regions with mostly internal trips, starting from boroughs."""
    boroughs = read_raw_zones(spark, data_dir).select("LocationID", "Borough")
    communities = refine_communities(
        traffic_edges(read_trips(spark, data_dir)), boroughs.toDF("node", "group")
    )
    return communities.toDF("location_id", "trip_count", "community_id")
