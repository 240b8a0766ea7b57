"""Site-wide area reports: usage, occupancy, flows and polygon coverage."""

from pyspark.sql import DataFrame, SparkSession

from zoneflow.analytics import floor, flows, network, occupancy, sketches
from zoneflow.functions.positions import with_point
from zoneflow.operators.presence import presence_by_area
from zoneflow.plans import settings
from zoneflow.plans.outputs import create_parquet_store
from zoneflow.site import Site


def presence_all_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute presence per device and area, including each device's order of arrival."""
    return presence_by_area(Site(spark, data_dir).sightings())


def dwell_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each area's daily visitors by dwell category."""
    return occupancy.dwell_category_mix(Site(spark, data_dir).sightings())


def area_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize sightings into visits per device and area."""
    return occupancy.area_visits(Site(spark, data_dir).sightings())


def area_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-free hourly series of device counts and concurrent occupancy per area."""
    site = Site(spark, data_dir)
    return occupancy.compute_hourly_occupancy(
        site.sightings(), site.areas, settings.TWO_WEEK_RANGE
    )


def daily_peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily peak occupancy per area, treating devices as present during short ping gaps."""
    return occupancy.daily_peak_occupancy(Site(spark, data_dir).sightings())


def area_flow_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute entries, exits and remaining occupancy per area and 15-minute window."""
    return occupancy.area_flow_balance(Site(spark, data_dir).sightings())


def origin_destination_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute device counts and transit times for every ordered pair of areas."""
    return flows.origin_destination_matrix(Site(spark, data_dir).sightings())


def compare_transit_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each pair of areas for a week-over-week shift in transit times."""
    site = Site(spark, data_dir)
    weeks = (settings.FIRST_WEEK_RANGE, settings.SECOND_WEEK_RANGE)
    return flows.compare_transits(*map(site.sightings, weeks))


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent three-area routes."""
    return flows.top_routes(Site(spark, data_dir).sightings())


def area_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and duration of direct moves between areas."""
    site = Site(spark, data_dir)
    return flows.area_moves(site.points(), site.index)


def frequent_area_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of areas visited by the same device, in any order."""
    return flows.frequent_area_sets(Site(spark, data_dir).sightings())


def fastest_area_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-pairs shortest paths over the observed hops, weighted by typical travel time."""
    return network.fastest_area_paths(Site(spark, data_dir).sightings())


def destination_reach_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of reaching each terminal's lounge from each area."""
    return network.compute_reach_probabilities(
        Site(spark, data_dir).sightings(), settings.LOUNGES
    )


def area_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find areas that share pings, which double-counts dwell and causes ties in route order."""
    site = Site(spark, data_dir)
    return floor.area_overlaps(site.points(), site.index)


def position_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ping counts, device counts and the peak hour of day per five-metre grid cell."""
    return floor.position_heatmap(Site(spark, data_dir).points())


def dwell_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected high-density regions and how much of their traffic is outside all areas."""
    site = Site(spark, data_dir)
    return floor.dwell_hotspots(site.points(), site.index)


def nearest_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest area for each unmatched ping, to detect polygons drawn too tightly."""
    site = Site(spark, data_dir)
    return floor.nearest_area(with_point(site.pings()), site.areas, site.index)


def approx_area_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist a visitor sketch per area and day, then roll them up into estimated totals."""
    daily_sketches = sketches.build_daily_visitor_sketches(
        Site(spark, data_dir).sightings()
    )
    return sketches.roll_up_visitors(
        create_parquet_store(spark, "sketches").save("visitors", daily_sketches)
    )


def approx_shared_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the size of the visitor intersection and union for each pair of areas."""
    return sketches.estimate_visitor_overlap(Site(spark, data_dir).sightings())


def approx_transit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail transit times between all pairs of areas."""
    return sketches.estimate_transit_quantiles(Site(spark, data_dir).sightings())


def approx_busiest_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: addresses that send at least 1% of an area's pings."""
    return sketches.find_heavy_hitters(Site(spark, data_dir).sightings())
