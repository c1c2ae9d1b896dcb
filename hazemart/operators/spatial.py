"""Exact neighbour searches between stations, without a cross join.

A search starts in the coarse grid cells around a station. In dense areas it descends into finer
cells, using bounding boxes to accept or prune whole cells. Stations with identical coordinates
are first deduplicated into a single point.
"""

from __future__ import annotations

from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazemart.functions import geo
from hazemart.operators.components import with_component
from hazemart.operators.weather import STATION_HOUR_KEY
from hazemart.session import estimate_num_tasks
from hazemart.sources.scratch import materialize
from hazemart.tables import WEATHER_MEASURES

POSITION_COLUMNS = ["latitude", "longitude"]

# Maximum distances for linking two stations into a site and for using another station's weather.
LINK_DISTANCE_M = 2000
SEARCH_RADIUS_M = 10_000

# Cell width is divided by the refinement factor while any cell holds more points than the capacity.
CELL_CAPACITY = 128
GRID_REFINEMENT_FACTOR = 8
MIN_CELL_WIDTH_M = 8

# Cells are broadcast up to this many points (about 50 MB). Above that they are shuffled: by cell
# and hour for the weather search, otherwise salted to spread a cell's probes over several tasks.
MAX_BROADCAST_POINTS = 400_000
TASKS_PER_CELL = 16


def group_stations_into_sites(
    stations: DataFrame, link_m: int = LINK_DISTANCE_M, capacity: int = CELL_CAPACITY
) -> DataFrame:
    """Cluster stations into sites: connected components of stations linked within ``link_m``.

    Returns each station with its ``site_code`` (the site's smallest station code), the site size
    and its number of direct ``neighbours``. All points in a cell of width ``link_m / 2`` are
    linked, so components are computed on the cell graph, whose size is independent of density.
    """
    width = link_m / 2
    if width < MIN_CELL_WIDTH_M:
        raise ValueError(f"link_m must be at least {2 * MIN_CELL_WIDTH_M}")
    points = (
        stations.groupBy(*POSITION_COLUMNS)
        .agg(F.count("*").alias("stations"))
        .withColumns(geo.to_cartesian())
        .withColumn("home", geo.grid_cell_id(width))
    )
    points = materialize(points, "points")
    cell_counts = materialize(
        _count_within_radius(points, link_m, width, capacity), "neighbours"
    )
    neighbour_counts = cell_counts.groupBy(*POSITION_COLUMNS, "home").agg(
        F.expr("sum(stations) - 1 AS neighbours")
    )
    point_components = with_component(
        neighbour_counts, "home", cell_counts.selectExpr("home AS a", "reached AS b")
    )
    members = materialize(
        stations.join(point_components, POSITION_COLUMNS).select(
            "station_code", "component", "neighbours"
        ),
        "sites",
    )
    sites = members.groupBy("component").agg(
        F.min("station_code").alias("site_code"), F.count("*").alias("site_stations")
    )
    # Spark can only split a skewed site across tasks if both sides of the join are reshuffled.
    return members.join(sites.hint("rebalance"), "component").select(
        "station_code", "site_code", "site_stations", "neighbours"
    )


def join_nearest_weather(
    hours: DataFrame,
    weather: DataFrame,
    stations: DataFrame,
    radius_m: int = SEARCH_RADIUS_M,
    capacity: int = CELL_CAPACITY,
) -> DataFrame:
    """Join each station-hour to the nearest station within ``radius_m`` with weather for that hour.

    Distances are compared in whole metres, and ties are broken by the smallest station code. If no
    donor station is found, the donor code, distance and weather measures are null.
    """
    max_chord = geo.max_chord_length(radius_m)
    station_coords = stations.select("station_code", *POSITION_COLUMNS).withColumns(
        geo.to_cartesian()
    )
    points = station_coords.drop("station_code").distinct()
    widths = _choose_cell_widths(points, 2 * max_chord, capacity)
    requested_hours = F.broadcast(hours.select("bucket_utc").distinct())
    donor_struct_sql = (
        f"struct(station_code AS donor_code, {', '.join(WEATHER_MEASURES)})"
    )
    donors = (
        weather.join(requested_hours, "bucket_utc", "left_semi")
        .join(stations, "station_code")
        .groupBy("bucket_utc", *POSITION_COLUMNS)
        .agg(F.expr(f"min({donor_struct_sql}) AS offer"))
        .withColumns(geo.to_cartesian())
    )
    donors = materialize(donors, "donors")
    num_donors = donors.count()
    probe_columns = [*STATION_HOUR_KEY, *geo.AXES]
    probes = hours.join(station_coords, "station_code").select(*probe_columns)
    num_tasks = estimate_num_tasks(
        hours.sparkSession, num_donors + hours.count() * capacity
    )

    def join_within_radius(cell_probes: DataFrame, boxes: DataFrame) -> DataFrame:
        """Join probes to boxes in range. The hour in the key spreads hot cells without salting."""
        key = ["cell", "bucket_utc"]
        if num_donors <= MAX_BROADCAST_POINTS:
            pairs = cell_probes.join(F.broadcast(boxes), key)
        else:
            partitioned_boxes = boxes.repartition(num_tasks, *key).hint("merge")
            pairs = cell_probes.repartition(num_tasks, *key).join(
                partitioned_boxes, key
            )
        return pairs.filter(geo.min_distance_to_box() < max_chord)

    def find_candidates(cell_probes: DataFrame, cell_donors: DataFrame) -> DataFrame:
        donor_boxes = cell_donors.select(
            "bucket_utc", "cell", *geo.point_bounding_box(), "offer"
        )
        candidate = F.struct(
            geo.chord_to_metres(geo.min_distance_to_box()).alias("distance_m"), "offer"
        )
        return join_within_radius(cell_probes, donor_boxes).select(
            *STATION_HOUR_KEY, candidate.alias("bid")
        )

    frontier, candidates_by_level = (
        _expand_to_neighbor_cells(probes, STATION_HOUR_KEY, widths[0], max_chord),
        [],
    )
    donors = donors.withColumn("cell", geo.grid_cell_id(widths[0]))
    for coarse_width, fine_width in pairwise(widths):
        # Refine only overfull cells, so one dense area adds no work elsewhere.
        overfull_cells = materialize(
            _find_overfull_cells(points, coarse_width, capacity), "crowded"
        )
        sparse_inputs = [
            df.join(overfull_cells, "cell", "left_anti") for df in (frontier, donors)
        ]
        candidates_by_level.append(find_candidates(*sparse_inputs))
        frontier, donors = (
            df.join(overfull_cells, "cell", "left_semi") for df in (frontier, donors)
        )
        child_cells = donors.groupBy(
            "bucket_utc", "cell", geo.grid_cell_id(fine_width).alias("child")
        )
        # Upper bound on the distance to the nearest donor. The 2 m tolerance keeps potential ties.
        upper_bound = (
            F.min(geo.max_distance_to_box()).over(Window.partitionBy(*STATION_HOUR_KEY))
            + 2
        )
        frontier = materialize(
            join_within_radius(frontier, child_cells.agg(*geo.bounding_box()))
            .withColumn("bound", upper_bound)
            .filter(geo.min_distance_to_box() <= F.col("bound"))
            .select(*probe_columns, F.col("child").alias("cell")),
            "frontier",
        )
        donors = donors.withColumn("cell", geo.grid_cell_id(fine_width))
    candidates = reduce(
        DataFrame.union, candidates_by_level, find_candidates(frontier, donors)
    )
    nearest = candidates.groupBy(*STATION_HOUR_KEY).agg(F.min("bid").alias("best"))
    return hours.join(nearest, STATION_HOUR_KEY, "left").select(
        *STATION_HOUR_KEY,
        "best.offer.donor_code",
        "best.distance_m",
        *[f"best.offer.{measure}" for measure in WEATHER_MEASURES],
    )


def _count_within_radius(
    points: DataFrame, radius_m: int, width: float, capacity: int
) -> DataFrame:
    """Count the stations within ``radius_m`` of each point, per target cell (``reached``)."""
    max_chord = geo.max_chord_length(radius_m)
    widths = [4 * width, *_choose_cell_widths(points, width, capacity)]
    num_points = points.count()
    probe_columns = [*POSITION_COLUMNS, "home", *geo.AXES]
    targets = points.withColumnRenamed("home", "reached")
    frontier = _expand_to_neighbor_cells(
        points.select(*probe_columns), POSITION_COLUMNS, widths[0], max_chord
    )
    matches_by_level = []
    for coarse_width, fine_width in pairwise(widths):
        boxes = targets.groupBy(
            "reached",
            geo.grid_cell_id(coarse_width).alias("cell"),
            geo.grid_cell_id(fine_width).alias("child"),
        ).agg(F.sum("stations").alias("stations"), *geo.bounding_box())
        pairs = _join_boxes_within_radius(frontier, boxes, max_chord, num_points)
        is_contained = geo.max_distance_to_box() < max_chord
        matches_by_level.append(pairs.filter(is_contained).drop("child"))
        frontier = pairs.filter(~is_contained).select(
            *probe_columns, F.col("child").alias("cell")
        )
    point_boxes = targets.select(
        "reached",
        geo.grid_cell_id(widths[-1]).alias("cell"),
        "stations",
        *geo.point_bounding_box(),
    )
    matches = reduce(
        DataFrame.unionByName,
        matches_by_level,
        _join_boxes_within_radius(frontier, point_boxes, max_chord, num_points),
    )
    return matches.groupBy(*POSITION_COLUMNS, "home", "reached").agg(
        F.sum("stations").alias("stations")
    )


def _join_boxes_within_radius(
    probes: DataFrame, boxes: DataFrame, max_chord: float, num_points: int
) -> DataFrame:
    """Join probes to the bounding boxes in their ``cell`` that are closer than ``max_chord``.

    Probes dominate the cost, so they are always the streamed side and stay distributed across all
    cores, even with few cells. ``num_points`` is an upper bound on the number of boxes.
    """
    key = ["cell"]
    if num_points <= MAX_BROADCAST_POINTS:
        pairs = probes.join(F.broadcast(boxes), key)
    else:
        num_tasks = probes.sparkSession.sparkContext.defaultParallelism
        key = [*key, "share"]
        salted_probes = probes.withColumn(
            "share", F.pmod(F.hash(*geo.AXES), F.lit(TASKS_PER_CELL))
        )
        replicated_boxes = boxes.withColumn(
            "share", F.explode(F.lit(list(range(TASKS_PER_CELL))))
        )
        pairs = (
            salted_probes.repartition(num_tasks, *key)
            .join(replicated_boxes.hint("merge"), key)
            .drop("share")
        )
    return pairs.filter(geo.min_distance_to_box() < max_chord)


def _choose_cell_widths(
    points: DataFrame, max_width: float, capacity: int
) -> list[float]:
    """Return widths from ``max_width`` down, until no cell is overfull or the minimum is reached."""
    widths = [max_width]
    while widths[-1] / GRID_REFINEMENT_FACTOR >= MIN_CELL_WIDTH_M:
        if _find_overfull_cells(points, widths[-1], capacity).isEmpty():
            break
        widths.append(widths[-1] / GRID_REFINEMENT_FACTOR)
    return widths


def _find_overfull_cells(points: DataFrame, width: float, capacity: int) -> DataFrame:
    """Return each ``cell`` of the given width that holds more than ``capacity`` points."""
    cell_counts = points.groupBy(geo.grid_cell_id(width).alias("cell")).count()
    return cell_counts.filter(f"count > {capacity}").select("cell")


def _expand_to_neighbor_cells(
    probes: DataFrame, key: list[str], width: float, max_chord: float
) -> DataFrame:
    """Explode each probe into one row per surrounding cell of the coarsest grid.

    Probes are small but fan out, so they are repartitioned across all cores rather than by size.
    """
    repartitioned = probes.repartition(
        probes.sparkSession.sparkContext.defaultParallelism, *key
    )
    return repartitioned.withColumn(
        "cell", F.explode(geo.neighbor_cell_ids(width, max_chord))
    )
