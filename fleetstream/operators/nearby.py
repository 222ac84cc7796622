"""The nearest places to each of many others, without comparing every pair.

Positions become points on a sphere of radius 1, which is cut into cubes. The search starts with all
of the sphere and goes to smaller cubes level by level. A place's cube is dropped once enough nearer
places are known to exist, so only cubes around the answer are left to compare in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetstream.functions.geo import distance_km
from fleetstream.session import checkpoint_root

#: Candidates per seeking place, on average, from which comparing them is cheaper than another level.
CANDIDATES = 1_000

#: A cube's edge shrinks by 2 to this power from level to level, and to 2 to the power -DEEPEST at last.
STEP, DEEPEST = 2, 48

#: Room for rounding when a cube is dropped: 6 mm on the earth.
ROUNDING = 1e-9

_CUBE = ["i", "j", "k"]


def _points(df: DataFrame) -> DataFrame:
    """``df`` with ``x``, ``y`` and ``z`` on the unit sphere."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return df.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})


def _cube(level: int) -> list[Column]:
    return [F.floor((F.col(c) + 1) * float(2 ** level)).alias(i) for c, i in zip("xyz", _CUBE)]


def _reach(pick, gap) -> Column:
    """Distance from a point to a box, given the gap along one axis; ``pick`` combines its two sides."""
    return F.sqrt(sum(F.pow(pick(*gap(F.col(c), F.col(f"{c}0"), F.col(f"{c}1"))), 2) for c in "xyz"))


def _nearer_cubes(search: DataFrame, places: DataFrame, level: int, count: int) -> DataFrame:
    """Replace each seeker's cubes by the smaller ones that may hold one of its ``count`` nearest."""
    cubes = places.groupBy(*_cube(level)).agg(
        F.count("*").alias("n"), *(F.min(c).alias(f"{c}0") for c in "xyz"),
        *(F.max(c).alias(f"{c}1") for c in "xyz"))
    outer = cubes.withColumns({f"outer_{c}": F.shiftright(c, STEP) for c in _CUBE})
    inner = search.select("latitude", "longitude", "x", "y", "z",
                          *(F.col(c).alias(f"outer_{c}") for c in _CUBE)).join(
        outer, [f"outer_{c}" for c in _CUBE])
    least = _reach(lambda a, b: F.greatest(a, b, F.lit(0.0)), lambda c, low, high: (low - c, c - high))
    most = _reach(F.greatest, lambda c, low, high: (F.abs(c - low), F.abs(c - high)))
    seeker = Window.partitionBy("latitude", "longitude")
    return (inner.withColumns({"least": least, "most": most})
            .withColumn("within", F.sum("n").over(seeker.orderBy("most")))
            .withColumn("enough", F.min(F.when(F.col("within") >= count, F.col("most"))).over(seeker))
            .where(F.col("enough").isNull() | (F.col("least") <= F.col("enough") + ROUNDING))
            .select("latitude", "longitude", "x", "y", "z", *_CUBE, "n"))


def nearest_places(seekers: DataFrame, helpers: DataFrame, count: int,
                   candidates: int = CANDIDATES) -> DataFrame:
    """The ``count`` nearest ``helpers`` of each row of ``seekers``, fewer if there are fewer.

    Both have ``vehicle_id``, unique and not null, and ``latitude`` and ``longitude`` in degrees.
    Returns ``vehicle_id``, ``rank`` (from 1, by distance, then smaller helper), ``helper_id`` and
    ``distance_km``. Seekers in one place are served by one search. Of helpers in one place only the
    ``count`` smallest ids can be among the answers, so a full depot costs no more than a few vehicles.
    """
    checkpoint_root(seekers.sparkSession)  # sets a folder where the session has none
    in_place = Window.partitionBy("latitude", "longitude").orderBy("vehicle_id")
    places = _points(helpers.select("vehicle_id", "latitude", "longitude")
                     .withColumn("place", F.row_number().over(in_place))
                     .where(F.col("place") <= count).drop("place")).checkpoint()
    search = _points(seekers.select("latitude", "longitude").distinct()).select(
        "*", *(F.lit(0).cast("long").alias(c) for c in _CUBE), F.lit(places.count()).alias("n")).checkpoint()
    wanted, level = candidates * search.count(), -STEP
    while level < DEEPEST and (search.agg(F.sum("n")).first()[0] or 0) > wanted:
        level += STEP
        search = _nearer_cubes(search, places, level, count).checkpoint()
    near = search.drop("x", "y", "z", "n").join(places.select(
        F.col("vehicle_id").alias("helper_id"), F.col("latitude").alias("to_latitude"),
        F.col("longitude").alias("to_longitude"), *_cube(level)), _CUBE)
    by_distance = Window.partitionBy("latitude", "longitude").orderBy("distance_km", "helper_id")
    ranked = near.withColumn("distance_km", distance_km(
        F.col("latitude"), F.col("longitude"), F.col("to_latitude"), F.col("to_longitude"))).withColumn(
        "rank", F.row_number().over(by_distance)).where(F.col("rank") <= count)
    return seekers.select("vehicle_id", "latitude", "longitude").join(
        ranked, ["latitude", "longitude"]).select("vehicle_id", "rank", "helper_id", "distance_km")
