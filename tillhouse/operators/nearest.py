"""Map-side nearest-site lookup that needs no join or shuffle."""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import alias_columns
from tillhouse.functions.geo import great_circle_km, has_coordinates, unit_vector
from tillhouse.session import checkpoint_frame

UNIT_VECTOR_COLUMNS = ("unit_x", "unit_y", "unit_z")

# Each site adds to the generated code, which must stay within the JVM's method size limit.
SITES_PER_PASS = 100

# Chord lengths are quantized to a few micrometers so that floating-point error doesn't break ties.
_STEPS_PER_RADIUS = 1e12
_SITES_TYPE = (
    "array<struct<site_id: bigint, name: string, latitude: double, longitude: double>>"
)


class Site(NamedTuple):
    """A location that points can be assigned to, uniquely identified by `site_id`."""

    site_id: int
    name: str | None
    latitude: float
    longitude: float


def with_nearest_site(
    points_df: DataFrame, sites_df: DataFrame, sites_per_pass: int = SITES_PER_PASS
) -> DataFrame:
    """Return the points that have both coordinates, with a `nearest` struct (distance_km, site_id, name) added.

    `sites_df` has the columns of `Site`. Ties go to the lowest id. The result is empty if no site has coordinates.
    At most `sites_per_pass` sites are inlined in the plan at once; additional sites need more passes over the points.
    """
    valid_points_df = points_df.where(has_coordinates())
    pages = _paginate_sites(sites_df, sites_per_pass)
    first_page = next(pages, None)
    if first_page is None:
        return _with_nearest_in_page(
            valid_points_df, [Site(0, None, 0.0, 0.0)], "nearest"
        ).limit(0)
    nearest_df = _with_nearest_in_page(valid_points_df, first_page, "nearest")
    for page in pages:
        candidates_df = _with_nearest_in_page(
            checkpoint_frame(nearest_df), page, "_rival"
        )
        nearest_df = candidates_df.withColumn(
            "nearest", F.least("nearest", "_rival")
        ).drop("_rival")
    return nearest_df


def with_unit_vector(points_df: DataFrame) -> DataFrame:
    """Add the `UNIT_VECTOR_COLUMNS` required by `nearest_site_index`."""
    return points_df.withColumns(
        dict(
            zip(UNIT_VECTOR_COLUMNS, unit_vector("latitude", "longitude"), strict=True)
        )
    )


def nearest_site_index(sites: Sequence[Site]) -> Column:
    """Return the zero-based index of the site nearest to the row's unit vector. Ties go to the first site.

    The nearest site also has the shortest chord, so trigonometry is needed once per point, not once per site.
    Each site's chord length and index are packed into one integer, whose minimum identifies the nearest site.
    `sites` should be a short list.
    """
    sort_keys = ", ".join(
        f"{_chord_length_expr(site)} * {len(sites)} + {index}"
        for index, site in enumerate(sites)
    )
    return F.expr(
        f"int(least({sort_keys}) % {len(sites)})" if len(sites) > 1 else "int(0)"
    )


def _with_nearest_in_page(
    points_df: DataFrame, sites: Sequence[Site], output_column: str
) -> DataFrame:
    sites_array = F.from_json(
        F.lit(json.dumps([site._asdict() for site in sites])), _SITES_TYPE
    )
    matched_df = with_unit_vector(points_df).withColumn(
        "_site", sites_array[nearest_site_index(sites)]
    )
    distance = great_circle_km(
        "latitude", "longitude", "_site.latitude", "_site.longitude"
    )
    nearest = F.struct(
        *alias_columns(distance_km=distance, site_id="_site.site_id", name="_site.name")
    )
    return matched_df.select(*points_df.columns, nearest.alias(output_column))


def _chord_length_expr(site: Site) -> str:
    """Return a SQL expression for the quantized chord length between the row's and the site's unit vectors."""
    lat_rad = math.radians(site.latitude)
    lon_rad = math.radians(site.longitude)
    vector = (
        math.cos(lat_rad) * math.cos(lon_rad),
        math.cos(lat_rad) * math.sin(lon_rad),
        math.sin(lat_rad),
    )
    sum_of_squares = " + ".join(
        f"pow({axis} - {component!r}D, 2D)"
        for axis, component in zip(UNIT_VECTOR_COLUMNS, vector, strict=True)
    )
    return f"floor(sqrt({sum_of_squares}) * {_STEPS_PER_RADIUS}D)"


def _paginate_sites(sites_df: DataFrame, page_size: int) -> Iterator[list[Site]]:
    valid_sites_df = remaining_df = sites_df.where(has_coordinates()).select(
        *Site._fields
    )
    while page := [
        Site(*row) for row in remaining_df.orderBy("site_id").limit(page_size).collect()
    ]:
        yield page
        if len(page) < page_size:
            return
        remaining_df = valid_sites_df.where(F.col("site_id") > page[-1].site_id)
