"""Exact nearest target by great-circle distance, without a cross join.

Targets are bucketed on a latitude/longitude grid.  Each point looks only at
its own cell and the eight around it, which holds every target within one
cell width of the point; a candidate that close is provably the nearest.
Points not settled move to a much coarser grid, and so on, until the
block of cells spans the globe.  Longitude cells wrap at +/-180 degrees.
Coordinates beyond the usual ranges stand for the place on the sphere that
their angles lead to.  Ties go to the smallest target ID.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.functions import EARTH_RADIUS_M, haversine_m

# Finest grid cell, in degrees (about 1.1 km of latitude).
BASE_CELL_DEG = 0.02
# Each next grid's cells are this many times wider.
WIDENING = 8


def _guaranteed_radius(lat: F.Column, cell_deg: float) -> F.Column:
    """Distance within which a 3x3 block of ``cell_deg`` cells holds every target.

    Any target outside the block differs from the point by more than one
    cell in latitude (at least ``R * cell``) or in longitude (at least the
    haversine of a ``cell`` longitude step between the point's latitude and
    the block's poleward edge).
    """
    c = math.radians(cell_deg)
    phi = F.abs(F.radians(lat))
    edge = F.least(phi + F.lit(c), F.lit(math.pi / 2))
    h = F.cos(phi) * F.cos(edge) * F.lit(math.sin(c / 2) ** 2)
    lon_bound = F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.greatest(h, F.lit(0.0))))
    return F.least(F.lit(EARTH_RADIUS_M * c), lon_bound)


def _on_globe(df: DataFrame, lat: str, lon: str) -> DataFrame:
    """Bring angles beyond +/-90 or +/-180 degrees to the same place within those ranges."""
    phi, lam = F.radians(lat), F.radians(lon)
    usual = F.col(lat).between(-90, 90) & F.col(lon).between(-180, 180)
    return df.withColumns(
        {
            lat: F.when(usual, F.col(lat)).otherwise(F.degrees(F.asin(F.sin(phi)))),
            lon: F.when(usual, F.col(lon)).otherwise(
                F.degrees(F.atan2(F.cos(phi) * F.sin(lam), F.cos(phi) * F.cos(lam)))
            ),
        }
    )


def nearest_target(
    points: DataFrame,
    targets: DataFrame,
    point_id: str = "point_id",
    target_id: str = "target_id",
    lat: str = "lat",
    lon: str = "lon",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """For each point, the nearest target: ``point_id, target_id, distance_m``.

    ``keep`` names columns of the nearest target's own row to return as well.
    ``points`` and ``targets`` carry ``lat``/``lon`` in degrees (non-NULL).
    """
    # Points and targets are small per-station tables; they are checkpointed
    # so each widening round reads them instead of recomputing their inputs.
    pts = points.select(point_id, F.col(lat).alias("_plat"), F.col(lon).alias("_plon"))
    tgt = targets.select(target_id, *keep, F.col(lat).alias("_tlat"), F.col(lon).alias("_tlon"))
    pts, tgt = _on_globe(pts, "_plat", "_plon").checkpoint(), _on_globe(tgt, "_tlat", "_tlon").checkpoint()
    found = [point_id, "_c.target_id", "_c.distance_m", *[f"_c.{c}" for c in keep]]
    offsets = F.array(*[F.struct(F.lit(a).alias("dy"), F.lit(b).alias("dx")) for a in (-1, 0, 1) for b in (-1, 0, 1)])
    settled: list[DataFrame] = []
    remaining = pts
    cell = BASE_CELL_DEG
    while True:
        # With cells of 180 degrees or more, the 3x3 block spans the globe.
        covers_globe = cell >= 180.0
        # Longitude cells are numbered around the globe and wrap at +/-180
        # degrees (a last, wider cell absorbs any remainder of 360 / cell).
        ring = max(1, int(360.0 // cell))

        def lon_cell(lon_col):
            return F.least(F.floor((lon_col + F.lit(180.0)) / cell).cast("long"), F.lit(ring - 1))

        t_cells = tgt.select(
            "*",
            F.floor(F.col("_tlat") / cell).alias("_cy"),
            lon_cell(F.col("_tlon")).alias("_cx"),
        )
        p_cells = remaining.select(
            "*",
            F.explode(offsets).alias("_o"),
        ).select(
            point_id,
            "_plat",
            "_plon",
            (F.floor(F.col("_plat") / cell) + F.col("_o.dy")).alias("_cy"),
            F.pmod(lon_cell(F.col("_plon")) + F.col("_o.dx"), F.lit(ring)).alias("_cx"),
        )
        joined = p_cells.dropDuplicates([point_id, "_cy", "_cx"]).join(t_cells, ["_cy", "_cx"])
        best = joined.select(
            point_id,
            "_plat",
            F.struct(
                haversine_m(F.col("_plat"), F.col("_plon"), F.col("_tlat"), F.col("_tlon")).alias("distance_m"),
                F.col(target_id).alias("target_id"),
                *keep,
            ).alias("_c"),
        ).groupBy(point_id, "_plat").agg(F.min("_c").alias("_c")).checkpoint()
        if covers_globe:
            settled.append(best.select(*found))
            break
        ok = best.where(F.col("_c.distance_m") <= _guaranteed_radius(F.col("_plat"), cell))
        settled.append(ok.select(*found))
        remaining = remaining.join(ok.select(point_id), point_id, "left_anti").checkpoint()
        if remaining.limit(1).count() == 0:
            break
        cell *= WIDENING
    out = settled[0]
    for part in settled[1:]:
        out = out.unionByName(part)
    return out.withColumnRenamed("target_id", target_id) if target_id != "target_id" else out
