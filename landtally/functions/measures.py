"""Unit conversions and values derived from a ``geom``. Derived values are null for an unparseable geometry."""

from landtally.functions.sql import Sql

M2_PER_HECTARE = 10_000
M2_PER_KM2 = 1_000_000
M_PER_KM = 1_000

# Areas (m^2) and lengths (m) up to this threshold are treated as rounding error.
MIN_MEASURE = 5e-7


def points(geom: Sql) -> Sql:
    """Return all vertices of a geometry in source order, including closing and duplicate vertices."""
    return f"flatten(flatten({geom}.pieces))"


def centre(geom: Sql, axis: str) -> Sql:
    """Return the midpoint of the bounding box along the ``x`` or ``y`` axis."""
    return f"(({geom}.{axis}min + {geom}.{axis}max) / 2)"


def hectares(geom: Sql) -> Sql:
    return f"({geom}.area / {M2_PER_HECTARE})"
