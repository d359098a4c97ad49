"""Convert coordinates between the warehouse's equal-area grid (EPSG:3005), degrees and Web Mercator (EPSG:3857).

The Albers projection follows Snyder, Map Projections: A Working Manual (1987), and its inverse uses the
authalic series of Karney, On auxiliary latitudes (2024). No datum shift is applied.
"""

import math

from landtally.functions.sql import Sql, clamp, double, let, named_struct

WEB_MERCATOR_SRID = 3857
WGS84_SRID = 4326

# EPSG:3005: the GRS80 ellipsoid, the standard parallels and origin in degrees, and the false easting.
SEMI_MAJOR_AXIS_M = 6378137.0
INVERSE_FLATTENING = 298.257222101
STANDARD_PARALLELS = (50.0, 58.5)
ORIGIN_LATITUDE = 45.0
ORIGIN_LONGITUDE = -126.0
FALSE_EASTING_M = 1_000_000.0

# Web Mercator extends this far from its origin along both axes.
HALF_WORLD_M = math.pi * SEMI_MAJOR_AXIS_M

_ECCENTRICITY = math.sqrt(2 * INVERSE_FLATTENING - 1) / INVERSE_FLATTENING
_THIRD_FLATTENING = 1 / (2 * INVERSE_FLATTENING - 1)


def _zone_area(latitude: float) -> float:
    """Return the ellipsoid's area between the equator and a latitude, in units of pi times the semi-major axis squared."""
    sin_lat = math.sin(math.radians(latitude))
    e_sin_lat = _ECCENTRICITY * sin_lat
    return (1 - _ECCENTRICITY**2) * (
        sin_lat / (1 - e_sin_lat**2) + math.atanh(e_sin_lat) / _ECCENTRICITY
    )


def _squared_parallel_radius(latitude: float) -> float:
    lat_radians = math.radians(latitude)
    return math.cos(lat_radians) ** 2 / (
        1 - (_ECCENTRICITY * math.sin(lat_radians)) ** 2
    )


_SOUTH, _NORTH = STANDARD_PARALLELS
_CONE_CONSTANT = (
    _squared_parallel_radius(_SOUTH) - _squared_parallel_radius(_NORTH)
) / (_zone_area(_NORTH) - _zone_area(_SOUTH))
_ALBERS_C = _squared_parallel_radius(_SOUTH) + _CONE_CONSTANT * _zone_area(_SOUTH)
_APEX_NORTHING_M = (
    SEMI_MAJOR_AXIS_M
    * math.sqrt(_ALBERS_C - _CONE_CONSTANT * _zone_area(ORIGIN_LATITUDE))
    / _CONE_CONSTANT
)

# Coefficients of the first four powers of the third flattening, one row each for sin 2b, sin 4b, sin 6b and sin 8b.
_AUTHALIC_SERIES = (
    (4 / 3, 4 / 45, -16 / 35, -2582 / 14175),
    (0, 46 / 45, 152 / 945, -11966 / 14175),
    (0, 0, 3044 / 2835, 3802 / 14175),
    (0, 0, 0, 6059 / 4725),
)


def _offset_from_apex(x: Sql, y: Sql) -> tuple[Sql, Sql]:
    return f"({x} - {double(FALSE_EASTING_M)})", f"({double(_APEX_NORTHING_M)} - {y})"


def longitude(x: Sql, y: Sql) -> Sql:
    """Return the longitude of a grid point in degrees; west is negative."""
    east, south = _offset_from_apex(x, y)
    return f"({double(ORIGIN_LONGITUDE)} + degrees(atan2({east}, {south})) / {double(_CONE_CONSTANT)})"


def _authalic_latitude(x: Sql, y: Sql) -> Sql:
    east, south = _offset_from_apex(x, y)
    squared_radius = f"(power({east}, 2) + power({south}, 2)) * {double((_CONE_CONSTANT / SEMI_MAJOR_AXIS_M) ** 2)}"
    sin_authalic = f"({double(_ALBERS_C)} - {squared_radius}) / {double(_CONE_CONSTANT * _zone_area(90.0))}"
    return f"asin({clamp(sin_authalic, '-1D', '1D')})"


def _geodetic_latitude_degrees(authalic: Sql) -> Sql:
    terms = [authalic]
    for order, coefficients in enumerate(_AUTHALIC_SERIES, start=1):
        weight = sum(
            coefficient * _THIRD_FLATTENING**power
            for power, coefficient in enumerate(coefficients, start=1)
        )
        terms.append(f"{double(weight)} * sin({2 * order} * {authalic})")
    return f"degrees({' + '.join(terms)})"


def latitude(x: Sql, y: Sql) -> Sql:
    """Return the latitude of a grid point in degrees."""
    return _geodetic_latitude_degrees(_authalic_latitude(x, y))


def mercator_x(longitude_degrees: Sql) -> Sql:
    return f"({double(SEMI_MAJOR_AXIS_M)} * radians({longitude_degrees}))"


def mercator_y(latitude_degrees: Sql) -> Sql:
    return f"({double(SEMI_MAJOR_AXIS_M)} * asinh(tan(radians({latitude_degrees}))))"


def position(point: Sql, srid: int) -> Sql:
    """Reproject a grid point to a two-element array of Web Mercator metres, or of longitude and latitude."""
    x, y = f"{point}.x", f"{point}.y"
    lon = longitude(x, y)
    lat = let(
        "authalic", _authalic_latitude(x, y), _geodetic_latitude_degrees("authalic")
    )
    if srid == WEB_MERCATOR_SRID:
        return f"array({mercator_x(lon)}, {mercator_y(lat)})"
    if srid == WGS84_SRID:
        return f"array({lon}, {lat})"
    raise ValueError(
        f"cannot project to EPSG:{srid}; use {WEB_MERCATOR_SRID} or {WGS84_SRID}"
    )


def project_to_grid(point: Sql, srid: int) -> Sql:
    """Project a point's ``x`` and ``y`` from Web Mercator or degrees to the grid, rounded to the nearest millimetre.

    Both coordinates are NaN if the absolute latitude exceeds 90 degrees or the absolute longitude exceeds 360.
    """
    if srid == WEB_MERCATOR_SRID:
        radius = double(SEMI_MAJOR_AXIS_M)
        lon = f"degrees({point}.x / {radius})"
        sin_lat = f"tanh({point}.y / {radius})"
    elif srid == WGS84_SRID:
        lon = f"{point}.x"
        sin_lat = f"IF(abs({point}.y) > 90, double('NaN'), sin(radians({point}.y)))"
    else:
        raise ValueError(
            f"cannot project from EPSG:{srid}; use {WEB_MERCATOR_SRID} or {WGS84_SRID}"
        )
    e_sin_lat = f"({double(_ECCENTRICITY)} * sine)"
    zone_area = f"(sine / (1 - power({e_sin_lat}, 2)) + atanh({e_sin_lat}) / {double(_ECCENTRICITY)})"
    squared_radius = f"{double(_ALBERS_C)} - {double(_CONE_CONSTANT * (1 - _ECCENTRICITY**2))} * {zone_area}"
    lon_offset = f"IF(abs({lon}) > 360, double('NaN'), pmod({lon} - {double(ORIGIN_LONGITUDE - 180)}, 360D) - 180)"
    polar = named_struct(
        radius=let(
            "sine",
            sin_lat,
            f"{double(SEMI_MAJOR_AXIS_M / _CONE_CONSTANT)} * sqrt({squared_radius})",
        ),
        angle=f"{double(_CONE_CONSTANT)} * radians({lon_offset})",
    )
    unrounded = {
        "x": f"{double(FALSE_EASTING_M)} + polar.radius * sin(polar.angle)",
        "y": f"{double(_APEX_NORTHING_M)} - polar.radius * cos(polar.angle)",
    }
    return let(
        "polar",
        polar,
        named_struct(
            **{
                axis: f"rint(1000 * ({value})) / 1000 + 0D"
                for axis, value in unrounded.items()
            }
        ),
    )


def _tile_index(offset: Sql, zoom: Sql) -> Sql:
    num_tiles = f"power(2, {zoom})"
    return f"int({clamp(f'{offset} / {double(2 * HALF_WORLD_M)} * {num_tiles}', '0D', f'{num_tiles} - 1')})"


def tile_column(x: Sql, zoom: Sql) -> Sql:
    """Return the web map tile column, counted from the west, that contains a Web Mercator x."""
    return _tile_index(f"({x} + {double(HALF_WORLD_M)})", zoom)


def tile_row(y: Sql, zoom: Sql) -> Sql:
    """Return the web map tile row, counted from the north, that contains a Web Mercator y."""
    return _tile_index(f"({double(HALF_WORLD_M)} - {y})", zoom)


def z_order_key(x: Sql, y: Sql) -> Sql:
    """Return a Z-order (Morton) sort key, which mostly preserves the spatial locality of grid points.

    Parsing the binary digits as base four inserts a zero between bits, so the bits of x and y interleave.
    """

    def spread_bits(coordinate: Sql) -> Sql:
        scaled = clamp(f"{coordinate} * 16 + {double(2**30)}", "0D", double(2**31 - 1))
        return f"bigint(conv(bin(bigint({scaled})), 4, 10))"

    return f"({spread_bits(x)} + 2 * {spread_bits(y)})"
