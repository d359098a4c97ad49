"""A single spatial index over the reports' boundary layers, so that shapes are tagged in one pass."""

import threading
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from landtally.functions import rules
from landtally.functions.sql import Sql
from landtally.operators.frames import with_columns, named_columns
from landtally.operators.spatial_join import ZoneIndex, relate
from landtally.sources.schemas import (
    BOUNDARY_LAYERS,
    CONSULTATION_AREAS,
    HARVEST_AREAS,
    LANDSCAPE_UNITS,
    NATION_AREAS,
    Table,
)
from landtally.sources.warehouse import Warehouse
from landtally.workspace import broadcast_if_small


def organisation_filter(organisation: str | None) -> Column:
    """Return a predicate matching one organisation's consultation areas, or those of any named organisation if None."""
    name_col = col("contact_organization_name")
    return name_col.isNotNull() if organisation is None else name_col == organisation


def _layer_zones_expr(layer: Table) -> Sql:
    return f"filter(zones, zone -> zone.layer = '{layer.name}')"


class Boundaries:
    """An organisation's land, the landscape units, the important harvest areas and the nations' areas.

    Leave a layer out of ``layers`` if its tags are not needed; shapes then lie in none of its zones.
    Shapes meet zones, and units meet land, across gaps of up to ``tolerance`` metres.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        organisation: str | None,
        layers: Sequence[Table] = BOUNDARY_LAYERS,
        tolerance: float = 0.0,
    ):
        layer_filters = {
            CONSULTATION_AREAS.name: organisation_filter(organisation),
            LANDSCAPE_UNITS.name: "true",
            HARVEST_AREAS.name: rules.IMPORTANT_HARVEST_AREA,
            NATION_AREAS.name: "fn_area_r IS NOT NULL",
        }
        zones = warehouse.layered_zones(
            *((layer, layer_filters[layer.name]) for layer in layers)
        )
        zone_name_expr = f"IF(layer = '{HARVEST_AREAS.name}', string({rules.harvest_area_id('zone_name')}), zone_name)"
        self._index = ZoneIndex(
            with_columns(zones, zone_name=zone_name_expr), reach=tolerance
        )
        self._contacts = None
        self._finding_contacts = threading.Lock()

    def unit_contacts(self) -> DataFrame:
        """Return each ``unit_id`` and ``unit_name`` on an ``organisation``'s land and how many ``areas`` it intersects."""
        pairs = self._index.pair_zones(
            f"layer = '{LANDSCAPE_UNITS.name}'",
            unit_id="zone_id",
            unit_name="zone_name",
        )
        consultation_pairs = pairs.where(f"layer = '{CONSULTATION_AREAS.name}'")
        intersecting_pairs = relate(
            consultation_pairs, tolerance=self._index.reach
        ).where("meets")
        by_unit = intersecting_pairs.groupBy(
            "unit_id", "unit_name", *named_columns(organisation="zone_name")
        )
        return by_unit.agg(*named_columns(areas="bigint(size(collect_set(zone_id)))"))

    def contact_lookup(self) -> DataFrame:
        """Return ``unit_contacts`` as a lookup table for joins, materialised on first use."""
        with self._finding_contacts:
            if self._contacts is None:
                self._contacts = broadcast_if_small(self.unit_contacts())
        return self._contacts

    def locate(self, shapes: DataFrame, measure: bool = False) -> DataFrame:
        """Replace the geometry with array columns holding one element per zone that the shape intersects.

        ``land`` holds the organisation of each consultation area, ``units`` the ``zone_id`` and
        ``zone_name`` of each landscape unit, and ``harvest_areas`` the ID of each important harvest
        area. ``nations`` lists the nation areas that the shape overlaps, excluding those it only touches.
        If ``measure`` is set, the shapes must be unparsed and an ``area_m2`` column is added.
        """
        tag_fn = self._index.tag_and_measure if measure else self._index.tag
        return tag_fn(shapes, must_overlap=f"layer = '{NATION_AREAS.name}'").selectExpr(
            "* EXCEPT (zones)",
            f"{_layer_zones_expr(CONSULTATION_AREAS)}.zone_name AS land",
            f"{_layer_zones_expr(LANDSCAPE_UNITS)} AS units",
            f"CAST({_layer_zones_expr(HARVEST_AREAS)}.zone_name AS array<bigint>) AS harvest_areas",
            f"sort_array(array_distinct({_layer_zones_expr(NATION_AREAS)}.zone_name)) AS nations",
        )

    def qualify(self, located_df: DataFrame) -> DataFrame:
        """Explode the output of ``locate`` to one row per intersected ``organisation`` and qualifying ``unit_name``.

        A unit qualifies if any unit with the same name intersects the organisation's land.
        """
        per_org = with_columns(located_df, organisation="explode(array_distinct(land))")
        per_unit = with_columns(
            per_org, unit_name="explode(array_distinct(units.zone_name))"
        )
        return per_unit.join(
            self.contact_lookup(), ["organisation", "unit_name"], "left_semi"
        ).drop("land", "units")
