"""Declared schemas of the warehouse tables."""

from dataclasses import dataclass

from landtally.functions.wkt import LINE, POLYGON

# All warehouse geometries use EPSG:3005, an Albers equal-area projection with coordinates in metres.
SRID = 3005


class SourceError(ValueError):
    """Raised when a source does not have the expected schema or content."""


@dataclass(frozen=True)
class Table:
    """A warehouse table definition: column names and types, plus the geometry type for spatial tables."""

    name: str
    columns: dict[str, str]
    kind: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.columns.items()
        )

    @property
    def checksum(self) -> str:
        """SQL aggregate for an order-independent checksum of all rows. It is additive across partitions."""
        hash_args = ", ".join(f"{column}, {column} IS NULL" for column in self.columns)
        return f"sum(CAST(xxhash64({hash_args}) AS decimal(28)))"

    def require_columns(self, actual_columns: list[str], location: str) -> None:
        """Raise ``SourceError`` if a declared column is missing from ``actual_columns`` (case-insensitive)."""
        present = {column.lower() for column in actual_columns}
        missing = [column for column in self.columns if column not in present]
        if missing:
            raise SourceError(
                f"{self.name} at {location} lacks the column(s) {', '.join(missing)}"
            )


def _define_spatial_table(name: str, geometry_type: str, **columns: str) -> Table:
    return Table(
        name, {"objectid": "bigint", **columns, "shape": "string"}, geometry_type
    )


TEXT, TIME = "string", "timestamp_ntz"

CONSULTATION_AREAS = _define_spatial_table(
    "consultation_areas", POLYGON, contact_organization_name=TEXT
)
LANDSCAPE_UNITS = _define_spatial_table(
    "landscape_units", POLYGON, landscape_unit_name=TEXT
)
HARVEST_AREAS = _define_spatial_table(
    "harvest_areas", POLYGON, treaty_side_agreement_id=TEXT, area_type=TEXT, status=TEXT
)
NATION_AREAS = _define_spatial_table("nation_areas", POLYGON, fn_area_r=TEXT)

HARVEST_AUTH = _define_spatial_table(
    "harvest_auth",
    POLYGON,
    map_label=TEXT,
    file_type_description=TEXT,
    file_status_code=TEXT,
    file_type_code=TEXT,
    life_cycle_status_code=TEXT,
    issue_date=TIME,
    current_expiry_date_calc=TIME,
    admin_district_code=TEXT,
)
HARVEST_AMEND = Table(
    "harvest_amend",
    {
        "forest_file_id": TEXT,
        "cutting_permit_id": TEXT,
        "amend_status_date": TIME,
        "entry_timestamp": TIME,
    },
)
ROAD_LINES = _define_spatial_table(
    "road_lines",
    LINE,
    forest_file_id=TEXT,
    road_section_id=TEXT,
    entry_timestamp=TIME,
    update_timestamp=TIME,
    revision_count="int",
    retirement_date=TIME,
    change_timestamp4=TIME,
    update_userid=TEXT,
)
ROAD_SECTIONS = _define_spatial_table(
    "road_sections",
    LINE,
    map_label=TEXT,
    road_section_length="double",
    file_type_code=TEXT,
    file_type_description=TEXT,
    file_status_code=TEXT,
    life_cycle_status_code=TEXT,
    amendment_id="int",
    road_section_id=TEXT,
    award_date=TIME,
    expiry_date=TIME,
    geographic_district_code=TEXT,
)
SPECIAL_USE_POLY = _define_spatial_table(
    "special_use_poly",
    POLYGON,
    map_label=TEXT,
    special_use_description=TEXT,
    file_status_code=TEXT,
    amendment_id="int",
    life_cycle_status_code=TEXT,
    admin_district_code=TEXT,
    retirement_date=TIME,
)
SPECIAL_USE_PERMIT = Table(
    "special_use_permit",
    {
        "forest_file_id": TEXT,
        "entry_timestamp": TIME,
        "update_timestamp": TIME,
        "update_userid": TEXT,
    },
)
RECREATION_POLY = _define_spatial_table(
    "recreation_poly",
    POLYGON,
    map_label=TEXT,
    file_status_code=TEXT,
    project_type=TEXT,
    life_cycle_status_code=TEXT,
    project_established_date=TIME,
    amendment_id="int",
    geographic_district_code=TEXT,
)
RECREATION_LINES = _define_spatial_table(
    "recreation_lines",
    LINE,
    map_label=TEXT,
    file_status_code=TEXT,
    project_type=TEXT,
    life_cycle_status_code=TEXT,
    project_established_date=TIME,
    amendment_id="int",
    feature_length="double",
    district_code=TEXT,
)

# Manually digitised plots not yet registered as tenures. No report reads this table, so it is optional.
TRACED_OUTLINES = _define_spatial_table("traced_outlines", POLYGON, map_label=TEXT)

BOUNDARY_LAYERS = (CONSULTATION_AREAS, LANDSCAPE_UNITS, HARVEST_AREAS, NATION_AREAS)
TENURE_TABLES = (
    HARVEST_AUTH,
    HARVEST_AMEND,
    ROAD_LINES,
    ROAD_SECTIONS,
    SPECIAL_USE_POLY,
    SPECIAL_USE_PERMIT,
    RECREATION_POLY,
    RECREATION_LINES,
)
TABLES = BOUNDARY_LAYERS + TENURE_TABLES

# Zone name column for each boundary layer.
ZONE_NAME_COLUMNS = {
    CONSULTATION_AREAS.name: "contact_organization_name",
    LANDSCAPE_UNITS.name: "landscape_unit_name",
    HARVEST_AREAS.name: "treaty_side_agreement_id",
    NATION_AREAS.name: "fn_area_r",
}


def table_named(name: str) -> Table:
    for table in (*TABLES, TRACED_OUTLINES):
        if table.name == name:
            return table
    raise SourceError(f"there is no table called {name!r}")
