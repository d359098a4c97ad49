"""The five reported authorisation datasets and the column mappings for their common attributes."""

from dataclasses import dataclass

from landtally.functions.wkt import LINE, POLYGON
from landtally.sources import schemas


@dataclass(frozen=True)
class Dataset:
    """A feature table and the names of its district code, tenure start and tenure expiry columns."""

    name: str
    table: schemas.Table
    district: str
    start: str | None = None
    expiry: str | None = None


HARVEST = Dataset(
    "forest_auth",
    schemas.HARVEST_AUTH,
    "admin_district_code",
    "issue_date",
    "current_expiry_date_calc",
)
ROADS = Dataset(
    "forest_road",
    schemas.ROAD_SECTIONS,
    "geographic_district_code",
    "award_date",
    "expiry_date",
)
SPECIAL_USE = Dataset("spec_use", schemas.SPECIAL_USE_POLY, "admin_district_code")
RECREATION_AREAS = Dataset(
    "recr_poly",
    schemas.RECREATION_POLY,
    "geographic_district_code",
    "project_established_date",
)
TRAILS = Dataset(
    "recr_line", schemas.RECREATION_LINES, "district_code", "project_established_date"
)

DATASETS = (HARVEST, ROADS, SPECIAL_USE, RECREATION_AREAS, TRAILS)
POLYGON_DATASETS = tuple(
    dataset for dataset in DATASETS if dataset.table.kind == POLYGON
)
LINE_DATASETS = tuple(dataset for dataset in DATASETS if dataset.table.kind == LINE)


def get_dataset(name: str) -> Dataset:
    for dataset in DATASETS:
        if dataset.name == name:
            return dataset
    raise ValueError(
        f"unknown dataset {name!r}; choose from {', '.join(dataset.name for dataset in DATASETS)}"
    )
