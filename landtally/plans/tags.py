"""Tag each authorisation with the zones, harvest areas, nations and organisations that it intersects."""

from pyspark.sql import DataFrame, SparkSession

from landtally.functions import rules, years
from landtally.functions.measures import MIN_MEASURE
from landtally.functions.sql import double
from landtally.operators.frames import with_columns, named_columns, union_all
from landtally.operators.shapes import readable
from landtally.operators.spatial_join import (
    ZoneIndex,
    pair_columns,
    relate,
    spatial_join,
)
from landtally.reports.boundaries import Boundaries, organisation_filter
from landtally.reports.roads import collect_unit_names
from landtally.reports.scope import DEFAULT_ORGANISATION, DEFAULT_YEAR
from landtally.sources.datasets import HARVEST, ROADS
from landtally.sources.schemas import (
    CONSULTATION_AREAS,
    HARVEST_AREAS,
    LANDSCAPE_UNITS,
    NATION_AREAS,
)
from landtally.sources.warehouse import Warehouse
from landtally.workspace import checkpoint

DATASET_LABEL_KEY = ["dataset", "map_label"]


def org_landscape_units(
    spark: SparkSession, folder: str, *, organisation: str = DEFAULT_ORGANISATION
) -> DataFrame:
    """Return the names of the landscape units that intersect an organisation's land; its reports cover only these."""
    boundaries = Boundaries(
        Warehouse(spark, folder), organisation, [CONSULTATION_AREAS, LANDSCAPE_UNITS]
    )
    by_name = boundaries.unit_contacts().groupBy(
        *named_columns(landscape_unit_name="unit_name")
    )
    return by_name.agg(*named_columns(units="count(*)", contacts="sum(areas)"))


def feature_consultation_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Join each feature to every consultation area that it intersects, across all organisations."""
    warehouse = Warehouse(spark, folder)
    pairs = spatial_join(warehouse.feature_texts(), warehouse.zones(CONSULTATION_AREAS))
    return pairs.withColumnsRenamed(
        {"zone_id": "area_objectid", "zone_name": "contact_organization_name"}
    )


def label_landscape_units(spark: SparkSession, folder: str) -> DataFrame:
    """Return each active label with the landscape units that its features intersect."""
    warehouse = Warehouse(spark, folder)
    tagged = ZoneIndex(warehouse.zones(LANDSCAPE_UNITS)).tag(
        warehouse.feature_texts(where=rules.ACTIVE)
    )
    return (
        tagged.selectExpr(
            *DATASET_LABEL_KEY, "posexplode_outer(zones.zone_name) AS (place, name)"
        )
        .groupBy("map_label", "dataset")
        .agg(
            *named_columns(
                features="count_if(coalesce(place, 0) = 0)",
                names="collect_set(name)",
                untagged="count_if(place IS NULL)",
            )
        )
        .selectExpr(
            *DATASET_LABEL_KEY,
            "features",
            f"{rules.format_units('names')} AS landscape_unit",
            "bigint(size(names)) AS unit_names",
            "untagged AS untagged_features",
        )
    )


def filter_important_harvest_areas(layer_df: DataFrame) -> DataFrame:
    """Filter the harvest area layer to important areas, returning ``zone_id``, numeric ``area_id`` and ``shape``."""
    important_areas = layer_df.where(rules.IMPORTANT_HARVEST_AREA)
    return important_areas.selectExpr(
        "objectid AS zone_id",
        f"{rules.harvest_area_id('treaty_side_agreement_id')} AS area_id",
        "shape",
    )


def compute_harvest_area_tags(
    feature_texts: DataFrame, layer_df: DataFrame
) -> DataFrame:
    """Compute ``iha_id`` and ``is_iha`` per label from unparsed features and the given harvest area layer."""
    index = ZoneIndex(
        readable(filter_important_harvest_areas(layer_df), HARVEST_AREAS.kind)
    )
    return (
        index.tag(feature_texts)
        .selectExpr(
            *DATASET_LABEL_KEY,
            f"explode({rules.harvest_area_ids_or_zero('zones.area_id')}) AS id",
        )
        .groupBy("map_label", "dataset")
        .agg(*named_columns(ids="collect_set(id)"))
        .selectExpr(
            *DATASET_LABEL_KEY, f"{rules.format_harvest_areas('ids')} AS iha_id"
        )
        .selectExpr("*", f"{rules.yes_if_present('iha_id')} AS is_iha")
    )


def label_harvest_area_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Each active label with the ids of the important harvest areas that its features touch."""
    warehouse = Warehouse(spark, folder)
    return compute_harvest_area_tags(
        warehouse.feature_texts(where=rules.ACTIVE), warehouse.table(HARVEST_AREAS)
    )


def road_landscape_units(
    spark: SparkSession, folder: str, *, organisation: str = DEFAULT_ORGANISATION
) -> DataFrame:
    """Return each road label with the organisation's landscape units that it intersects, keeping duplicates."""
    warehouse = Warehouse(spark, folder)
    boundaries = Boundaries(
        warehouse, organisation, [CONSULTATION_AREAS, LANDSCAPE_UNITS]
    )
    return collect_unit_names(
        boundaries.locate(warehouse.feature_texts([ROADS])), boundaries
    ).selectExpr(
        "map_label",
        f"{rules.format_road_units('bag')} AS landscape_unit",
        "aggregate(bag.times, 0L, (so_far, times) -> so_far + times) AS mentions",
        "bigint(size(bag)) AS unit_names",
    )


def label_nation_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return the nations overlapped by each active label's first shape and by all its shapes, and the count difference."""
    warehouse = Warehouse(spark, folder)
    index = ZoneIndex(warehouse.zones(NATION_AREAS, "fn_area_r IS NOT NULL"))
    tagged = index.tag_and_measure(
        warehouse.feature_texts(where=rules.ACTIVE), must_overlap="true"
    )
    return (
        with_columns(
            tagged.where("area_m2 IS NOT NULL"),
            names="sort_array(array_distinct(zones.zone_name))",
        )
        .groupBy("map_label", "dataset")
        .agg(
            *named_columns(
                of_first="min_by(names, objectid)",
                of_all=rules.array_union_agg("names"),
            )
        )
        .selectExpr(
            *DATASET_LABEL_KEY,
            f"{rules.format_nations('of_first')} AS fn",
            f"{rules.format_nations('of_all')} AS fn_all",
            "bigint(size(of_all) - size(of_first)) AS missed_nations",
        )
    )


def _with_organisations(warehouse: Warehouse, features: DataFrame) -> DataFrame:
    """Replace the geometry with ``organisations``, the sorted, distinct organisations whose land it intersects."""
    tagged = ZoneIndex(
        warehouse.zones(CONSULTATION_AREAS, organisation_filter(None))
    ).tag(features)
    return with_columns(
        tagged, organisations="sort_array(array_distinct(zones.zone_name))"
    ).drop("zones")


def expiring_tenures(
    spark: SparkSession, folder: str, *, year: int = DEFAULT_YEAR + 1
) -> DataFrame:
    """Return the cutting and road labels on each organisation's land that expire in an upcoming reporting year."""
    warehouse = Warehouse(spark, folder)
    expiring_features = union_all(
        warehouse.feature_texts(
            [dataset],
            f"{rules.ACTIVE} AND {years.in_year(dataset.expiry, year)}",
            [f"{dataset.expiry} AS expiry"],
        )
        for dataset in (HARVEST, ROADS)
    )
    return (
        with_columns(
            _with_organisations(warehouse, expiring_features),
            contact_organization_name="explode(organisations)",
        )
        .groupBy("contact_organization_name", *DATASET_LABEL_KEY)
        .agg(
            *named_columns(
                features="count(*)",
                first_expiry="min(expiry)",
                last_expiry="max(expiry)",
            )
        )
    )


def shared_consultation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """For each pair of organisations, count the active features on which both must be consulted.

    Features are pre-aggregated by set of organisations, so pairs are generated once per distinct set.
    """
    warehouse = Warehouse(spark, folder)
    tagged = _with_organisations(
        warehouse, warehouse.feature_texts(where=rules.ACTIVE).drop("map_label")
    )
    org_set_counts = checkpoint(
        tagged.groupBy("organisations").agg(*named_columns(features="count(*)"))
    )
    exploded = org_set_counts.selectExpr(
        "*", "posexplode(organisations) AS (place, organisation_a)"
    )
    org_totals = exploded.groupBy("organisation_a").agg(
        *named_columns(features_a="sum(features)")
    )
    return (
        with_columns(
            exploded,
            organisation_b="explode(slice(organisations, place + 2, size(organisations)))",
        )
        .groupBy("organisation_a", "organisation_b")
        .agg(*named_columns(shared_features="sum(features)"))
        .join(org_totals, "organisation_a")
        .join(org_totals.toDF("organisation_b", "features_b"), "organisation_b")
        .selectExpr(
            "organisation_a",
            "organisation_b",
            "shared_features",
            "features_a",
            "features_b",
            "shared_features / (features_a + features_b - shared_features) AS shared_ratio",
        )
    )


def touch_only_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Return active features that touch a zone in any layer but not its interior, with the shared boundary length."""
    warehouse = Warehouse(spark, folder)
    zones = warehouse.all_zones().drop("zone_name")
    pairs = ZoneIndex(zones).pair_shapes(warehouse.feature_texts(where=rules.ACTIVE))
    has_shared_edge = f"boundary_m > {double(MIN_MEASURE)}"
    return (
        relate(pairs, in_depth="true")
        .where("meets")
        .groupBy(*pair_columns(pairs))
        .agg(*named_columns(enters="bool_or(enters)", boundary_m="sum(boundary_m)"))
        .where("NOT enters")
        .selectExpr(
            "dataset",
            "objectid",
            "map_label",
            "layer",
            "zone_id AS zone_objectid",
            f"IF({has_shared_edge}, 'side', 'point') AS contact",
            f"IF({has_shared_edge}, boundary_m, 0D) AS shared_m",
        )
    )
