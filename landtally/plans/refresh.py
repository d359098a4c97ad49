"""Tables that are refreshed incrementally by merging changes instead of being rebuilt."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from landtally.functions import rules
from landtally.operators.collapse import last_per_key
from landtally.operators.frames import columns_except, with_columns
from landtally.operators.shapes import readable
from landtally.operators.skew import lookup_join
from landtally.operators.spatial_join import ZoneIndex, relate
from landtally.plans.tags import (
    DATASET_LABEL_KEY,
    compute_harvest_area_tags,
    filter_important_harvest_areas,
)
from landtally.reports import labels, layout
from landtally.reports.boundaries import Boundaries
from landtally.reports.candidates import select_harvest_candidates, label_amendments
from landtally.reports.scope import DEFAULT_ORGANISATION, DEFAULT_YEAR, Scope
from landtally.sinks.tables import KeyedTable, VersionedTable
from landtally.sources.datasets import HARVEST
from landtally.sources.schemas import HARVEST_AMEND, HARVEST_AREAS, HARVEST_AUTH
from landtally.sources.warehouse import Warehouse
from landtally.workspace import checkpoint, checkpoint_with_metrics, new_scratch_path


class HarvestReportDraft:
    """A persisted harvest report that is updated incrementally with late-arriving amendments.

    Each label's earliest known amendment date is stored with it, so a refresh needs only the new amendments.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        path: str,
        year: int = DEFAULT_YEAR,
        organisation: str = DEFAULT_ORGANISATION,
    ):
        self._warehouse = warehouse
        self._scope = Scope((year,), organisation)
        self._boundaries = Boundaries(warehouse, organisation)
        self.table = KeyedTable(warehouse.spark, path, ["map_label"])

    def _store(self, blocks: DataFrame, amendments: DataFrame) -> None:
        candidates = self._warehouse.spread(
            select_harvest_candidates(blocks, amendments, self._scope), [HARVEST_AUTH]
        )
        report_rows = labels.report_rows(
            labels.summarise_labels(candidates, self._boundaries), self._scope.options
        )
        self.table.upsert(
            report_rows.select(*layout.REPORT_COLUMNS[HARVEST.name], "first_amend_date")
        )

    def create(self, amendments: DataFrame) -> None:
        """Write the initial report using the given amendment log rows."""
        if self.table.has_files():
            raise FileExistsError(f"{self.table.path} already holds a draft")
        self._store(self._warehouse.table(HARVEST_AUTH), label_amendments(amendments))

    def refresh(self, new_amendments: DataFrame) -> None:
        """Recompute only the labels whose first amendment date is set or moved earlier by ``new_amendments``."""
        in_scope = label_amendments(new_amendments).where(
            self._scope.in_any_year("amend_status_date")
        )
        earliest_amendments = in_scope.groupBy("map_label").agg(
            F.min("amend_status_date").alias("amend_status_date")
        )
        updates = checkpoint(
            earliest_amendments.join(
                self.table.read().select("map_label", "first_amend_date"),
                "map_label",
                "left",
            )
            .where("first_amend_date IS NULL OR amend_status_date < first_amend_date")
            .drop("first_amend_date")
        )
        self._store(
            lookup_join(
                self._warehouse.table(HARVEST_AUTH), updates, ["map_label"], "left_semi"
            ),
            updates,
        )

    def changes_since(self, version: int) -> DataFrame:
        """Return the current report with each label's ``merge_action`` relative to an earlier table version."""
        value_columns = [
            "new_amend",
            "issue_date",
            "area_ha",
            "landscape_unit",
            "iha_id",
            "fn",
        ]
        value_struct = f"struct({', '.join(value_columns)})"
        action_expr = f"CASE WHEN before IS NULL THEN 'inserted' WHEN before = {value_struct} THEN 'unchanged' ELSE 'updated' END"
        previous_report = self.table.read(version).selectExpr(
            "map_label", f"{value_struct} AS before"
        )
        return (
            self.table.read()
            .join(previous_report, "map_label", "left")
            .selectExpr("map_label", f"{action_expr} AS merge_action", *value_columns)
        )


def harvest_report_late_refresh(
    spark: SparkSession,
    folder: str,
    *,
    drafted_at: str = "2025-06-01",
    year: int = DEFAULT_YEAR,
    organisation: str = DEFAULT_ORGANISATION,
    output: str | None = None,
) -> DataFrame:
    """Build the harvest report as of ``drafted_at``, merge late-arriving amendments and return each label's change."""
    warehouse = Warehouse(spark, folder)
    amendments = warehouse.table(HARVEST_AMEND)
    is_before_cutoff = (
        col("entry_timestamp") < lit(drafted_at).cast("timestamp_ntz")
    ).eqNullSafe(True)
    draft = HarvestReportDraft(
        warehouse,
        output or new_scratch_path(spark, "harvest-draft"),
        year,
        organisation,
    )
    draft.create(amendments.where(is_before_cutoff))
    draft.refresh(amendments.where(~is_before_cutoff))
    return draft.changes_since(1)


class EngagementRecord:
    """A persisted report with two engagement columns that are filled in by staff.

    Answers are stored in a separate table, so they are preserved when the report is rebuilt.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.report = VersionedTable(spark, f"{path}/report")
        self.answers = KeyedTable(spark, f"{path}/answers", ["map_label"])
        self.rejects = KeyedTable(
            spark, f"{path}/rejected_answers", ["map_label", "answer_number"]
        )

    def publish(self, report: DataFrame) -> DataFrame:
        """Join any stored answers to a report with one row per label, write the result and read it back."""
        if not self.answers.has_files():
            return self.report.write(
                with_columns(report, answer_number="bigint(NULL)").orderBy("map_label")
            )
        columns = columns_except(report, "answer_number")
        report_with_answers = with_columns(
            report.select(*columns).join(self.answers.read(), "map_label", "left"),
            did_engage_occur=f"coalesce(answer, '{layout.ANSWER_PLACEHOLDER}')",
            if_no_engage="IF(answer = 'No', reason, NULL)",
        )
        return self.report.write(
            report_with_answers.select(*columns, "answer_number").orderBy("map_label")
        )

    def merge(self, answers: DataFrame) -> DataFrame:
        """Upsert rows of ``map_label``, ``answer_number``, ``answer`` and ``reason``, keeping each label's highest number.

        Rows whose answer is not Yes or No, or whose label is not in the report, are written to ``rejects``.
        """
        report = self.report.read()
        error_expr = """CASE WHEN answer IS NULL THEN 'missing_answer' WHEN answer NOT IN ('Yes', 'No') THEN 'unknown_answer'
            WHEN is_reported IS NULL THEN 'label_not_reported' END"""
        joined = lookup_join(
            answers,
            report.selectExpr("map_label", "true AS is_reported"),
            ["map_label"],
            "left",
        )
        validated = checkpoint(
            joined.selectExpr(
                "map_label",
                "answer_number",
                "answer",
                "reason",
                f"{error_expr} AS fault",
            )
        )
        self.rejects.upsert(
            last_per_key(
                validated.where("fault IS NOT NULL"),
                self.rejects.keys,
                "answer",
                "reason",
            )
        )

        valid_answers = validated.where("fault IS NULL").drop("fault")
        if self.answers.has_files():
            valid_answers = valid_answers.unionByName(
                self.answers.read(only_keys_of=valid_answers)
            )
        self.answers.upsert(
            last_per_key(
                valid_answers, ["map_label"], "answer_number", "answer", "reason"
            )
        )
        return self.publish(report)


class HarvestAreaTagTable:
    """A table of harvest area ids for each active label, kept in sync with the harvest area layer."""

    def __init__(self, warehouse: Warehouse, path: str):
        self._features = warehouse.feature_texts(where=rules.ACTIVE)
        self.table = KeyedTable(warehouse.spark, path, DATASET_LABEL_KEY)

    def create(self, layer: DataFrame) -> None:
        """Compute and store tags for all labels from the given harvest area layer."""
        self.table.upsert(compute_harvest_area_tags(self._features, layer))

    def retag(self, old_layer: DataFrame, new_layer: DataFrame) -> DataFrame:
        """Retag labels that intersect an added, removed or modified area and return the tags that changed."""
        combined_areas = filter_important_harvest_areas(old_layer).unionByName(
            filter_important_harvest_areas(new_layer)
        )
        changed_areas = (
            combined_areas.groupBy(*combined_areas.columns)
            .count()
            .where("count = 1")
            .select("zone_id", "shape")
        )
        index = ZoneIndex(readable(changed_areas, HARVEST_AREAS.kind))
        intersections = relate(index.pair_shapes(readable(self._features))).where(
            "meets"
        )
        affected_features = lookup_join(
            self._features,
            checkpoint(intersections.select(*DATASET_LABEL_KEY).distinct()),
            DATASET_LABEL_KEY,
            "left_semi",
        )

        old_tags = self.table.read().withColumnsRenamed(
            {"iha_id": "old_iha_id", "is_iha": "was_iha"}
        )
        changed_tags = checkpoint(
            compute_harvest_area_tags(affected_features, new_layer)
            .join(old_tags, DATASET_LABEL_KEY)
            .where("NOT iha_id <=> old_iha_id")
        )
        self.table.upsert(changed_tags.select(*DATASET_LABEL_KEY, "iha_id", "is_iha"))
        return changed_tags.selectExpr(
            *DATASET_LABEL_KEY,
            "old_iha_id",
            "iha_id AS new_iha_id",
            "is_iha != was_iha AS flag_changed",
        )


class CurrentRoadsTable:
    """The latest revision of each road, merged from batches that may arrive out of order or be replayed.

    Retired roads are kept as tombstones and filtered out on read, so an older revision cannot restore them.
    """

    _ROAD = ["forest_file_id", "road_section_id"]
    _RANK = ("revision_count", "update_timestamp", "objectid")
    _VALUES = [
        "objectid",
        "revision_count",
        "update_timestamp",
        "update_userid",
        "shape",
    ]

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, self._ROAD)

    def merge(self, revisions: DataFrame) -> None:
        """Upsert each road's latest revision in the batch, unless the stored revision is the same or newer."""
        latest_revisions = last_per_key(
            revisions.select(*self._ROAD, *self._VALUES, "retirement_date"),
            self._ROAD,
            *self._RANK,
        )
        if self.table.has_files():
            key_struct, rank_struct = (
                f"struct({', '.join(columns)})" for columns in (self._ROAD, self._RANK)
            )
            latest_revisions = checkpoint(latest_revisions)
            existing = self.table.read(only_keys_of=latest_revisions).selectExpr(
                f"{key_struct} AS known_road", f"{rank_struct} AS known_rank"
            )
            is_stale = expr(
                f"{key_struct} = known_road AND {rank_struct} <= known_rank"
            )
            latest_revisions, metrics = checkpoint_with_metrics(
                latest_revisions.join(existing, is_stale, "left_anti"), roads="count(*)"
            )
            if not metrics["roads"]:
                return
        self.table.upsert(latest_revisions)

    def read(self) -> DataFrame:
        """Return the roads that are not retired."""
        return (
            self.table.read()
            .where(rules.NOT_RETIRED)
            .select(*self._ROAD, *self._VALUES)
        )
