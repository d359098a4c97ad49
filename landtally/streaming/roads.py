"""Streaming jobs over road line revisions."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from landtally.functions import rules, years
from landtally.operators.frames import with_columns, named_columns
from landtally.operators.shapes import with_geometry
from landtally.operators.spatial_join import ZoneIndex, meeting
from landtally.reports.boundaries import organisation_filter
from landtally.reports.candidates import filter_current_road_lines
from landtally.reports.scope import DEFAULT_YEAR
from landtally.sinks.tables import KeyedTable, VersionedTable
from landtally.sources.schemas import CONSULTATION_AREAS, ROAD_LINES
from landtally.sources.warehouse import Warehouse
from landtally.streaming.job import StreamJob, create_upsert_writer


def _append_idempotent(table: VersionedTable, df: DataFrame, batch_id: int) -> None:
    """Append a micro-batch unless it is already committed. An empty batch is written only to create the table."""
    last_batch_id = table.remarks().get("batch")
    if last_batch_id is None or (last_batch_id < batch_id and not df.isEmpty()):
        table.append(df, batch=batch_id)


class RoadAlerts(StreamJob):
    """Emits one alert per road line changed in the reporting year and organisation whose areas it intersects.

    Lines whose geometry cannot be parsed are quarantined in ``rejects``.
    """

    feeds = (ROAD_LINES,)

    def __init__(self, warehouse: Warehouse, output: str, year: int = DEFAULT_YEAR):
        super().__init__(warehouse, output)
        self._year = year
        self._alerts = VersionedTable(self.spark, f"{self.output}/alerts")
        self.rejects = VersionedTable(self.spark, f"{self.output}/rejects")

    def _writer(self, lines_df: DataFrame) -> DataStreamWriter:
        zone_index = ZoneIndex(
            self.warehouse.zones(CONSULTATION_AREAS, organisation_filter(None))
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            parsed_df = with_geometry(batch_df, ROAD_LINES.kind).persist()
            alerts_df = (
                meeting(zone_index.pair_shapes(parsed_df.drop("shape")))
                .groupBy(
                    "objectid",
                    *named_columns(contact_organization_name="zone_name"),
                    "map_label",
                    "change_timestamp4",
                )
                .agg(*named_columns(areas_met="count(*)"))
                .persist()
            )
            try:
                _append_idempotent(self._alerts, alerts_df, batch_id)
                _append_idempotent(
                    self.rejects, parsed_df.where("geom IS NULL").drop("geom"), batch_id
                )
            finally:
                alerts_df.unpersist()
                parsed_df.unpersist()

        changed_df = filter_current_road_lines(lines_df).where(
            years.in_year("change_timestamp4", self._year)
        )
        return changed_df.select(
            "objectid", "map_label", "change_timestamp4", "shape"
        ).writeStream.foreachBatch(process_batch)

    def read(self) -> DataFrame:
        return self._alerts.read()


class EditSessions(StreamJob):
    """Sessionises road edits per account, to detect bulk repairs made under regular user accounts.

    The stream aggregates edits per account and fixed time slot, and slots are merged into sessions on read. The slot
    length equals the session gap, so a slot never spans two sessions. A late edit that merges two sessions therefore
    upserts only one row, and even a busy account stores at most one row per slot.
    """

    feeds = (ROAD_LINES,)

    def __init__(
        self, warehouse: Warehouse, output: str, session_gap_minutes: int = 30
    ):
        super().__init__(warehouse, output)
        self._pause_minutes = session_gap_minutes
        self._slots = KeyedTable(
            self.spark, f"{self.output}/slots", ["update_userid", "slot"]
        )

    def _writer(self, lines_df: DataFrame) -> DataStreamWriter:
        elapsed_seconds = years.seconds_between(
            "TIMESTAMP_NTZ '0001-01-01 00:00:00'", "update_timestamp"
        )
        agg_exprs = named_columns(
            earliest="min(update_timestamp)",
            latest="max(update_timestamp)",
            edits="count(*)",
            retired_lines="count(retirement_date)",
        )
        edits_df = lines_df.where(
            "update_userid IS NOT NULL AND update_timestamp IS NOT NULL"
        )
        return create_upsert_writer(
            edits_df.groupBy(
                "update_userid",
                *named_columns(
                    slot=f"{elapsed_seconds} DIV {60 * self._pause_minutes}"
                ),
            ).agg(*agg_exprs),
            self._slots,
        )

    def read(self) -> DataFrame:
        user_window = "OVER (PARTITION BY update_userid ORDER BY slot)"
        is_same_session = f"earliest <= lag(latest) {user_window} + INTERVAL {self._pause_minutes} MINUTES"
        agg_exprs = named_columns(
            session_start="min(earliest)",
            session_end="max(latest)",
            edits="sum(edits)",
            retired_lines="sum(retired_lines)",
            filtered_account=rules.is_repair_account("update_userid"),
        )
        flagged_df = with_columns(
            self._slots.read(), opens=f"({is_same_session}) IS NOT TRUE"
        )
        return (
            with_columns(flagged_df, sitting=f"count_if(opens) {user_window}")
            .groupBy("update_userid", "sitting")
            .agg(*agg_exprs)
            .drop("sitting")
        )
