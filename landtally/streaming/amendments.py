"""Streaming jobs over the cutting permit amendment log."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from landtally.functions import years
from landtally.operators.frames import with_columns, named_columns
from landtally.sinks.tables import KeyedTable
from landtally.sources.schemas import HARVEST_AMEND
from landtally.sources.warehouse import Warehouse
from landtally.streaming.job import StreamJob, first_sightings, create_upsert_writer

_PERMIT_KEY = ["forest_file_id", "cutting_permit_id"]


class FirstAmendments(StreamJob):
    """Tracks each permit's first and last amendment date per reporting year, including late-arriving records."""

    feeds = (HARVEST_AMEND,)

    def __init__(self, warehouse: Warehouse, output: str):
        super().__init__(warehouse, output)
        self._table = KeyedTable(
            self.spark, f"{self.output}/first_amendments", [*_PERMIT_KEY, "report_year"]
        )

    def _writer(self, amendments_df: DataFrame) -> DataStreamWriter:
        dated_df = with_columns(
            amendments_df, report_year=years.report_year("amend_status_date")
        ).where("report_year IS NOT NULL")
        agg_exprs = named_columns(
            first_amend_date="min(amend_status_date)",
            last_amend_date="max(amend_status_date)",
            amendments="count(*)",
        )
        return create_upsert_writer(
            dated_df.groupBy(*self._table.keys).agg(*agg_exprs), self._table
        )

    def read(self) -> DataFrame:
        return self._table.read()


class MonthlyAmendmentCounts(StreamJob):
    """Counts received rows, distinct amendments and late-arriving rows per calendar month."""

    feeds = (HARVEST_AMEND,)

    def __init__(self, warehouse: Warehouse, output: str, late_after_hours: int = 720):
        super().__init__(warehouse, output)
        self._late_after_hours = late_after_hours
        self._table = KeyedTable(
            self.spark, f"{self.output}/monthly_counts", ["month_start"]
        )

    def _writer(self, amendments_df: DataFrame) -> DataStreamWriter:
        dated_df = amendments_df.where("amend_status_date IS NOT NULL")
        is_late = f"entry_timestamp > amend_status_date + INTERVAL {self._late_after_hours} HOURS"
        deliveries_df = dated_df.selectExpr(
            "amend_status_date", "true AS is_delivery", f"{is_late} AS is_late"
        )
        distinct_df = first_sightings(
            dated_df.select(*_PERMIT_KEY, "amend_status_date")
        )
        counts_df = (
            deliveries_df.unionByName(
                distinct_df.selectExpr(
                    "amend_status_date", "false AS is_delivery", "false AS is_late"
                )
            )
            .groupBy(
                *named_columns(month_start="trunc(date(amend_status_date), 'MONTH')")
            )
            .agg(
                *named_columns(
                    deliveries="count_if(is_delivery)",
                    amendments="count_if(NOT is_delivery)",
                    late_deliveries="count_if(is_late)",
                )
            )
        )
        return create_upsert_writer(counts_df, self._table)

    def read(self) -> DataFrame:
        return self._table.read()
