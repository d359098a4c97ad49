"""Streaming jobs for special-use and recreation sites."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from landtally.files import HadoopFolder
from landtally.functions import rules, years
from landtally.reports import labels, layout
from landtally.reports.boundaries import Boundaries
from landtally.reports.candidates import select_recreation_candidates
from landtally.reports.scope import DEFAULT_ORGANISATION, DEFAULT_YEAR, Scope
from landtally.sinks.tables import KeyedTable
from landtally.sources.datasets import RECREATION_AREAS, SPECIAL_USE
from landtally.sources.schemas import (
    RECREATION_POLY,
    SPECIAL_USE_PERMIT,
    SPECIAL_USE_POLY,
)
from landtally.sources.warehouse import Warehouse
from landtally.streaming.job import StreamJob, first_sightings
from landtally.workspace import checkpoint


class SpecialUseMatches(StreamJob):
    """Stream-stream join of special-use sites to permits entered in the reporting year. Either may arrive first.

    Hot keys cannot be detected up front in a stream, so every map label is salted: sites are spread over ``salts``
    buckets and each permit is replicated to all of them. The join state depends on the salt count, so a restarted
    job reuses the value from its first run.
    """

    feeds = (SPECIAL_USE_POLY, SPECIAL_USE_PERMIT)

    _MATCH = "objectid bigint, map_label string, entry_timestamp timestamp_ntz, new_amend string, region string"

    def __init__(
        self,
        warehouse: Warehouse,
        output: str,
        year: int = DEFAULT_YEAR,
        salts: int = 8,
    ):
        super().__init__(warehouse, output)
        self._year, self._salts = year, salts

    def _writer(self, sites: DataFrame, permits: DataFrame) -> DataStreamWriter:
        output_dir = HadoopFolder(self.spark, self.output)
        if not output_dir.has("_salts.json"):
            output_dir.write_note("_salts.json", {"salts": self._salts})
        num_salts = output_dir.read_note("_salts.json")["salts"]
        active_sites = sites.where(
            f"{rules.ACTIVE} AND {rules.NOT_RETIRED}"
        ).selectExpr(
            "objectid",
            "map_label",
            f"{rules.classify_amendment('amendment_id')} AS new_amend",
            f"{rules.region(SPECIAL_USE.district)} AS region",
            f"pmod(hash(objectid), {num_salts}) AS salt",
        )
        salted_permits = (
            permits.where(
                f"{rules.EDITED_BY_STAFF} AND {years.in_year('entry_timestamp', self._year)}"
            )
            .selectExpr("forest_file_id AS map_label", "entry_timestamp")
            .transform(first_sightings)
            .selectExpr("*", f"explode(sequence(0, {num_salts - 1})) AS salt")
        )
        matches = active_sites.join(salted_permits, ["map_label", "salt"]).select(
            "objectid", "map_label", "entry_timestamp", "new_amend", "region"
        )
        return matches.writeStream.format("parquet").option(
            "path", f"{self.output}/matches"
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(self._MATCH).parquet(f"{self.output}/matches")


class RecreationReport(StreamJob):
    """Incrementally maintain the recreation area report from a stream of sites.

    Each micro-batch is spatially joined to the boundaries independently and upserted into the stored
    per-label summaries. The merge is idempotent, so a batch can safely be replayed.
    """

    feeds = (RECREATION_POLY,)

    def __init__(
        self,
        warehouse: Warehouse,
        output: str,
        year: int = DEFAULT_YEAR,
        organisation: str = DEFAULT_ORGANISATION,
    ):
        super().__init__(warehouse, output)
        self._scope = Scope((year,), organisation)
        self._summaries = KeyedTable(
            self.spark, f"{self.output}/report", layout.LABEL_KEY
        )

    def _writer(self, sites: DataFrame) -> DataStreamWriter:
        boundaries = Boundaries(self.warehouse, self._scope.organisation)

        def upsert_batch(candidates: DataFrame, batch_id: int) -> None:
            summaries = labels.summarise_labels(candidates, boundaries)
            if self._summaries.has_files():
                summaries = checkpoint(summaries)
                summaries = labels.merge(
                    summaries.unionByName(self._summaries.read(only_keys_of=summaries))
                )
            self._summaries.upsert(summaries, batch=batch_id)

        return select_recreation_candidates(
            sites, RECREATION_AREAS, self._scope
        ).writeStream.foreachBatch(upsert_batch)

    def read(self) -> DataFrame:
        return labels.report_rows(self._summaries.read(), self._scope.options).select(
            *layout.REPORT_COLUMNS[RECREATION_AREAS.name]
        )
