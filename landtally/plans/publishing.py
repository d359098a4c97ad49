"""Jobs that publish reports versioned by edition or partitioned by year, organisation or nation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from landtally.files import HadoopFolder
from landtally.operators.frames import (
    with_columns,
    named_columns,
    create_empty_df,
    union_all,
)
from landtally.reports import layout
from landtally.reports.builder import Reports
from landtally.reports.scope import DEFAULT_ORGANISATION, DEFAULT_YEAR, Scope
from landtally.sinks.tables import PartitionedTable, VersionedTable, safe_folder_name
from landtally.sources.datasets import DATASETS, HARVEST, TRAILS, Dataset, get_dataset
from landtally.sources.warehouse import Warehouse
from landtally.workspace import checkpoint, new_scratch_path

# Default (dataset, year) pairs, in publication order.
DEFAULT_PUBLICATIONS = (
    (HARVEST.name, 2025),
    (TRAILS.name, 2025),
    (HARVEST.name, 2025),
    (HARVEST.name, 2024),
    (TRAILS.name, 2010),
)


class ReportArchive:
    """Append-only report archive laid out as ``<year>/<dataset>``; each publication adds an edition."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path.rstrip("/")

    def editions_of(self, year: int, dataset: Dataset) -> VersionedTable:
        """Return the versioned table for a year and dataset; each version is one edition."""
        return VersionedTable(self._spark, f"{self._path}/{year}/{dataset.name}")

    def publish(self, year: int, dataset: Dataset, report_rows: DataFrame) -> None:
        """Write the ``report_rows`` for the given year and dataset as a new edition, if there are any."""
        edition_rows = report_rows.where(
            f"report_year = {year} AND dataset = '{dataset.name}'"
        )
        if not edition_rows.isEmpty():
            self.editions_of(year, dataset).write(
                layout.format_report(edition_rows, dataset)
            )

    def catalogue(self) -> DataFrame:
        """Return one row per archived edition, with its row counts and label range."""
        edition_dfs = [
            create_empty_df(
                self._spark,
                "report_year int, dataset string, edition int, map_label string, new_amend string",
            )
        ]
        for year in map(
            int, filter(str.isdigit, HadoopFolder(self._spark, self._path).names())
        ):
            for dataset in DATASETS:
                table = self.editions_of(year, dataset)
                for edition in table.versions():
                    key_columns = named_columns(
                        report_year=str(year),
                        dataset=f"'{dataset.name}'",
                        edition=str(edition),
                    )
                    edition_dfs.append(
                        table.read(edition).select(
                            *key_columns, "map_label", "new_amend"
                        )
                    )
        aggregations = named_columns(
            report_rows="count(*)",
            amended_rows="count_if(new_amend = 'Amended')",
            first_label="min(map_label)",
            last_label="max(map_label)",
        )
        return (
            union_all(edition_dfs)
            .groupBy("report_year", "dataset", "edition")
            .agg(*aggregations)
        )


def report_tables_append(
    spark: SparkSession,
    folder: str,
    *,
    publications: Sequence[tuple[str, int]] = DEFAULT_PUBLICATIONS,
    organisation: str = DEFAULT_ORGANISATION,
    output: str | None = None,
) -> DataFrame:
    """Publish the report for each (dataset, year) pair in order and return the archive catalogue."""
    datasets = [
        get_dataset(name) for name in sorted({name for name, _ in publications})
    ]
    scope = Scope(tuple(sorted({year for _, year in publications})), organisation)
    report_rows = checkpoint(Reports(Warehouse(spark, folder), scope, datasets).rows())
    archive = ReportArchive(spark, output or new_scratch_path(spark, "archive"))
    for name, year in publications:
        archive.publish(year, get_dataset(name), report_rows)
    return archive.catalogue()


def harvest_report_backfill(
    spark: SparkSession,
    folder: str,
    *,
    first_year: int = 2017,
    last_year: int = DEFAULT_YEAR,
    organisation: str = DEFAULT_ORGANISATION,
    output: str | None = None,
) -> DataFrame:
    """Backfill the harvest report for a range of years in one pass and return the history table.

    Existing partitions for other years in the table at ``output`` are preserved.
    """
    years = tuple(range(first_year, last_year + 1))
    report_rows = Reports(
        Warehouse(spark, folder), Scope(years, organisation), [HARVEST]
    ).rows()
    columns = [
        "report_year",
        "map_label",
        "region",
        "new_amend",
        "issue_date",
        "area_ha",
        "landscape_unit",
        "iha_id",
        "fn",
    ]
    history = PartitionedTable(
        spark, output or new_scratch_path(spark, "harvest-history"), "report_year"
    )
    history.replace(
        report_rows.select(*columns).hint("rebalance", "report_year"), years
    )
    return history.read()


def _write_partitioned_by_recipient(
    df: DataFrame, recipient_column: str, path: str
) -> DataFrame:
    """Write ``df`` partitioned by a path-safe copy of ``recipient_column``, keeping the original, and read it back."""
    partitioned_df = with_columns(
        df, recipient=safe_folder_name(recipient_column, if_null="unassigned")
    ).hint("rebalance", "recipient")
    return (
        VersionedTable(df.sparkSession, path)
        .write(partitioned_df, partition_by=["recipient"])
        .drop("recipient")
    )


def all_organisations_register(
    spark: SparkSession,
    folder: str,
    *,
    year: int = DEFAULT_YEAR,
    output: str | None = None,
) -> DataFrame:
    """Write the year's reportable labels for every consulted organisation, partitioned by organisation."""
    labels = Reports(
        Warehouse(spark, folder), Scope((year,), None), with_nations=False
    ).labels()
    register = labels.selectExpr(
        "organisation AS contact_organization_name",
        "dataset",
        "map_label",
        "landscape_unit",
        "iha_id",
        "is_iha",
    )
    return _write_partitioned_by_recipient(
        register,
        "contact_organization_name",
        output or new_scratch_path(spark, "register"),
    )


def nation_engagement_lists(
    spark: SparkSession,
    folder: str,
    *,
    year: int = DEFAULT_YEAR,
    organisation: str = DEFAULT_ORGANISATION,
    output: str | None = None,
) -> DataFrame:
    """Write the year's reported labels partitioned by member nation, with an extra partition for unassigned labels."""
    labels = Reports(Warehouse(spark, folder), Scope((year,), organisation)).labels()
    nation_labels = labels.selectExpr(
        "explode_outer(nations) AS nation_name",
        "dataset",
        "map_label",
        "iha_id",
        "is_iha",
        "bigint(size(nations)) AS nations",
    )
    return _write_partitioned_by_recipient(
        nation_labels, "nation_name", output or new_scratch_path(spark, "nation-lists")
    )
