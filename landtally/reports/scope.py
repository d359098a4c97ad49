"""Report scope and options."""

from dataclasses import dataclass

from landtally.functions import years
from landtally.functions.sql import Sql

DEFAULT_YEAR = 2025
DEFAULT_ORGANISATION = "Orrowan Nations"


@dataclass(frozen=True)
class ReportOptions:
    """Overrides for the standard reporting rules. All are disabled by default.

    * ``include_last_day``: include all of 31 August, not just its first instant.
    * ``distinct_road_rows``: deduplicate road rows.
    * ``drop_zero_id``: output '12' instead of '0; 12' when only some of a label's shapes intersect a harvest area.
    * ``keep_amend_date``: output the date of the first amendment instead of leaving it to be filled in.
    * ``nations_from_all_shapes``: list the nations overlapped by any of a label's shapes, not just its first.
    * ``tolerance_m``: treat shapes up to this many metres apart as intersecting, as a spatial database does. Nations
      are still matched by true overlap.
    """

    include_last_day: bool = False
    distinct_road_rows: bool = False
    drop_zero_id: bool = False
    keep_amend_date: bool = False
    nations_from_all_shapes: bool = False
    tolerance_m: float = 0.0


DEFAULT_REPORT_OPTIONS = ReportOptions()


@dataclass(frozen=True)
class Scope:
    """The reporting years and the organisation to report on; ``None`` selects all organisations."""

    years: tuple[int, ...] = (DEFAULT_YEAR,)
    organisation: str | None = DEFAULT_ORGANISATION
    options: ReportOptions = DEFAULT_REPORT_OPTIONS

    def in_year(self, timestamp: Sql, year: int) -> Sql:
        return years.in_year(timestamp, year, self.options.include_last_day)

    def in_any_year(self, timestamp: Sql) -> Sql:
        return (
            "("
            + " OR ".join(self.in_year(timestamp, year) for year in self.years)
            + ")"
        )
