"""Business rules for selecting, classifying and formatting authorisations."""

from landtally.functions.sql import Sql
from landtally.functions.years import truncate_to_seconds

# Codes and names exactly as they appear in the warehouse.
ACTIVE = "life_cycle_status_code = 'ACTIVE'"
HAS_KNOWN_STATUS = "life_cycle_status_code IN ('ACTIVE', 'RETIRED', 'PENDING')"
NOT_RETIRED = "retirement_date IS NULL"
IMPORTANT_HARVEST_AREA = "area_type = 'Important Harvest Area' AND status = 'ACTIVE'"
PUBLIC_ROAD = "file_type_code <=> 'R20'"
SOUTH_DISTRICT_CODE = "DSI"
REGIONS = ("North", "South")
REPAIR_ACCOUNT_MARKERS = ("DATAFIX", "datafix")

# Events within this interval of each other are treated as part of the same tenure issuance.
GRACE_PERIOD = "INTERVAL 120 HOURS"

# The sentinel length in years for an open-ended tenure, and the text displayed for it.
OPEN_ENDED_YEARS = 9999
NO_TENURE_TEXT = "'N/A'"


def concat_text(*parts: Sql) -> Sql:
    """Concatenate the parts as strings, treating nulls as empty strings."""
    return f"concat_ws('', {', '.join(f'string({part})' for part in parts)})"


def label(file_id: Sql, sub_id: Sql) -> Sql:
    """Build a map label from the file id and the permit or section id, separated by a space. It is never null."""
    return concat_text(file_id, "' '", sub_id)


PERMIT_LABEL = label("forest_file_id", "cutting_permit_id")
ROAD_LABEL = label("forest_file_id", "road_section_id")
ROAD_AMENDMENT_TEXT = concat_text(
    "map_label",
    "', Amendment '",
    "amendment_id",
    "', Road Associated: '",
    "road_section_id",
)


def is_repair_account(account: Sql) -> Sql:
    """Check whether an account is used for data fixes. Marker matching is case-sensitive; null input gives null."""
    return (
        "("
        + " OR ".join(
            f"contains({account}, '{marker}')" for marker in REPAIR_ACCOUNT_MARKERS
        )
        + ")"
    )


EDITED_BY_STAFF = f"NOT {is_repair_account('update_userid')}"


def region(district: Sql) -> Sql:
    """Map the southern district to South, and any other district or null to North."""
    return f"IF({district} = '{SOUTH_DISTRICT_CODE}', 'South', 'North')"


def classify_permit(amended_at: Sql, issued_at: Sql) -> Sql:
    """Classify a cutting permit as Amended if it was amended after the grace period, otherwise New."""
    return f"IF({amended_at} > {issued_at} + {GRACE_PERIOD}, 'Amended', 'New')"


def classify_road(awarded_at: Sql, changed_at: Sql) -> Sql:
    """Classify a road as New if awarded more than the grace period after its last geometry change, otherwise Amended."""
    return f"IF({awarded_at} > {truncate_to_seconds(changed_at)} + {GRACE_PERIOD}, 'New', 'Amended')"


def classify_amendment(amendment_id: Sql) -> Sql:
    """Classify amendment 0 as New, and any other id or null as Amended."""
    return f"IF({amendment_id} = 0, 'New', 'Amended')"


def format_tenure(start: Sql, expiry: Sql) -> Sql:
    """Format a tenure's length in calendar years, showing 0 as 1 and an open-ended or unknown length as N/A."""
    years = f"year({expiry}) - year({start})"
    return f"coalesce(string(CASE {years} WHEN 0 THEN 1 WHEN {OPEN_ENDED_YEARS} THEN NULL ELSE {years} END), {NO_TENURE_TEXT})"


def harvest_area_id(text: Sql) -> Sql:
    """Parse an agreement id as a decimal and truncate it toward zero; return 0 if the result is not a valid bigint.

    The exponent is applied to the digit string because casting to double would lose precision on long ids.
    """
    pattern = r"r'\A\s*([-+]?)(?=\.?\d)(\d*)\.?(\d*)(?:[eE]([-+]?\d+))?\s*\z'"
    sign, integer_part, fraction, exponent = (
        f"regexp_extract({text}, {pattern}, {group})" for group in range(1, 5)
    )
    digits = f"concat({integer_part}, {fraction})"
    integer_length = f"int(least(greatest(length({integer_part}) + coalesce(try_cast({exponent} AS double), 0), 0), length({text}) + 20))"
    return f"coalesce(try_cast(concat({sign}, '0', rpad({digits}, {integer_length}, '0')) AS bigint), 0L)"


def harvest_area_ids_or_zero(ids: Sql) -> Sql:
    """Return the ids a feature contributes to its label: those of the areas it intersects, or ``[0]`` if none."""
    return f"IF(size({ids}) > 0, {ids}, array(0L))"


def array_union_agg(arrays: Sql) -> Sql:
    """Aggregate an array column into its sorted distinct values. Assumes few distinct arrays per group."""
    return f"sort_array(array_distinct(flatten(collect_set({arrays}))))"


def format_set(values: Sql, separator: str) -> Sql:
    """Join an array's distinct non-null values in ascending order, or return null if there are none."""
    return f"""IF(exists({values}, member -> member IS NOT NULL),
        array_join(CAST(sort_array(array_distinct({values})) AS array<string>), '{separator}'), NULL)"""


def format_multiset(name_counts: Sql, separator: str) -> Sql:
    """Join the names in an array of ``struct<name, times>`` in ascending order, repeating each ``times`` times."""
    repeated = (
        f"concat(run.name, repeat(concat('{separator}', run.name), run.times - 1))"
    )
    return f"array_join(transform(sort_array({name_counts}), run -> {repeated}), '{separator}')"


def format_units(names: Sql) -> Sql:
    return format_set(names, "; ")


def format_road_units(name_counts: Sql) -> Sql:
    return format_multiset(name_counts, ", ")


def format_nations(names: Sql) -> Sql:
    return format_set(names, " & ")


def format_harvest_areas(ids: Sql) -> Sql:
    """Format a label's harvest area ids. Return null if 0 is the only id; otherwise keep it, as in '0; 12'."""
    return f"IF(exists({ids}, member -> member != 0), {format_set(ids, '; ')}, NULL)"


def yes_if_present(value: Sql) -> Sql:
    return f"IF({value} IS NULL, 'NO', 'YES')"
