"""Plain Python reference implementations of the annual reports and their derived outputs."""

from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal, InvalidOperation
from functools import cache
from types import SimpleNamespace

from tests.support import exact
from tests.support.compare import RoundedMeasure
from tests.support.tables import FEATURE_TABLES, SpatialIndex, Tables, group_by

ORGANISATION = "Orrowan Nations"
GRACE_PERIOD = timedelta(hours=120)


def in_year(timestamp: datetime | None, year: int) -> bool:
    return timestamp is not None and datetime(year - 1, 9, 1) <= timestamp <= datetime(
        year, 8, 31
    )


def label(first: str | None, second: str | None) -> str:
    return f"{first or ''} {second or ''}"


def is_staff_edit(row) -> bool:
    return (
        row.update_userid is not None
        and "DATAFIX" not in row.update_userid
        and "datafix" not in row.update_userid
    )


def region(row) -> str:
    return "South" if row.district == "DSI" else "North"


def format_tenure_length(start: datetime | None, end: datetime | None) -> str:
    years = end.year - start.year if start and end else 9999
    return {0: "1", 9999: "N/A"}.get(years, str(years))


def join_distinct(values, separator: str) -> str | None:
    return separator.join(sorted(set(values))) if values else None


def area_id(text: str | None) -> int:
    try:
        number = Decimal(text or "")
    except InvalidOperation:
        return 0
    return int(number) if number.is_finite() and -(2**63) - 1 < number < 2**63 else 0


def format_iha_ids(areas: SpatialIndex, rows) -> str | None:
    ids = {
        i
        for row in rows
        for i in [
            area_id(area.treaty_side_agreement_id) for area in areas.meeting(row.geom)
        ]
        or [0]
    }
    return None if ids == {0} else "; ".join(map(str, sorted(ids)))


def nations(tables: Tables, row) -> list[str]:
    return sorted(
        {
            area.fn_area_r
            for area, _ in tables.layer("nation_areas").overlapping(row.geom)
        }
        - {None}
    )


def count_intersecting_areas(tables: Tables, row, organisation: str) -> int:
    areas = tables.layer("consultation_areas").around(row.geom, tables.tolerance)
    org_areas = [
        area for area in areas if area.contact_organization_name == organisation
    ]
    return sum(
        exact.within_distance(row.geom, area.geom, tables.tolerance)
        for area in org_areas
    )


@cache
def unit_contacts(tables: Tables, organisation: str) -> Counter:
    return +Counter(
        {
            (unit.objectid, unit.landscape_unit_name): count_intersecting_areas(
                tables, unit, organisation
            )
            for unit in tables["landscape_units"]
        }
    )


def get_listed_units(tables: Tables, row, organisation: str) -> set[str]:
    intersecting = {
        unit.landscape_unit_name
        for unit in tables.layer("landscape_units").meeting(row.geom)
    }
    return intersecting & {name for _, name in unit_contacts(tables, organisation)}


def org_landscape_units(tables):
    by_name = group_by(
        unit_contacts(tables, ORGANISATION).items(), lambda item: item[0][1]
    )
    return [
        (name, len(units), sum(area_count for _, area_count in units))
        for name, units in by_name.items()
    ]


def first_amendment_in_year(tables, year=2025, known_before=None):
    rows = [
        row for row in tables["harvest_amend"] if in_year(row.amend_status_date, year)
    ]
    if known_before:
        rows = [
            row
            for row in rows
            if row.entry_timestamp and row.entry_timestamp < known_before
        ]
    permits = group_by(rows, lambda row: (row.forest_file_id, row.cutting_permit_id))
    return [
        (*ids, label(*ids), min(row.amend_status_date for row in rows))
        for ids, rows in permits.items()
    ]


def select_blocks(tables, year=2025, known_before=None):
    """Yield each selected block with its amendment, if any, and New/Amended status, ordered by objectid and date."""
    first_amendments = group_by(
        sorted(
            first_amendment_in_year(tables, year, known_before),
            key=lambda first: first[3],
        ),
        lambda first: first[2],
    )
    for row in tables.features("forest_auth", active=True):
        for file_id, permit_id, _, amended_at in first_amendments.get(
            row.map_label
        ) or [(None,) * 4] * in_year(row.issue_date, year):
            yield (
                row,
                file_id,
                permit_id,
                amended_at,
                (
                    "Amended"
                    if amended_at
                    and row.issue_date
                    and amended_at > row.issue_date + GRACE_PERIOD
                    else "New"
                ),
            )


def harvest_selection(tables):
    return [
        (
            row.objectid,
            row.map_label,
            file_id,
            permit_id,
            row.issue_date,
            amended_at,
            new_amend,
            region(row),
            format_tenure_length(row.issue_date, row.current_expiry_date_calc),
        )
        for row, file_id, permit_id, amended_at, new_amend in select_blocks(tables)
    ]


@cache
def road_pairs(tables, year=2025):
    sections = group_by(
        tables.features("forest_road", active=True), lambda row: row.map_label
    )
    pairs = []
    for line in tables["road_lines"]:
        for section in sections.get(
            label(line.forest_file_id, line.road_section_id), []
        ):
            changed_at = line.change_timestamp4
            awarded_at = section.award_date
            if (
                line.retirement_date is None
                and is_staff_edit(line)
                and (in_year(changed_at, year) or in_year(awarded_at, year))
            ):
                amendment_id = (
                    "" if section.amendment_id is None else section.amendment_id
                )
                section_id = section.road_section_id or ""
                values = {
                    "map_label": section.map_label,
                    "file_amend_section": f"{section.map_label}, Amendment {amendment_id}, Road Associated: {section_id}",
                    "new_amend": (
                        "New"
                        if changed_at
                        and awarded_at
                        and awarded_at
                        > changed_at.replace(microsecond=0) + GRACE_PERIOD
                        else "Amended"
                    ),
                    "region": region(section),
                    "tenure_length_yrs": format_tenure_length(
                        awarded_at, section.expiry_date
                    ),
                    "entry_timestamp": line.entry_timestamp,
                    "road_section_length_km": section.road_section_length,
                }
                pairs.append(SimpleNamespace(line=line, section=section, values=values))
    return pairs


def road_selection(tables):
    return [
        (pair.line.objectid, pair.section.objectid, *pair.values.values())
        for pair in road_pairs(tables)
    ]


@cache
def sections_by_label(tables):
    return group_by(tables["road_sections"], lambda row: row.map_label)


def collect_unit_names(tables, map_label, organisation):
    units = [
        unit
        for section in sections_by_label(tables)[map_label]
        for unit in tables.layer("landscape_units").meeting(section.geom)
    ]
    area_counts = unit_contacts(tables, organisation)
    return sorted(
        unit.landscape_unit_name
        for unit in units
        for _ in range(area_counts[unit.objectid, unit.landscape_unit_name])
    )


def road_landscape_units(tables):
    names_by_label = {
        map_label: collect_unit_names(tables, map_label, ORGANISATION)
        for map_label in sections_by_label(tables)
    }
    return [
        (map_label, ", ".join(names), len(names), len(set(names)))
        for map_label, names in names_by_label.items()
        if names
    ]


def _build_report_row(
    tables, dataset, source, geometry_row, iha_rows, **values
) -> dict:
    iha_id = format_iha_ids(tables.important_areas(), iha_rows)
    nation_names = nations(tables, geometry_row)
    source_columns = (
        "map_label",
        "file_type_description",
        "file_status_code",
        "file_type_code",
        "project_type",
        "issue_date",
    )
    return {
        **{column: getattr(source, column, None) for column in source_columns},
        "dataset": dataset,
        "geom": geometry_row.geom,
        "agency": "FOR",
        "legislation": "Forest Act and FRPA",
        "spatial": "Yes",
        "did_engage_occur": "Enter Yes or No",
        "iha_id": iha_id,
        "is_iha": "YES" if iha_id else "NO",
        "nations": nation_names,
        "fn": join_distinct(nation_names, " & "),
        **values,
    }


def _build_road_rows(tables, year, organisation):
    intersecting_pairs = [
        pair
        for pair in road_pairs(tables, year)
        if count_intersecting_areas(tables, pair.line, organisation)
    ]
    for map_label, pairs in group_by(
        intersecting_pairs, lambda pair: pair.section.map_label
    ).items():
        unit_names = collect_unit_names(tables, map_label, organisation)
        for pair in pairs:
            row = _build_report_row(
                tables,
                "forest_road",
                pair.section,
                pairs[0].line,
                [p.section for p in pairs],
                **pair.values,
            )
            join_fanout = count_intersecting_areas(
                tables, pair.line, organisation
            ) * max(1, len(tables.important_areas().meeting(pair.section.geom)))
            yield from [
                {**row, "landscape_unit": ", ".join(unit_names) if unit_names else None}
            ] * join_fanout


@cache
def _select_rows_in_year(tables, dataset, year, known_before):
    if dataset == "forest_auth":
        return [
            (row, new_amend)
            for row, *_, new_amend in select_blocks(tables, year, known_before)
        ]
    rows = tables.features(dataset, active=True)
    if dataset == "spec_use":
        file_ids = {
            permit.forest_file_id
            for permit in tables["special_use_permit"]
            if is_staff_edit(permit) and in_year(permit.entry_timestamp, year)
        }
        rows = [
            row
            for row in rows
            if row.retirement_date is None and row.map_label in file_ids
        ]
    else:
        rows = [row for row in rows if in_year(row.project_established_date, year)]
    return [(row, "New" if row.amendment_id == 0 else "Amended") for row in rows]


@cache
def report(
    tables, dataset, year=2025, organisation=ORGANISATION, known_before=None
) -> list[dict]:
    """Return a report's rows, ordered by objectid within each label. Missing columns represent nulls."""
    if dataset == "forest_road":
        return list(_build_road_rows(tables, year, organisation))
    candidates = _select_rows_in_year(tables, dataset, year, known_before)
    selected = [
        (row, new_amend)
        for row, new_amend in candidates
        if count_intersecting_areas(tables, row, organisation)
        and get_listed_units(tables, row, organisation)
    ]
    rows = []
    for members in group_by(selected, lambda member: member[0].map_label).values():
        first, new_amend = members[0]
        values = {
            "region": region(first),
            "new_amend": new_amend,
            "tenure_length_yrs": (
                format_tenure_length(first.issue_date, first.current_expiry_date_calc)
                if dataset == "forest_auth"
                else "N/A"
            ),
            "area_ha": (
                RoundedMeasure(first.geom.area / 10_000) if first.geom.solid else None
            ),
            "length_km": getattr(first, "feature_length", None),
            "landscape_unit": join_distinct(
                [
                    name
                    for row, _ in members
                    for name in get_listed_units(tables, row, organisation)
                ],
                "; ",
            ),
        }
        rows.append(
            _build_report_row(
                tables, dataset, first, first, [row for row, _ in members], **values
            )
        )
    return rows


def select_columns(rows, columns: str) -> list[tuple]:
    return [tuple(row.get(column) for column in columns.split()) for row in rows]


def labels(tables, dataset, **scope) -> list[dict]:
    return [
        rows[0]
        for rows in group_by(
            report(tables, dataset, **scope), lambda row: row["map_label"]
        ).values()
    ]


def _printed(tables, dataset, description, date_column, size, extra_columns=""):
    return select_columns(
        report(tables, dataset),
        f"""region landscape_unit map_label {extra_columns} agency legislation {description} file_status_code
        file_type_code new_amend {date_column} tenure_length_yrs {size} spatial lat_long is_iha iha_id
        did_engage_occur if_no_engage fn amend_date""",
    )


def harvest_report(tables):
    return _printed(
        tables, "forest_auth", "file_type_description", "issue_date", "area_ha"
    )


def road_report(tables):
    return _printed(
        tables,
        "forest_road",
        "file_type_description",
        "entry_timestamp",
        "road_section_length_km",
        "file_amend_section",
    )


def road_report_distinct(tables):
    return list({repr(row): row for row in road_report(tables)}.values())


class _TablesWithLastDay(Tables):
    """Warehouse tables with timestamps on 31 August 2025 truncated to midnight so they fall in the reporting year."""

    @cache
    def __getitem__(self, name):
        last_day = datetime(2025, 8, 31)

        def truncate_last_day(value):
            return (
                last_day
                if isinstance(value, datetime) and value.date() == last_day.date()
                else value
            )

        return [
            SimpleNamespace(
                **{
                    column: truncate_last_day(value)
                    for column, value in vars(row).items()
                }
            )
            for row in super().__getitem__(name)
        ]


def year_end_gap_labels(tables):
    with_last_day, baseline = (
        {
            (dataset, row["map_label"])
            for dataset in FEATURE_TABLES
            for row in report(source, dataset)
        }
        for source in (_TablesWithLastDay(tables.folder), tables)
    )
    return list(with_last_day - baseline)


def special_use_report(tables):
    return _printed(
        tables, "spec_use", "file_type_description", "issue_date", "area_ha"
    )


def recreation_area_report(tables):
    return _printed(tables, "recr_poly", "project_type", "entry_timestamp", "area_ha")


def recreation_line_report(tables):
    return _printed(tables, "recr_line", "project_type", "entry_timestamp", "length_km")


def annual_report_run(tables):
    for dataset in FEATURE_TABLES:
        rows = report(tables, dataset)
        new_count = sum(row["new_amend"] == "New" for row in rows)
        iha_count = sum(row["is_iha"] == "YES" for row in rows)
        yield dataset, len(rows), new_count, iha_count, len(
            labels(tables, dataset)
        ), bool(rows)


def map_features_export(tables):
    geojson_types = {
        "POLYGON": "Polygon",
        "MULTIPOLYGON": "MultiPolygon",
        "LINESTRING": "LineString",
        "MULTILINESTRING": "MultiLineString",
    }
    for dataset in FEATURE_TABLES:
        for row in labels(tables, dataset):
            xs, ys = zip(
                *(
                    exact.to_web_mercator(*exact.to_lon_lat(*point))
                    for point in row["geom"].points
                )
            )
            issue_date = row["issue_date"] and row["issue_date"].strftime(
                "%Y-%m-%d %H:%M:%S"
            )
            geometry_summary = (
                geojson_types[row["geom"].keyword],
                len(xs),
                min(xs),
                min(ys),
                max(xs),
                max(ys),
            )
            yield (
                dataset,
                row["map_label"],
                *geometry_summary,
                row["new_amend"],
                row["fn"],
                issue_date,
                21 if dataset == "forest_road" else 20,
            )


def report_tables_append(tables):
    versions = Counter()
    for dataset, year in (
        ("forest_auth", 2025),
        ("recr_line", 2025),
        ("forest_auth", 2025),
        ("forest_auth", 2024),
        ("recr_line", 2010),
    ):
        if rows := report(tables, dataset, year):
            versions[year, dataset] += 1
            map_labels = [row["map_label"] for row in rows]
            yield (
                year,
                dataset,
                versions[year, dataset],
                len(rows),
                sum(row["new_amend"] == "Amended" for row in rows),
                min(map_labels),
                max(map_labels),
            )


def harvest_exclusion_reasons(tables):
    in_year_ids = {row.objectid for row, *_ in select_blocks(tables)}
    reported_labels = set()
    for row in tables["harvest_auth"]:
        checks = {
            "not_active": row.life_cycle_status_code == "ACTIVE",
            "outside_year": row.objectid in in_year_ids,
            "unreadable_shape": row.geom,
            "off_land": count_intersecting_areas(tables, row, ORGANISATION),
            "no_landscape_unit": get_listed_units(tables, row, ORGANISATION),
            "merged": row.map_label not in reported_labels,
        }
        outcome = next(
            (reason for reason, passed in checks.items() if not passed), "reported"
        )
        if outcome == "reported":
            reported_labels.add(row.map_label)
        yield row.objectid, row.map_label, outcome


def all_organisations_register(tables):
    for name in {
        area.contact_organization_name for area in tables["consultation_areas"]
    } - {None}:
        for dataset in FEATURE_TABLES:
            for row in select_columns(
                labels(tables, dataset, organisation=name),
                "dataset map_label landscape_unit iha_id is_iha",
            ):
                yield name, *row


def harvest_report_backfill(tables):
    columns = "map_label region new_amend issue_date area_ha landscape_unit iha_id fn"
    return [
        (year, *row)
        for year in range(2017, 2026)
        for row in select_columns(report(tables, "forest_auth", year), columns)
    ]


def report_summary_rollup(tables):
    rows = [row for dataset in FEATURE_TABLES for row in report(tables, dataset)]
    distinct_rows = {repr(row): row for row in rows}.values()
    for level in range(4):
        groups = group_by(
            distinct_rows,
            lambda row: (row["dataset"], row["region"], row["new_amend"])[:level],
        )
        for key, members in (groups or ({} if level else {(): []})).items():
            areas = [
                row["area_ha"] for row in members if row.get("area_ha") is not None
            ]
            lengths = [
                km
                for row in members
                for km in (row.get("length_km"), row.get("road_section_length_km"))
                if km is not None
            ]
            iha_flags = {
                (row["dataset"], row["map_label"]): row["is_iha"] == "YES"
                for row in members
            }
            totals = sum(areas) if areas else None, sum(lengths) if lengths else None
            yield level, *key, *[None] * (3 - level), len(members), len(iha_flags), sum(
                iha_flags.values()
            ), *totals


def nation_engagement_lists(tables):
    return [
        (
            name,
            dataset,
            row["map_label"],
            row["iha_id"],
            row["is_iha"],
            len(row["nations"]),
        )
        for dataset in FEATURE_TABLES
        for row in labels(tables, dataset)
        for name in row["nations"] or [None]
    ]


def _harvest_values_by_label(tables, columns, **scope):
    return {
        row[0]: row[1:]
        for row in select_columns(
            report(tables, "forest_auth", **scope), f"map_label {columns}"
        )
    }


def year_over_year_changes(tables):
    previous, current = (
        _harvest_values_by_label(tables, "new_amend area_ha iha_id", year=year)
        for year in (2024, 2025)
    )
    for map_label in previous | current:
        change = (
            "added"
            if map_label not in previous
            else (
                "dropped"
                if map_label not in current
                else "same" if previous[map_label] == current[map_label] else "changed"
            )
        )
        yield (
            map_label,
            change,
            *(
                value
                for pair in zip(
                    previous.get(map_label, [None] * 3),
                    current.get(map_label, [None] * 3),
                )
                for value in pair
            ),
        )


def harvest_report_late_refresh(tables):
    columns = "new_amend issue_date area_ha landscape_unit iha_id fn"
    draft = _harvest_values_by_label(tables, columns, known_before=datetime(2025, 6, 1))
    return [
        (
            map_label,
            (
                "inserted"
                if map_label not in draft
                else "unchanged" if draft[map_label] == values else "updated"
            ),
            *values,
        )
        for map_label, values in _harvest_values_by_label(tables, columns).items()
    ]


def nation_changes(earlier: Tables, later: Tables):
    for dataset in FEATURE_TABLES:
        for old, new in zip(
            labels(earlier, dataset), labels(later, dataset), strict=True
        ):
            if old["fn"] != new["fn"]:
                before = set(old["nations"])
                after = set(new["nations"])
                added_count = len(after - before)
                removed_count = len(before - after)
                yield dataset, old["map_label"], old["fn"], new["fn"], new[
                    "fn"
                ], added_count, removed_count


def _comparison_values_by_label(tables) -> dict[tuple, tuple]:
    rows = [row for dataset in FEATURE_TABLES for row in report(tables, dataset)]
    by_label = group_by(rows, lambda row: (row["dataset"], row["map_label"]))
    return {
        key: (len(rows), rows[0]["landscape_unit"], rows[0]["iha_id"])
        for key, rows in by_label.items()
    }


def report_tolerance_audit(tables, tolerances=(0.005, 10)):
    baseline = _comparison_values_by_label(tables)
    for tolerance in tolerances:
        for key, values in _comparison_values_by_label(
            Tables(tables.folder, tolerance)
        ).items():
            effect = (
                "added"
                if key not in baseline
                else "same" if baseline[key] == values else "changed"
            )
            yield round(1000 * tolerance), *key, effect, *values


def report_drift(pinned_tables, live_tables):
    pinned = _comparison_values_by_label(pinned_tables)
    live = _comparison_values_by_label(live_tables)
    defaults = (0, None, None)
    for key in pinned | live:
        before, after = pinned.get(key, defaults), live.get(key, defaults)
        drift = (
            "same"
            if before == after
            else "added" if not before[0] else "changed" if after[0] else "dropped"
        )
        yield *key, drift, *(value for pair in zip(before, after) for value in pair)


def statement_report(tables):
    roads = group_by(
        tables["road_lines"], lambda row: label(row.forest_file_id, row.road_section_id)
    )
    for map_label, lines in roads.items():
        retired = lines if all(row.retirement_date for row in lines) else []
        candidates = [
            row
            for row in retired
            if in_year(row.retirement_date, 2025)
            and count_intersecting_areas(tables, row, ORGANISATION)
        ]
        selected = [
            row for row in candidates if get_listed_units(tables, row, ORGANISATION)
        ]
        if selected:
            first = selected[0]
            iha_id = format_iha_ids(tables.important_areas(), selected)
            units = join_distinct(
                [
                    unit
                    for row in selected
                    for unit in get_listed_units(tables, row, ORGANISATION)
                ],
                "; ",
            )
            road_values = (
                first.objectid,
                first.retirement_date,
                first.update_userid,
                len(lines),
            )
            yield map_label, *road_values, units, (
                "YES" if iha_id else "NO"
            ), iha_id, join_distinct(nations(tables, first), " & ")


def warehouse_year_store(tables):
    time_and_label_columns = {
        "harvest_auth": "issue_date map_label",
        "harvest_amend": "amend_status_date forest_file_id cutting_permit_id",
        "road_lines": "change_timestamp4 forest_file_id road_section_id",
        "road_sections": "award_date map_label",
        "special_use_poly": "no_time map_label",
        "special_use_permit": "entry_timestamp forest_file_id",
        "recreation_poly": "project_established_date map_label",
        "recreation_lines": "project_established_date map_label",
    }
    selected_ids = {
        "harvest_auth": {row[0] for row in harvest_selection(tables)},
        "road_lines": {row[0] for row in road_selection(tables)},
        "road_sections": {row[1] for row in road_selection(tables)},
    }

    def get_partition_key(timestamp):
        if timestamp is None:
            return "undated", None
        year = timestamp.year + (timestamp.month >= 9)
        return "year" if in_year(timestamp, year) else "gap", year

    for name, (time_column, *label_columns) in zip(
        time_and_label_columns, map(str.split, time_and_label_columns.values())
    ):
        for key, rows in group_by(
            tables[name], lambda row: get_partition_key(getattr(row, time_column, None))
        ).items():
            distinct_labels = {
                " ".join(getattr(row, column) or "" for column in label_columns)
                for row in rows
            }
            selected_count = (
                sum(row.objectid in selected_ids[name] for row in rows)
                if name in selected_ids
                else None
            )
            yield name, *key, len(rows), len(distinct_labels), selected_count
