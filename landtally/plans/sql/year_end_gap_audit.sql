WITH moments (source_table, map_label, moment) AS (
    SELECT 'harvest_auth', map_label, issue_date FROM harvest_auth
    UNION ALL
    SELECT 'harvest_amend', concat(forest_file_id, ' ', cutting_permit_id), amend_status_date FROM harvest_amend
    UNION ALL
    SELECT 'road_lines', concat(forest_file_id, ' ', road_section_id), change_timestamp4 FROM road_lines
    UNION ALL
    SELECT 'road_sections', map_label, award_date FROM road_sections
    UNION ALL
    SELECT 'special_use_permit', forest_file_id, entry_timestamp FROM special_use_permit
    UNION ALL
    SELECT 'recreation_poly', map_label, project_established_date FROM recreation_poly
    UNION ALL
    SELECT 'recreation_lines', map_label, project_established_date FROM recreation_lines
)
SELECT source_table, CAST(year(moment) AS INTEGER) AS report_year, map_label,
       count(*) AS lost_events, min(moment) AS first_lost, max(moment) AS last_lost
FROM moments
WHERE moment > make_date(year(moment), 8, 31) AND moment < make_date(year(moment), 9, 1)
GROUP BY ALL
