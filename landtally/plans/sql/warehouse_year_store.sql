WITH amendments AS (
    SELECT concat(forest_file_id, ' ', cutting_permit_id) AS map_label, amend_status_date FROM harvest_amend
), lines AS (
    SELECT concat(forest_file_id, ' ', road_section_id) AS map_label, change_timestamp4 AS moment,
           retirement_date IS NULL AND NOT regexp_matches(update_userid, 'DATAFIX|datafix') AS may_pair,
           moment BETWEEN TIMESTAMP '2024-09-01' AND TIMESTAMP '2025-08-31' AS is_in_year
    FROM road_lines
), sections AS (
    SELECT map_label, award_date AS moment, life_cycle_status_code = 'ACTIVE' AS may_pair,
           moment BETWEEN TIMESTAMP '2024-09-01' AND TIMESTAMP '2025-08-31' AS is_in_year
    FROM road_sections
), stored (source_table, map_label, moment, is_selected) AS (
    SELECT 'harvest_auth', map_label, issue_date, (life_cycle_status_code = 'ACTIVE' AND (
        issue_date BETWEEN TIMESTAMP '2024-09-01' AND TIMESTAMP '2025-08-31' OR map_label IN (
            SELECT map_label FROM amendments
            WHERE amend_status_date BETWEEN TIMESTAMP '2024-09-01' AND TIMESTAMP '2025-08-31'))) IS TRUE
    FROM harvest_auth
    UNION ALL
    SELECT 'road_lines', map_label, moment, (may_pair AND EXISTS (
        FROM sections AS s WHERE s.map_label = l.map_label AND s.may_pair AND (s.is_in_year OR l.is_in_year))) IS TRUE
    FROM lines AS l
    UNION ALL
    SELECT 'road_sections', map_label, moment, (may_pair AND EXISTS (
        FROM lines AS l WHERE s.map_label = l.map_label AND l.may_pair AND (s.is_in_year OR l.is_in_year))) IS TRUE
    FROM sections AS s
    UNION ALL
    SELECT 'harvest_amend', map_label, amend_status_date, NULL FROM amendments
    UNION ALL
    SELECT 'special_use_poly', map_label, NULL, NULL FROM special_use_poly
    UNION ALL
    SELECT 'special_use_permit', forest_file_id, entry_timestamp, NULL FROM special_use_permit
    UNION ALL
    SELECT 'recreation_poly', map_label, project_established_date, NULL FROM recreation_poly
    UNION ALL
    SELECT 'recreation_lines', map_label, project_established_date, NULL FROM recreation_lines
)
SELECT source_table,
       CASE WHEN moment IS NULL THEN 'undated'
            WHEN moment > make_date(year(moment), 8, 31) AND moment < make_date(year(moment), 9, 1) THEN 'gap'
            ELSE 'year' END AS period,
       CAST(year(moment + INTERVAL 4 MONTH) AS INTEGER) AS report_year,
       count(*) AS stored_rows, count(DISTINCT map_label) AS labels,
       CAST(sum(CAST(is_selected AS INTEGER)) AS BIGINT) AS selected_rows
FROM stored
GROUP BY ALL
