WITH versions AS (
    SELECT DISTINCT ON (forest_file_id, road_section_id, update_timestamp)
           forest_file_id, road_section_id, update_timestamp AS valid_from, objectid, retirement_date
    FROM road_lines
    WHERE update_timestamp IS NOT NULL
    ORDER BY objectid DESC
), periods AS (
    SELECT *, row_number() OVER road AS version_number, least(lead(valid_from) OVER road, retirement_date) AS ends
    FROM versions
    WINDOW road AS (PARTITION BY forest_file_id, road_section_id ORDER BY valid_from)
)
SELECT forest_file_id, road_section_id, valid_from,
       if(ends < valid_from, valid_from, ends) AS valid_to,
       version_number, objectid, ends IS NULL AS is_current
FROM periods
