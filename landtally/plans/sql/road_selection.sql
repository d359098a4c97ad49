WITH lines AS (
    SELECT objectid AS line_objectid, concat(forest_file_id, ' ', road_section_id) AS map_label,
           entry_timestamp, change_timestamp4 AS changed
    FROM road_lines
    WHERE retirement_date IS NULL AND NOT regexp_matches(update_userid, 'DATAFIX|datafix')
), sections AS (
    SELECT *, date_diff('year', award_date, expiry_date) AS term
    FROM road_sections
    WHERE life_cycle_status_code = 'ACTIVE'
)
SELECT line_objectid, objectid AS section_objectid, map_label,
       concat(map_label, ', Amendment ', amendment_id, ', Road Associated: ', road_section_id) AS file_amend_section,
       if(award_date > date_trunc('second', changed) + INTERVAL 120 HOUR, 'New', 'Amended') AS new_amend,
       if(geographic_district_code = 'DSI', 'South', 'North') AS region,
       if(term != 9999, CAST(if(term = 0, 1, term) AS VARCHAR), 'N/A') AS tenure_length_yrs,
       entry_timestamp, road_section_length AS road_section_length_km
FROM lines JOIN sections USING (map_label)
WHERE changed BETWEEN TIMESTAMP '2024-09-01' AND TIMESTAMP '2025-08-31'
   OR award_date BETWEEN TIMESTAMP '2024-09-01' AND TIMESTAMP '2025-08-31'
