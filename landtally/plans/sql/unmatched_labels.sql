WITH labels (source_table, map_label) AS (
    SELECT 'harvest_amend', concat(forest_file_id, ' ', cutting_permit_id) FROM harvest_amend
    UNION ALL SELECT 'harvest_auth', map_label FROM harvest_auth
    UNION ALL SELECT 'road_lines', concat(forest_file_id, ' ', road_section_id) FROM road_lines
    UNION ALL SELECT 'road_sections', map_label FROM road_sections
    UNION ALL SELECT 'special_use_poly', map_label FROM special_use_poly
    UNION ALL SELECT 'special_use_permit', forest_file_id FROM special_use_permit
), links (source_table, missing_from) AS (
    VALUES ('harvest_amend', 'harvest_auth'),
           ('road_lines', 'road_sections'),
           ('road_sections', 'road_lines'),
           ('special_use_poly', 'special_use_permit'),
           ('special_use_permit', 'special_use_poly')
)
SELECT source_table, missing_from, map_label, count(*) AS source_rows
FROM labels AS own JOIN links USING (source_table)
WHERE NOT EXISTS (
    SELECT 1 FROM labels AS other WHERE other.source_table = missing_from AND other.map_label = own.map_label
)
GROUP BY ALL
