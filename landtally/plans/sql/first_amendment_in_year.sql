SELECT forest_file_id, cutting_permit_id,
       concat(forest_file_id, ' ', cutting_permit_id) AS map_label,
       min(amend_status_date) AS amend_date
FROM harvest_amend
WHERE amend_status_date BETWEEN TIMESTAMP '2024-09-01' AND TIMESTAMP '2025-08-31'
GROUP BY ALL
