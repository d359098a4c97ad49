WITH first_amendments AS (
    SELECT forest_file_id, cutting_permit_id,
           concat(forest_file_id, ' ', cutting_permit_id) AS map_label,
           min(amend_status_date) AS amend_date
    FROM harvest_amend
    WHERE amend_status_date BETWEEN TIMESTAMP '2024-09-01' AND TIMESTAMP '2025-08-31'
    GROUP BY ALL
), blocks AS (
    SELECT *, date_diff('year', issue_date, current_expiry_date_calc) AS term
    FROM harvest_auth
    WHERE life_cycle_status_code = 'ACTIVE'
)
SELECT objectid, map_label, forest_file_id, cutting_permit_id, issue_date, amend_date,
       if(amend_date > issue_date + INTERVAL 120 HOUR, 'Amended', 'New') AS new_amend,
       if(admin_district_code = 'DSI', 'South', 'North') AS region,
       if(term != 9999, CAST(if(term = 0, 1, term) AS VARCHAR), 'N/A') AS tenure_length_yrs
FROM blocks LEFT JOIN first_amendments USING (map_label)
WHERE coalesce(amend_date, issue_date) BETWEEN TIMESTAMP '2024-09-01' AND TIMESTAMP '2025-08-31'
