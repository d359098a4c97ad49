WITH amendments AS (
    SELECT forest_file_id, cutting_permit_id, amend_status_date, count(*) AS copies,
           CAST(CASE
               WHEN amend_status_date <= make_date(year(amend_status_date), 8, 31) THEN year(amend_status_date)
               WHEN month(amend_status_date) >= 9 THEN year(amend_status_date) + 1
           END AS INTEGER) AS report_year
    FROM harvest_amend
    WHERE amend_status_date IS NOT NULL
    GROUP BY forest_file_id, cutting_permit_id, amend_status_date
)
SELECT forest_file_id, cutting_permit_id, amend_status_date, copies,
       row_number() OVER permit AS amendment_number,
       lag(amend_status_date) OVER permit AS previous_date,
       (epoch_us(amend_status_date) - epoch_us(lag(amend_status_date) OVER permit)) // 1000000 AS gap_seconds,
       report_year,
       report_year IS NOT NULL AND row_number() OVER permit_year = 1 AS first_in_year
FROM amendments
WINDOW permit AS (PARTITION BY forest_file_id, cutting_permit_id ORDER BY amend_status_date),
       permit_year AS (PARTITION BY forest_file_id, cutting_permit_id, report_year ORDER BY amend_status_date)
