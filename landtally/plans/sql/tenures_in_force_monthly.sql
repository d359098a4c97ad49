WITH tenures (dataset, district, map_label, starts, ends) AS (
    SELECT 'forest_auth', admin_district_code, map_label, issue_date, current_expiry_date_calc
    FROM harvest_auth WHERE life_cycle_status_code = 'ACTIVE'
    UNION ALL
    SELECT 'forest_road', geographic_district_code, map_label, award_date, expiry_date
    FROM road_sections WHERE life_cycle_status_code = 'ACTIVE'
), series AS (
    SELECT dataset, unnest(['North', 'South']) AS region
    FROM (SELECT unnest(['forest_auth', 'forest_road']) AS dataset)
), calendar AS (
    SELECT *, unnest(generate_series(TIMESTAMP '2016-01-01', TIMESTAMP '2025-12-01', INTERVAL 1 MONTH)) AS moment
    FROM series
)
SELECT calendar.dataset, region, CAST(moment AS DATE) AS month_start,
       count(map_label) AS features, count(DISTINCT map_label) AS labels
FROM calendar
LEFT JOIN tenures
    ON tenures.dataset = calendar.dataset AND if(district = 'DSI', 'South', 'North') = region
   AND starts <= moment AND coalesce(ends, TIMESTAMP 'infinity') > moment
GROUP BY ALL
