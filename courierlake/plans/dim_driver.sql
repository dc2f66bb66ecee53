WITH {{typed_pings}},
last AS (SELECT driver_id, max(hour_ts) AS last_active_hour FROM availability WHERE driver_id IS NOT NULL GROUP BY driver_id)
SELECT r.driver_id, r.onboarding_date, regexp_replace(lower(trim(r.vehicle_type, ' ')), '\s+', '', 'g') AS vehicle_type,
    a.neighborhood_canonical AS home_area_canonical, l.last_active_hour,
    CASE WHEN CAST(l.last_active_hour AS DATE) + 30 < DATE '2026-01-05' THEN CAST(CAST(l.last_active_hour AS DATE) + 30 AS DATE) END AS churn_date,
    NOT (CAST(l.last_active_hour AS DATE) + 30 < DATE '2026-01-05') AND l.last_active_hour IS NOT NULL AS is_active
FROM driver_roster r
LEFT JOIN area_spellings a ON a.spelling = lower(regexp_replace(coalesce(trim(r.home_area, ' '), ''), '[^A-Za-z0-9 ]', '', 'g'))
LEFT JOIN last l ON l.driver_id = r.driver_id
