WITH {{typed_pings}}, {{assignments}}
SELECT driver_id, count(*) AS accepted, count(*) FILTER (WHERE first_move_ts IS NULL) AS no_move,
    count(*) FILTER (WHERE first_move_ts IS NULL) / count(*) AS ghosting_rate
FROM fact_assign WHERE outcome = 'ACCEPTED' GROUP BY driver_id
