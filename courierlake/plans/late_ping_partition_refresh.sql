WITH {{typed_pings}},
touched AS (SELECT event_date, count(DISTINCT ingested_at) AS refreshes FROM clean_pings GROUP BY event_date)
SELECT p.event_date, count(*) AS pings, count(*) FILTER (WHERE CAST(p.ingested_at AS DATE) > p.event_date) AS late_pings,
    CAST(any_value(t.refreshes) AS BIGINT) AS refreshes
FROM pings p JOIN touched t ON t.event_date = p.event_date GROUP BY p.event_date
