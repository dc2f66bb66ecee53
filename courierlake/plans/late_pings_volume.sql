WITH {{typed_pings}}
SELECT event_date, count(*) AS pings, count(*) FILTER (WHERE CAST(ingested_at AS DATE) > event_date) AS late_pings,
       count(*) FILTER (WHERE CAST(ingested_at AS DATE) > event_date) / count(*) AS late_share
FROM pings GROUP BY event_date
