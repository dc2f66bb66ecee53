WITH r AS (
    SELECT source_file, source_row_number, ingested_at, driver_id, ping_ts, latitude, longitude,
        CASE WHEN regexp_full_match(ping_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?')
             THEN try_cast(ping_ts AS TIMESTAMPTZ) END AS ts,
        nullif(latitude, '') AS lat_t, nullif(longitude, '') AS lon_t,
        try_cast(latitude AS DECIMAL(18,15)) AS lat, try_cast(longitude AS DECIMAL(18,15)) AS lon
    FROM gps_pings_raw
)
SELECT * FROM (
    SELECT source_file, source_row_number, ingested_at, driver_id, ping_ts, latitude, longitude,
        CASE WHEN ping_ts IS NULL THEN 'NULL_TIME' WHEN ts IS NULL THEN 'BAD_TIME'
             WHEN (lat_t IS NOT NULL AND (lat IS NULL OR abs(lat) > 90)) OR (lon_t IS NOT NULL AND (lon IS NULL OR abs(lon) > 180)) THEN 'BAD_COORDINATE'
             WHEN lat_t IS NULL OR lon_t IS NULL THEN 'NULL_COORDINATE'
             WHEN driver_id IS NULL THEN 'NULL_DRIVER' END AS reason
    FROM r) WHERE reason IS NOT NULL
