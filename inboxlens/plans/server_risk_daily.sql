-- For every day, the latest report of each server up to its end, read anew from all reports.
WITH reports AS (
    SELECT *, timezone('UTC', event_time) AS reported FROM delivery_servers
    WHERE server_id IS NOT NULL AND event_time IS NOT NULL
), days AS (
    SELECT unnest(generate_series(min(timezone('UTC', event_time))::DATE, max(timezone('UTC', event_time))::DATE,
        INTERVAL 1 DAY))::DATE AS status_date
    FROM delivery_servers
), standing AS (
    SELECT d.status_date, r.* FROM days d JOIN reports r ON r.reported < d.status_date + INTERVAL 1 DAY
    QUALIFY row_number() OVER (PARTITION BY d.status_date, r.server_id ORDER BY r.event_time DESC,
        r.ingestion_time DESC NULLS LAST, r.ip_address DESC NULLS LAST, r.profile_id DESC NULLS LAST,
        r.current_score DESC NULLS LAST, r.blacklist_status DESC NULLS LAST, r.status DESC NULLS LAST) = 1
), listed AS (
    SELECT *, CASE WHEN regexp_full_match(blacklist_status, '\[\s*((''[^'']*''|"[^"]*")(\s*,\s*(''[^'']*''|"[^"]*"))*)?\s*\]')
        THEN len(regexp_extract_all(blacklist_status, '''[^'']*''|"[^"]*"')) ELSE 0 END AS lists
    FROM standing
)
SELECT status_date,
    CASE WHEN lists > 1 THEN 'High' WHEN lists = 1 OR current_score < 50 THEN 'Medium' ELSE 'Low' END AS risk_level,
    count(*) AS servers
FROM listed GROUP BY ALL
