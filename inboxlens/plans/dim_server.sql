-- Server dimension from the latest status.
WITH srv AS (
  SELECT server_id, ip_address, profile_id, current_score, blacklist_status, status,
         timezone('UTC', event_time) AS event_time, timezone('UTC', ingestion_time) AS ingestion_time
  FROM delivery_servers
),
ssl0 AS (
  SELECT * FROM srv
  WHERE server_id IS NOT NULL AND event_time <= TIMESTAMP '2025-09-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY server_id ORDER BY event_time DESC NULLS LAST, ingestion_time DESC NULLS LAST, ip_address DESC NULLS LAST, profile_id DESC NULLS LAST, current_score DESC NULLS LAST, blacklist_status DESC NULLS LAST, status DESC NULLS LAST) = 1
),
ssl AS (
  SELECT server_id, ip_address, profile_id, current_score, status,
         CASE WHEN regexp_matches(blacklist_status, '^\[\s*((''[^'']*''|"[^"]*")(\s*,\s*(''[^'']*''|"[^"]*"))*)?\s*\]$')
              THEN list_transform(regexp_extract_all(blacklist_status, '(''[^'']*''|"[^"]*")'), lambda x: substr(x, 2, length(x) - 2))
         END AS items,
         event_time
  FROM ssl0
),
sst AS (
  SELECT server_id, ip_address, profile_id, current_score, status,
         array_to_string(items, ',') AS blacklist_status,
         CASE WHEN coalesce(len(items), 0) > 1 THEN 'High'
              WHEN coalesce(len(items), 0) = 1 OR current_score < 50 THEN 'Medium'
              ELSE 'Low' END AS risk_level,
         CAST(coalesce(len(items), 0) AS INTEGER) AS blacklist_count,
         event_time, TIMESTAMP '2025-09-01 00:00:00' AS ingestion_time
  FROM ssl
)
SELECT server_id, ip_address, current_score, status, blacklist_count, blacklist_status FROM sst
