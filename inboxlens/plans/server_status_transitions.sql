-- Each change of a delivery server's status between consecutive distinct reports.
WITH r AS (
  SELECT DISTINCT * FROM delivery_servers WHERE server_id IS NOT NULL
), o AS (
  SELECT server_id, timezone('UTC', event_time) AS event_time, status,
         lag(status) OVER w AS from_status, row_number() OVER w AS n
  FROM r
  WINDOW w AS (PARTITION BY server_id ORDER BY event_time NULLS FIRST, ingestion_time NULLS FIRST,
               ip_address NULLS FIRST, profile_id NULLS FIRST, current_score NULLS FIRST,
               blacklist_status NULLS FIRST, status NULLS FIRST)
)
SELECT server_id, event_time, from_status, status AS to_status
FROM o
WHERE n > 1 AND from_status IS DISTINCT FROM status
