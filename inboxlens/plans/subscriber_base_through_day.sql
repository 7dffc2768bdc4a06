-- Latest snapshot of every subscriber added up to 2025-06-16.
WITH sb AS (
  SELECT * FROM (
  SELECT subscriber_id, account_id, email, subscription_status, timezone('UTC', date_added) AS date_added
  FROM subscribers) s
  WHERE subscriber_id IS NOT NULL AND date_added < TIMESTAMP '2025-06-17 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY subscriber_id ORDER BY date_added DESC NULLS LAST, account_id DESC NULLS LAST, email DESC NULLS LAST, subscription_status DESC NULLS LAST) = 1
)
SELECT subscriber_id, account_id, email, subscription_status, CAST(0 AS INTEGER) AS total_interactions,
       CAST(NULL AS VARCHAR) AS last_event_type, CAST(NULL AS TIMESTAMP) AS first_event_time,
       CAST(NULL AS TIMESTAMP) AS last_event_time, TIMESTAMP '2025-09-01 00:00:00' AS ingestion_time
FROM sb
