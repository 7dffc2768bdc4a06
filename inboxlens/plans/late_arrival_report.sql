-- Per feed and UTC event day: rows, rows ingested over 24 hours after the event,
-- rows dated over 48 hours after ingestion, and the largest lag in whole seconds.
WITH r AS (
  SELECT 'email_sends' AS feed, timezone('UTC', event_time) AS ev, timezone('UTC', ingestion_time) AS ing FROM email_sends
  UNION ALL SELECT 'email_interactions', timezone('UTC', interaction_time), timezone('UTC', ingestion_time) FROM email_interactions
  UNION ALL SELECT 'form_submissions', timezone('UTC', event_time), timezone('UTC', ingestion_time) FROM form_submissions
  UNION ALL SELECT 'delivery_servers', timezone('UTC', event_time), timezone('UTC', ingestion_time) FROM delivery_servers
)
SELECT feed, CAST(ev AS DATE) AS event_date, count(*) AS row_count,
       count(*) FILTER (WHERE ing > ev + INTERVAL 24 HOUR) AS late_rows,
       count(*) FILTER (WHERE ev > ing + INTERVAL 48 HOUR) AS ahead_rows,
       max(CAST(trunc((epoch_us(ing) - epoch_us(ev)) / 1000000.0) AS BIGINT)) AS max_lag_sec
FROM r
WHERE ev IS NOT NULL
GROUP BY feed, CAST(ev AS DATE)
