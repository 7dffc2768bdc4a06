-- Silver campaign table after merging every event day in order: per send_id,
-- the row of its greatest event day, then the daily dedup rule within that day.
WITH s AS (
  SELECT send_id, account_id, sender_email, reply_to_email, recipient_count, message_size_kb,
         message_subject, message_body, timezone('UTC', event_time) AS event_time,
         timezone('UTC', ingestion_time) AS ingestion_time
  FROM email_sends
), d AS (
  SELECT * FROM s
  WHERE send_id IS NOT NULL AND event_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY send_id ORDER BY CAST(event_time AS DATE) DESC, ingestion_time DESC NULLS LAST, account_id DESC NULLS LAST, sender_email DESC NULLS LAST, reply_to_email DESC NULLS LAST, recipient_count DESC NULLS LAST, message_size_kb DESC NULLS LAST, message_subject DESC NULLS LAST, message_body DESC NULLS LAST, event_time DESC NULLS LAST) = 1
)
SELECT send_id, account_id, message_subject AS subject, event_time,
       TIMESTAMP '2025-09-01 00:00:00' AS ingestion_time,
       CAST(100 - CASE WHEN send_id IS NOT NULL THEN 0 ELSE 20 END
                - CASE WHEN account_id IS NOT NULL THEN 0 ELSE 20 END
                - CASE WHEN coalesce(recipient_count > 0, false) THEN 0 ELSE 15 END
                - CASE WHEN coalesce(message_size_kb > 0, false) THEN 0 ELSE 15 END
                - CASE WHEN event_time IS NOT NULL THEN 0 ELSE 10 END AS INTEGER) AS data_quality_score
FROM d
