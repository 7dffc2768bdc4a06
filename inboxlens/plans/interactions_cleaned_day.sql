-- Silver interaction rows of 2025-06-16 with quality flags and score.
WITH d AS (
  SELECT * FROM (SELECT interaction_id, send_id, recipient_email, interaction_type,
         timezone('UTC', interaction_time) AS interaction_time, details,
         timezone('UTC', ingestion_time) AS ingestion_time
  FROM email_interactions) i
  WHERE interaction_id IS NOT NULL AND interaction_time >= TIMESTAMP '2025-06-16 00:00:00' AND interaction_time < TIMESTAMP '2025-06-17 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY interaction_id ORDER BY ingestion_time DESC NULLS LAST, send_id DESC NULLS LAST, recipient_email DESC NULLS LAST, interaction_type DESC NULLS LAST, interaction_time DESC NULLS LAST, details DESC NULLS LAST) = 1
)
SELECT interaction_id, send_id, recipient_email, interaction_type, interaction_time AS event_time,
       CAST(NULL AS INTEGER) AS response_delay_sec, details, TIMESTAMP '2025-09-01 00:00:00' AS ingestion_time,
       interaction_id IS NOT NULL AS dq_check_valid_interaction_id,
       send_id IS NOT NULL AS dq_check_valid_send_id,
       interaction_type IS NOT NULL AS dq_check_valid_interaction_type,
       interaction_time IS NOT NULL AS dq_check_valid_interaction_time,
       CAST(100 - CASE WHEN interaction_id IS NOT NULL THEN 0 ELSE 20 END
                - CASE WHEN send_id IS NOT NULL THEN 0 ELSE 20 END
                - CASE WHEN interaction_type IS NOT NULL THEN 0 ELSE 20 END
                - CASE WHEN interaction_time IS NOT NULL THEN 0 ELSE 15 END AS INTEGER) AS data_quality_score
FROM d
