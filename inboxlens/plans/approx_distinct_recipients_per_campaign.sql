-- Per send: deduplicated interactions and distinct recipient addresses as written.
WITH d AS (
  SELECT * FROM email_interactions
  WHERE interaction_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY interaction_id ORDER BY ingestion_time DESC NULLS LAST, send_id DESC NULLS LAST, recipient_email DESC NULLS LAST, interaction_type DESC NULLS LAST, interaction_time DESC NULLS LAST, details DESC NULLS LAST) = 1
)
SELECT send_id, count(*) AS interactions, CAST(count(DISTINCT recipient_email) AS DOUBLE) AS distinct_recipients
FROM d
WHERE send_id IS NOT NULL
GROUP BY send_id
