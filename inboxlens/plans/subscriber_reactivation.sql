-- Interactions that end a pause of 30 days or more, per subscriber of the address.
WITH ui AS (
  SELECT * FROM (
  SELECT interaction_id, send_id, recipient_email, interaction_type,
         timezone('UTC', interaction_time) AS interaction_time, details,
         timezone('UTC', ingestion_time) AS ingestion_time
  FROM email_interactions) i
  WHERE interaction_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY interaction_id ORDER BY ingestion_time DESC NULLS LAST, send_id DESC NULLS LAST, recipient_email DESC NULLS LAST, interaction_type DESC NULLS LAST, interaction_time DESC NULLS LAST, details DESC NULLS LAST) = 1
),
sb AS (
  SELECT * FROM (
  SELECT subscriber_id, account_id, email, subscription_status, timezone('UTC', date_added) AS date_added
  FROM subscribers) s
  WHERE subscriber_id IS NOT NULL AND date_added < TIMESTAMP '2025-09-02 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY subscriber_id ORDER BY date_added DESC NULLS LAST, account_id DESC NULLS LAST, email DESC NULLS LAST, subscription_status DESC NULLS LAST) = 1
),
ordered AS (
  SELECT *, lag(interaction_time) OVER (PARTITION BY recipient_email ORDER BY interaction_time, interaction_id) AS before
  FROM ui WHERE recipient_email IS NOT NULL AND interaction_time IS NOT NULL
)
SELECT subscriber_id, account_id, interaction_id, interaction_type, send_id, interaction_time AS returned_at,
       CAST(date_diff('day', CAST(before AS DATE), CAST(interaction_time AS DATE)) AS INTEGER) AS gap_days
FROM sb JOIN ordered ON sb.email = ordered.recipient_email
WHERE date_diff('day', CAST(before AS DATE), CAST(interaction_time AS DATE)) >= 30
