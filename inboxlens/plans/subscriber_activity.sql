-- Each subscriber's interaction count, first and last time and last type through 2025-06-16.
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
  WHERE subscriber_id IS NOT NULL AND date_added < TIMESTAMP '2025-06-17 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY subscriber_id ORDER BY date_added DESC NULLS LAST, account_id DESC NULLS LAST, email DESC NULLS LAST, subscription_status DESC NULLS LAST) = 1
),
act AS (
  SELECT recipient_email, count(*) AS total_interactions, min(interaction_time) AS first_event_time,
         max(interaction_time) AS last_event_time,
         arg_max_null(interaction_type, (interaction_time, interaction_id)) AS last_event_type
  FROM ui WHERE recipient_email IS NOT NULL AND interaction_time < TIMESTAMP '2025-06-17 00:00:00'
  GROUP BY recipient_email
)
SELECT sb.subscriber_id, sb.account_id, sb.email, sb.subscription_status,
       CAST(coalesce(act.total_interactions, 0) AS BIGINT) AS total_interactions,
       act.first_event_time, act.last_event_time, act.last_event_type
FROM sb LEFT JOIN act ON sb.email = act.recipient_email
