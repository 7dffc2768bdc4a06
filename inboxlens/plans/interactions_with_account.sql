-- Every interaction attributed to the account of its send.
WITH ui AS (
  SELECT * FROM (
  SELECT interaction_id, send_id, recipient_email, interaction_type,
         timezone('UTC', interaction_time) AS interaction_time, details,
         timezone('UTC', ingestion_time) AS ingestion_time
  FROM email_interactions) i
  WHERE interaction_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY interaction_id ORDER BY ingestion_time DESC NULLS LAST, send_id DESC NULLS LAST, recipient_email DESC NULLS LAST, interaction_type DESC NULLS LAST, interaction_time DESC NULLS LAST, details DESC NULLS LAST) = 1
),
ls AS (
  SELECT * FROM (
  SELECT send_id, account_id, sender_email, reply_to_email, recipient_count, message_size_kb,
         message_subject, message_body, timezone('UTC', event_time) AS event_time,
         timezone('UTC', ingestion_time) AS ingestion_time
  FROM email_sends) s
  WHERE send_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY send_id ORDER BY ingestion_time DESC NULLS LAST, account_id DESC NULLS LAST, sender_email DESC NULLS LAST, reply_to_email DESC NULLS LAST, recipient_count DESC NULLS LAST, message_size_kb DESC NULLS LAST, message_subject DESC NULLS LAST, message_body DESC NULLS LAST, event_time DESC NULLS LAST) = 1
)
SELECT ui.interaction_id, ui.send_id, ui.interaction_type, ls.account_id
FROM ui LEFT JOIN ls ON ui.send_id = ls.send_id
