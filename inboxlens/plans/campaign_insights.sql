-- Per campaign: interaction total, open and click rates, subject length.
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
),
rates AS (
  SELECT send_id, count(*) AS total_interactions, count_if(coalesce(interaction_type = 'open', false)) / count(*) AS open_rate, count_if(coalesce(interaction_type = 'click', false)) / count(*) AS click_rate
  FROM ui GROUP BY send_id
)
SELECT ls.send_id, ls.account_id, ls.message_subject AS subject, CAST(length(ls.message_subject) AS INTEGER) AS subject_length,
       CAST(NULL AS INTEGER) AS body_length, CAST(NULL AS VARCHAR) AS template_name, CAST(NULL AS INTEGER) AS element_count,
       false AS has_cta_button, true AS is_text_only, r.total_interactions, r.open_rate, r.click_rate,
       CAST(NULL AS VARCHAR) AS content_style, CAST(NULL AS VARCHAR) AS recommendation, TIMESTAMP '2025-09-01 00:00:00' AS evaluation_time
FROM ls LEFT JOIN rates r ON ls.send_id = r.send_id
WHERE ls.event_time IS NOT NULL
