-- Campaign mart with content features derived from the body.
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
),
c AS (
  SELECT ls.*, CAST(length(ls.message_subject) AS INTEGER) AS subject_length,
         CAST(length(regexp_extract_all(ls.message_body, '<[A-Za-z]')) AS INTEGER) AS element_count,
         contains(lower(ls.message_body), '<button') AS has_cta
  FROM ls WHERE ls.event_time IS NOT NULL
)
SELECT c.send_id, c.subject_length, CAST(length(c.message_body) AS INTEGER) AS body_length,
       CASE WHEN regexp_matches(c.message_body, 'data-template="[^"]*"') THEN regexp_extract(c.message_body, 'data-template="([^"]*)"', 1) END AS template_name,
       c.element_count, c.has_cta AS has_cta_button, c.element_count = 0 AS is_text_only,
       r.total_interactions, r.open_rate, r.click_rate,
       CASE WHEN c.element_count = 0 THEN 'text' WHEN c.element_count <= 10 THEN 'light' WHEN c.element_count > 10 THEN 'rich' END AS content_style,
       CASE WHEN NOT c.has_cta THEN 'Add a call to action' WHEN c.subject_length > 60 THEN 'Shorten subject' END AS recommendation,
       TIMESTAMP '2025-09-01 00:00:00' AS evaluation_time
FROM c LEFT JOIN rates r ON c.send_id = r.send_id
