-- Per account industry and subject-length band: campaigns, recipients, interactions, open and click shares.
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
per_send AS (
  SELECT send_id, count(*) AS n,
         count_if(coalesce(interaction_type = 'open', false)) AS n_open,
         count_if(coalesce(interaction_type = 'click', false)) AS n_click
  FROM ui WHERE send_id IS NOT NULL GROUP BY send_id
),
c AS (
  SELECT ls.send_id, ls.recipient_count, a.industry, length(ls.message_subject) AS len
  FROM ls LEFT JOIN accounts a ON a.account_id = ls.account_id
  WHERE ls.event_time IS NOT NULL AND ls.message_subject IS NOT NULL
),
g AS (
  SELECT c.industry,
         CASE WHEN len < 20 THEN 'under 20' WHEN len < 40 THEN '20 to 39' WHEN len < 60 THEN '40 to 59' ELSE '60 or more' END AS subject_band,
         CAST(CASE WHEN len < 20 THEN 1 WHEN len < 40 THEN 2 WHEN len < 60 THEN 3 ELSE 4 END AS INTEGER) AS band_order,
         count(*) AS campaigns, CAST(sum(c.recipient_count) AS BIGINT) AS recipients,
         CAST(coalesce(sum(p.n), 0) AS BIGINT) AS interactions,
         coalesce(sum(p.n_open), 0) AS no, coalesce(sum(p.n_click), 0) AS nc
  FROM c LEFT JOIN per_send p ON p.send_id = c.send_id
  GROUP BY 1, 2, 3
)
SELECT industry, subject_band, band_order, campaigns, recipients, interactions,
       CASE WHEN interactions > 0 THEN no / interactions END AS open_rate,
       CASE WHEN interactions > 0 THEN nc / interactions END AS click_rate
FROM g
