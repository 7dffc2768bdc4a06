-- Per account and send day: campaigns, recipients, interactions, open, click and spam shares.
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
         count_if(coalesce(interaction_type = 'click', false)) AS n_click,
         count_if(coalesce(interaction_type = 'spam', false)) AS n_spam
  FROM ui WHERE send_id IS NOT NULL GROUP BY send_id
),
g AS (
  SELECT ls.account_id, CAST(ls.event_time AS DATE) AS send_date, count(*) AS campaigns,
         CAST(sum(ls.recipient_count) AS BIGINT) AS recipients,
         CAST(coalesce(sum(p.n), 0) AS BIGINT) AS interactions,
         coalesce(sum(p.n_open), 0) AS no, coalesce(sum(p.n_click), 0) AS nc, coalesce(sum(p.n_spam), 0) AS ns
  FROM ls LEFT JOIN per_send p ON p.send_id = ls.send_id
  WHERE ls.event_time IS NOT NULL AND ls.account_id IS NOT NULL
  GROUP BY ls.account_id, CAST(ls.event_time AS DATE)
)
SELECT account_id, send_date, campaigns, recipients, interactions,
       CASE WHEN interactions > 0 THEN no / interactions END AS open_rate,
       CASE WHEN interactions > 0 THEN nc / interactions END AS click_rate,
       CASE WHEN interactions > 0 THEN ns / interactions END AS spam_rate
FROM g
