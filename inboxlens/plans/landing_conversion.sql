-- Per account: form submissions per click.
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
uf AS (
  SELECT * FROM (
  SELECT submission_id, landing_id, timezone('UTC', event_time) AS event_time, visitor_ip, utm_source,
         utm_medium, utm_campaign, time_to_submit_sec, form_data, timezone('UTC', ingestion_time) AS ingestion_time
  FROM form_submissions) f
  WHERE submission_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY ingestion_time DESC NULLS LAST, landing_id DESC NULLS LAST, event_time DESC NULLS LAST, visitor_ip DESC NULLS LAST, utm_source DESC NULLS LAST, utm_medium DESC NULLS LAST, utm_campaign DESC NULLS LAST, time_to_submit_sec DESC NULLS LAST, form_data DESC NULLS LAST) = 1
),
ia AS (
  SELECT ui.interaction_id, ui.interaction_type, ls.account_id FROM ui LEFT JOIN ls ON ui.send_id = ls.send_id
),
fa AS (
  SELECT uf.submission_id, ls.account_id
  FROM uf LEFT JOIN landing_send l ON uf.landing_id = l.landing_id LEFT JOIN ls ON l.send_id = ls.send_id
),
conv AS (
  SELECT account_id, CAST(sum(c) AS BIGINT) AS clicks, CAST(sum(f) AS BIGINT) AS form_submissions,
         CASE WHEN sum(c) > 0 THEN sum(f) / sum(c) END AS landing_conversion_rate
  FROM (SELECT account_id, CASE WHEN interaction_type = 'click' THEN 1 ELSE 0 END AS c, 0 AS f FROM ia
        UNION ALL SELECT account_id, 0, 1 FROM fa) x
  WHERE account_id IS NOT NULL GROUP BY account_id
)
SELECT * FROM conv
