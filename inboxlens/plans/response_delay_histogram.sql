-- Per account and response-delay band: deduplicated interactions at or after their send, and their share.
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
t AS (
  SELECT ls.account_id, trunc((epoch_us(ui.interaction_time) - epoch_us(ls.event_time)) / 1000000.0) AS d
  FROM ui JOIN ls ON ui.send_id = ls.send_id
  WHERE ls.account_id IS NOT NULL AND ui.interaction_time >= ls.event_time
),
b AS (
  SELECT account_id,
         CASE WHEN d < 3600 THEN 'under 1 hour' WHEN d < 21600 THEN '1 to 6 hours'
              WHEN d < 86400 THEN '6 to 24 hours' WHEN d < 259200 THEN '1 to 3 days'
              WHEN d < 604800 THEN '3 to 7 days' ELSE '7 days or more' END AS delay_band,
         CASE WHEN d < 3600 THEN 1 WHEN d < 21600 THEN 2 WHEN d < 86400 THEN 3
              WHEN d < 259200 THEN 4 WHEN d < 604800 THEN 5 ELSE 6 END AS band_order
  FROM t
)
SELECT account_id, delay_band, CAST(band_order AS INTEGER) AS band_order, count(*) AS interactions,
       count(*) / sum(count(*)) OVER (PARTITION BY account_id) AS share
FROM b
GROUP BY account_id, delay_band, band_order
