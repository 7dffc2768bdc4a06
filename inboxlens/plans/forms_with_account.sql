-- Every form submission attributed via its landing page's send.
WITH uf AS (
  SELECT * FROM (
  SELECT submission_id, landing_id, timezone('UTC', event_time) AS event_time, visitor_ip, utm_source,
         utm_medium, utm_campaign, time_to_submit_sec, form_data, timezone('UTC', ingestion_time) AS ingestion_time
  FROM form_submissions) f
  WHERE submission_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY ingestion_time DESC NULLS LAST, landing_id DESC NULLS LAST, event_time DESC NULLS LAST, visitor_ip DESC NULLS LAST, utm_source DESC NULLS LAST, utm_medium DESC NULLS LAST, utm_campaign DESC NULLS LAST, time_to_submit_sec DESC NULLS LAST, form_data DESC NULLS LAST) = 1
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
SELECT uf.submission_id, uf.landing_id, l.send_id, ls.account_id
FROM uf LEFT JOIN landing_send l ON uf.landing_id = l.landing_id
        LEFT JOIN ls ON l.send_id = ls.send_id
