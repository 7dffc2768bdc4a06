-- Addresses that must not be mailed, with the strongest reason and their suppressing events.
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
src AS (
  SELECT lower(regexp_replace(recipient_email, '^\s+|\s+$', '', 'g')) AS email, interaction_type AS kind, 1 AS n
  FROM ui WHERE interaction_type IN ('spam', 'unsubscribe', 'bounce')
  UNION ALL
  SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email, 'status' AS kind, 0 AS n
  FROM sb WHERE subscription_status IN ('unsubscribed', 'bounced')
)
SELECT email,
       CASE WHEN bool_or(kind = 'spam') THEN 'spam' WHEN bool_or(kind = 'unsubscribe') THEN 'unsubscribe'
            WHEN bool_or(kind = 'bounce') THEN 'bounce' ELSE 'status' END AS reason,
       CAST(sum(n) AS BIGINT) AS events
FROM src WHERE email IS NOT NULL AND email <> ''
GROUP BY email
