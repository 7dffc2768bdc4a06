-- Every account's addresses, once each, with the first reason not to mail them.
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
  SELECT * FROM subscribers WHERE subscriber_id IS NOT NULL AND timezone('UTC', date_added) < TIMESTAMP '2025-09-02 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY subscriber_id ORDER BY date_added DESC, account_id DESC NULLS LAST, email DESC NULLS LAST, subscription_status DESC NULLS LAST) = 1
),
suppressed AS (
  SELECT lower(regexp_replace(recipient_email, '^\s+|\s+$', '', 'g')) AS email FROM ui WHERE interaction_type IN ('spam', 'unsubscribe', 'bounce')
  UNION
  SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) FROM sb WHERE subscription_status IN ('unsubscribed', 'bounced')
),
addressed AS (
  SELECT account_id, subscriber_id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email,
         coalesce(lower(regexp_replace(subscription_status, '^\s+|\s+$', '', 'g')) = 'active', false) AS active
  FROM sb WHERE account_id IS NOT NULL
)
SELECT account_id, email, min(subscriber_id) AS subscriber_id,
       CASE WHEN NOT regexp_matches(email, '^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}$') THEN 'malformed'
            WHEN email IN (SELECT email FROM suppressed WHERE email IS NOT NULL) THEN 'suppressed'
            WHEN NOT bool_or(active) THEN 'inactive' END AS excluded_for
FROM addressed WHERE email <> '' GROUP BY account_id, email
