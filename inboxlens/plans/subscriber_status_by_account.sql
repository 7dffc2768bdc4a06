-- Subscribers per account and normalised subscription status as of 2025-06-16.
WITH sb AS (
  SELECT * FROM (
  SELECT subscriber_id, account_id, email, subscription_status, timezone('UTC', date_added) AS date_added
  FROM subscribers) s
  WHERE subscriber_id IS NOT NULL AND date_added < TIMESTAMP '2025-06-17 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY subscriber_id ORDER BY date_added DESC NULLS LAST, account_id DESC NULLS LAST, email DESC NULLS LAST, subscription_status DESC NULLS LAST) = 1
)
SELECT account_id, lower(regexp_replace(subscription_status, '^\s+|\s+$', '', 'g')) AS status, count(*) AS subscribers
FROM sb GROUP BY 1, 2
