-- Per account and churn level: subscribers and mean churn score.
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
rr AS (
  SELECT recipient_email, count(*) AS total_interactions, count_if(coalesce(interaction_type = 'open', false)) / count(*) AS open_rate, count_if(coalesce(interaction_type = 'click', false)) / count(*) AS click_rate,
         count_if(coalesce(interaction_type = 'spam', false)) / count(*) AS spam_rate, count_if(coalesce(interaction_type = 'unsubscribe', false)) / count(*) AS unsubscribe_rate, max(interaction_time) AS last_time
  FROM ui WHERE recipient_email IS NOT NULL GROUP BY recipient_email
),
eng AS (
  SELECT sb.subscriber_id, sb.account_id, sb.subscription_status, rr.total_interactions, rr.open_rate, rr.click_rate,
         rr.spam_rate, rr.unsubscribe_rate, CAST(NULL AS DOUBLE) AS avg_response_delay_sec,
         CAST(date_diff('day', CAST(rr.last_time AS DATE), DATE '2025-09-01') AS INTEGER) AS days_since_last_event,
         rr.open_rate * 4e-1 + rr.click_rate * 4e-1 - rr.spam_rate * 1e-1 - rr.unsubscribe_rate * 1e-1 AS engagement_score,
         TIMESTAMP '2025-09-01 00:00:00' AS evaluation_time
  FROM sb LEFT JOIN rr ON sb.email = rr.recipient_email
),
churn AS (
  SELECT subscriber_id, account_id, 1e0 - engagement_score AS churn_risk_score,
         CASE WHEN 1e0 - engagement_score > 7e-1 THEN 'High' WHEN 1e0 - engagement_score > 4e-1 THEN 'Medium' ELSE 'Low' END AS churn_risk_level,
         days_since_last_event, total_interactions, unsubscribe_rate, spam_rate, evaluation_time
  FROM eng
)
SELECT account_id, churn_risk_level, count(*) AS subscribers, avg(churn_risk_score) AS avg_churn_risk_score
FROM churn GROUP BY account_id, churn_risk_level
