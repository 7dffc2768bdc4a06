-- Distinct (subscriber, month) pairs, counted against every month with any activity.
WITH activity AS (
    SELECT recipient_email, date_trunc('month', timezone('UTC', interaction_time))::DATE AS month
    FROM (SELECT * FROM email_interactions WHERE interaction_id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY interaction_id ORDER BY ingestion_time DESC NULLS LAST,
              send_id DESC NULLS LAST, recipient_email DESC NULLS LAST, interaction_type DESC NULLS LAST,
              interaction_time DESC NULLS LAST, details DESC NULLS LAST) = 1)
    WHERE interaction_type IN ('open', 'click') AND timezone('UTC', interaction_time) <= TIMESTAMP '2025-09-01'
), base AS (
    SELECT subscriber_id, email FROM subscribers WHERE subscriber_id IS NOT NULL AND timezone('UTC', date_added) < TIMESTAMP '2025-09-02'
    QUALIFY row_number() OVER (PARTITION BY subscriber_id ORDER BY date_added DESC, account_id DESC NULLS LAST,
        email DESC NULLS LAST, subscription_status DESC NULLS LAST) = 1
), cohorts AS (
    SELECT subscriber_id, email, date_trunc('month', (SELECT min(timezone('UTC', date_added)) FROM subscribers s
        WHERE s.subscriber_id = base.subscriber_id))::DATE AS cohort_month
    FROM base
), pairs AS (
    SELECT DISTINCT subscriber_id, cohort_month, month FROM cohorts JOIN activity ON email = recipient_email
)
SELECT c.cohort_month, m.month AS activity_month,
    date_diff('month', c.cohort_month, m.month)::INT AS months_since,
    count(DISTINCT c.subscriber_id) AS cohort_size,
    count(DISTINCT p.subscriber_id) AS active_subscribers,
    count(DISTINCT p.subscriber_id) / count(DISTINCT c.subscriber_id) AS retention_rate
FROM cohorts c
JOIN (SELECT DISTINCT month FROM activity) m ON m.month >= c.cohort_month
LEFT JOIN pairs p ON p.subscriber_id = c.subscriber_id AND p.month = m.month
GROUP BY ALL
