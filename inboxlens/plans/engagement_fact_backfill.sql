-- Per day: subscribers known by its end, and the standing of those with interactions until then.
WITH ui AS (
  SELECT * FROM (
  SELECT interaction_id, send_id, recipient_email, interaction_type,
         timezone('UTC', interaction_time) AS interaction_time, details,
         timezone('UTC', ingestion_time) AS ingestion_time
  FROM email_interactions) i
  WHERE interaction_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY interaction_id ORDER BY ingestion_time DESC NULLS LAST, send_id DESC NULLS LAST, recipient_email DESC NULLS LAST, interaction_type DESC NULLS LAST, interaction_time DESC NULLS LAST, details DESC NULLS LAST) = 1
),
daily AS (
  SELECT recipient_email, CAST(interaction_time AS DATE) AS day, count(*) AS n,
         count_if(coalesce(interaction_type = 'open', false)) AS opens, count_if(coalesce(interaction_type = 'click', false)) AS clicks,
         count_if(coalesce(interaction_type = 'spam', false)) AS spams, count_if(coalesce(interaction_type = 'unsubscribe', false)) AS leaves
  FROM ui WHERE interaction_time IS NOT NULL GROUP BY ALL
),
days AS (
  SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM daily
),
scores AS (
  SELECT d.day, recipient_email, sum(opens) / sum(n) * 4e-1 + sum(clicks) / sum(n) * 4e-1
         - sum(spams) / sum(n) * 1e-1 - sum(leaves) / sum(n) * 1e-1 AS score
  FROM days d JOIN daily i ON i.day <= d.day WHERE recipient_email IS NOT NULL GROUP BY ALL
),
known AS (
  SELECT d.day, s.subscriber_id, s.email
  FROM days d JOIN subscribers s ON CAST(timezone('UTC', s.date_added) AS DATE) <= d.day
  WHERE subscriber_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY d.day, subscriber_id ORDER BY date_added DESC, account_id DESC NULLS LAST, email DESC NULLS LAST, subscription_status DESC NULLS LAST) = 1
)
SELECT d.day AS evaluation_date, count(k.subscriber_id) AS subscribers, count(s.score) AS engaged_subscribers,
       avg(s.score) AS avg_engagement_score, count_if(coalesce(1e0 - s.score > 7e-1, false)) AS high_risk_subscribers
FROM days d LEFT JOIN known k ON k.day = d.day LEFT JOIN scores s ON s.day = d.day AND s.recipient_email = k.email
GROUP BY d.day
