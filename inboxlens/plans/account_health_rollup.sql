-- Account health by region and industry with subtotals.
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
srv AS (
  SELECT server_id, ip_address, profile_id, current_score, blacklist_status, status,
         timezone('UTC', event_time) AS event_time, timezone('UTC', ingestion_time) AS ingestion_time
  FROM delivery_servers
),
ssl0 AS (
  SELECT * FROM srv
  WHERE server_id IS NOT NULL AND event_time <= TIMESTAMP '2025-09-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY server_id ORDER BY event_time DESC NULLS LAST, ingestion_time DESC NULLS LAST, ip_address DESC NULLS LAST, profile_id DESC NULLS LAST, current_score DESC NULLS LAST, blacklist_status DESC NULLS LAST, status DESC NULLS LAST) = 1
),
ssl AS (
  SELECT server_id, ip_address, profile_id, current_score, status,
         CASE WHEN regexp_matches(blacklist_status, '^\[\s*((''[^'']*''|"[^"]*")(\s*,\s*(''[^'']*''|"[^"]*"))*)?\s*\]$')
              THEN list_transform(regexp_extract_all(blacklist_status, '(''[^'']*''|"[^"]*")'), lambda x: substr(x, 2, length(x) - 2))
         END AS items,
         event_time
  FROM ssl0
),
sst AS (
  SELECT server_id, ip_address, profile_id, current_score, status,
         array_to_string(items, ',') AS blacklist_status,
         CASE WHEN coalesce(len(items), 0) > 1 THEN 'High'
              WHEN coalesce(len(items), 0) = 1 OR current_score < 50 THEN 'Medium'
              ELSE 'Low' END AS risk_level,
         CAST(coalesce(len(items), 0) AS INTEGER) AS blacklist_count,
         event_time, TIMESTAMP '2025-09-01 00:00:00' AS ingestion_time
  FROM ssl
),
base AS (SELECT account_id, count(DISTINCT send_id) AS total_campaigns_sent FROM ls WHERE event_time IS NOT NULL GROUP BY account_id),
ia AS (SELECT ui.interaction_id, ui.interaction_type, ls.account_id FROM ui LEFT JOIN ls ON ui.send_id = ls.send_id),
fa AS (SELECT uf.submission_id, ls.account_id FROM uf LEFT JOIN landing_send l ON uf.landing_id = l.landing_id LEFT JOIN ls ON l.send_id = ls.send_id),
sa AS (SELECT sst.server_id, pa.account_id, sst.current_score FROM sst LEFT JOIN profile_account pa ON sst.profile_id = pa.profile_id),
i_agg AS (SELECT account_id, count(*) AS total_interactions, count_if(coalesce(interaction_type = 'open', false)) / count(*) AS open_rate, count_if(coalesce(interaction_type = 'spam', false)) / count(*) AS spam_rate FROM ia WHERE account_id IS NOT NULL GROUP BY account_id),
f_agg AS (SELECT account_id, count(*) AS total_form_submissions FROM fa WHERE account_id IS NOT NULL GROUP BY account_id),
s_agg AS (SELECT account_id, avg(current_score) AS avg_server_score FROM sa WHERE account_id IS NOT NULL GROUP BY account_id),
acct AS (
  SELECT b.account_id, b.total_campaigns_sent, i.total_interactions, i.open_rate, i.spam_rate, f.total_form_submissions,
         s.avg_server_score,
         CASE WHEN i.spam_rate < 5e-2 THEN 'Good' ELSE 'Risk' END AS account_health,
         CASE WHEN i.spam_rate >= 5e-2 THEN 'Reduce spam reports' END AS improvement_suggestion,
         TIMESTAMP '2025-09-01 00:00:00' AS evaluation_time
  FROM base b LEFT JOIN i_agg i ON b.account_id = i.account_id LEFT JOIN f_agg f ON b.account_id = f.account_id
       LEFT JOIN s_agg s ON b.account_id = s.account_id
),
j AS (SELECT a.*, x.region, x.industry FROM acct a JOIN accounts x ON a.account_id = x.account_id)
SELECT CASE grouping(region, industry) WHEN 0 THEN 'region_industry' WHEN 1 THEN 'region' ELSE 'total' END AS grouping_level,
       region, industry, count(*) AS accounts, count_if(coalesce(account_health = 'Good', false)) AS good_accounts,
       count_if(coalesce(account_health = 'Risk', false)) AS risk_accounts, avg(spam_rate) AS avg_spam_rate
FROM j GROUP BY ROLLUP (region, industry)
