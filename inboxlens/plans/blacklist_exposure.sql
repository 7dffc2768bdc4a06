-- Per blacklist name: servers on it at their latest report up to 2025-09-01, and campaigns
-- (and their servers) whose server's report at send time named the list.
WITH ls AS (
  SELECT * FROM (
  SELECT send_id, account_id, sender_email, reply_to_email, recipient_count, message_size_kb,
         message_subject, message_body, timezone('UTC', event_time) AS event_time,
         timezone('UTC', ingestion_time) AS ingestion_time
  FROM email_sends) s
  WHERE send_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY send_id ORDER BY ingestion_time DESC NULLS LAST, account_id DESC NULLS LAST, sender_email DESC NULLS LAST, reply_to_email DESC NULLS LAST, recipient_count DESC NULLS LAST, message_size_kb DESC NULLS LAST, message_subject DESC NULLS LAST, message_body DESC NULLS LAST, event_time DESC NULLS LAST) = 1
),
srv AS (
  SELECT server_id, ip_address, profile_id, current_score, blacklist_status, status,
         timezone('UTC', event_time) AS event_time, timezone('UTC', ingestion_time) AS ingestion_time,
         CASE WHEN regexp_matches(blacklist_status, '^\[\s*((''[^'']*''|"[^"]*")(\s*,\s*(''[^'']*''|"[^"]*"))*)?\s*\]$')
              THEN list_distinct(list_transform(regexp_extract_all(blacklist_status, '(''[^'']*''|"[^"]*")'), lambda x: substr(x, 2, length(x) - 2)))
         END AS items
  FROM delivery_servers
),
latest AS (
  SELECT * FROM srv WHERE server_id IS NOT NULL AND event_time <= TIMESTAMP '2025-09-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY server_id ORDER BY event_time DESC NULLS LAST, ingestion_time DESC NULLS LAST, ip_address DESC NULLS LAST, profile_id DESC NULLS LAST, current_score DESC NULLS LAST, blacklist_status DESC NULLS LAST, status DESC NULLS LAST) = 1
),
now AS (
  SELECT blacklist, count(*) AS servers_listed_now
  FROM (SELECT server_id, unnest(items) AS blacklist FROM latest) x
  GROUP BY blacklist
),
best AS (
  SELECT * FROM srv WHERE server_id IS NOT NULL AND event_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY server_id, event_time ORDER BY ingestion_time DESC NULLS LAST, ip_address DESC NULLS LAST, profile_id DESC NULLS LAST, current_score DESC NULLS LAST, blacklist_status DESC NULLS LAST, status DESC NULLS LAST) = 1
),
at_send AS (
  SELECT ls.send_id, ss.server_id, b.items
  FROM ls JOIN send_server ss ON ls.send_id = ss.send_id
  JOIN best b ON b.server_id = ss.server_id AND b.event_time <= ls.event_time
  WHERE ls.event_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ls.send_id ORDER BY b.event_time DESC) = 1
),
sent AS (
  SELECT blacklist, count(DISTINCT send_id) AS campaigns_sent_listed, count(DISTINCT server_id) AS servers_used_listed
  FROM (SELECT send_id, server_id, unnest(items) AS blacklist FROM at_send) x
  GROUP BY blacklist
)
SELECT coalesce(now.blacklist, sent.blacklist) AS blacklist,
       CAST(coalesce(servers_listed_now, 0) AS BIGINT) AS servers_listed_now,
       CAST(coalesce(campaigns_sent_listed, 0) AS BIGINT) AS campaigns_sent_listed,
       CAST(coalesce(servers_used_listed, 0) AS BIGINT) AS servers_used_listed
FROM now FULL JOIN sent ON now.blacklist = sent.blacklist
