-- Each campaign's server and that server's address and status at send time.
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
         timezone('UTC', event_time) AS event_time, timezone('UTC', ingestion_time) AS ingestion_time
  FROM delivery_servers
),
best AS (
  SELECT * FROM srv WHERE server_id IS NOT NULL AND event_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY server_id, event_time ORDER BY ingestion_time DESC NULLS LAST, ip_address DESC NULLS LAST, profile_id DESC NULLS LAST, current_score DESC NULLS LAST, blacklist_status DESC NULLS LAST, status DESC NULLS LAST) = 1
),
linked AS (
  SELECT ls.send_id, ls.event_time, ss.server_id FROM ls LEFT JOIN send_server ss ON ls.send_id = ss.send_id
),
matched AS (
  SELECT l.send_id, b.ip_address, b.status, b.event_time AS server_event_time
  FROM linked l JOIN best b ON l.server_id = b.server_id AND b.event_time <= l.event_time
  QUALIFY row_number() OVER (PARTITION BY l.send_id ORDER BY b.event_time DESC) = 1
)
SELECT l.send_id, l.server_id, m.ip_address AS server_ip, m.status, m.server_event_time
FROM linked l LEFT JOIN matched m ON l.send_id = m.send_id
