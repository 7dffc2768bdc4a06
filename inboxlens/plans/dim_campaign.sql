-- Campaigns with the status their delivery server had last reported at the send time.
WITH sends AS (
    SELECT send_id, account_id, message_subject, sender_email, timezone('UTC', event_time) AS event_time
    FROM email_sends WHERE send_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY send_id ORDER BY ingestion_time DESC NULLS LAST, account_id DESC NULLS LAST,
        sender_email DESC NULLS LAST, reply_to_email DESC NULLS LAST, recipient_count DESC NULLS LAST,
        message_size_kb DESC NULLS LAST, message_subject DESC NULLS LAST, message_body DESC NULLS LAST,
        email_sends.event_time DESC NULLS LAST) = 1
)
SELECT s.send_id, s.account_id, s.message_subject AS subject, s.sender_email, s.event_time, r.status
FROM sends s
LEFT JOIN send_server l ON l.send_id = s.send_id
LEFT JOIN delivery_servers r ON r.server_id = l.server_id AND timezone('UTC', r.event_time) <= s.event_time
WHERE s.event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY s.send_id ORDER BY r.event_time DESC NULLS LAST, r.ingestion_time DESC NULLS LAST,
    r.ip_address DESC NULLS LAST, r.profile_id DESC NULLS LAST, r.current_score DESC NULLS LAST,
    r.blacklist_status DESC NULLS LAST, r.status DESC NULLS LAST) = 1
