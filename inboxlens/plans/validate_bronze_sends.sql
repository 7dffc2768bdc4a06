-- The seven tests of a send; one that is false or unknown is listed.
WITH tested AS (
    SELECT send_id, account_id, timezone('UTC', ingestion_time) AS ingestion_time, list_sort(list_filter([
        CASE WHEN send_id IS NULL THEN 'valid_send_id' END,
        CASE WHEN account_id IS NULL THEN 'valid_account_id' END,
        CASE WHEN NOT coalesce(regexp_matches(sender_email, '^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}$'), false)
             THEN 'valid_sender_email' END,
        CASE WHEN NOT coalesce(regexp_matches(reply_to_email, '^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}$'), false)
             THEN 'valid_reply_to_email' END,
        CASE WHEN NOT coalesce(recipient_count BETWEEN 1 AND 100000, false) THEN 'valid_recipient_count' END,
        CASE WHEN NOT coalesce(message_size_kb BETWEEN 1 AND 10240, false) THEN 'valid_message_size' END,
        CASE WHEN NOT coalesce(event_time <= ingestion_time + INTERVAL 48 HOUR, false) THEN 'valid_event_skew' END
    ], lambda rule: rule IS NOT NULL)) AS failed_rules
    FROM email_sends
)
SELECT send_id, account_id, ingestion_time, len(failed_rules) = 0 AS is_valid, failed_rules,
    CASE WHEN len(failed_rules) > 0 THEN 'ROW_FAILED_VALIDATION' END AS error_flag
FROM tested
