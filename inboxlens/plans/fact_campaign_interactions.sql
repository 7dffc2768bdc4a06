-- Interactions with the subscriber who has the address, one of the campaign's account first.
WITH interactions AS (
    SELECT interaction_id, send_id, recipient_email, interaction_type, timezone('UTC', interaction_time) AS event_time
    FROM email_interactions WHERE interaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY interaction_id ORDER BY ingestion_time DESC NULLS LAST,
        send_id DESC NULLS LAST, recipient_email DESC NULLS LAST, interaction_type DESC NULLS LAST,
        interaction_time DESC NULLS LAST, details DESC NULLS LAST) = 1
), sends AS (
    SELECT send_id, account_id, timezone('UTC', event_time) AS sent
    FROM email_sends WHERE send_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY send_id ORDER BY ingestion_time DESC NULLS LAST, account_id DESC NULLS LAST,
        sender_email DESC NULLS LAST, reply_to_email DESC NULLS LAST, recipient_count DESC NULLS LAST,
        message_size_kb DESC NULLS LAST, message_subject DESC NULLS LAST, message_body DESC NULLS LAST,
        event_time DESC NULLS LAST) = 1
), base AS (
    SELECT subscriber_id, account_id, email FROM subscribers
    WHERE subscriber_id IS NOT NULL AND timezone('UTC', date_added) < TIMESTAMP '2025-09-02'
    QUALIFY row_number() OVER (PARTITION BY subscriber_id ORDER BY date_added DESC, account_id DESC NULLS LAST,
        email DESC NULLS LAST, subscription_status DESC NULLS LAST) = 1
)
SELECT i.interaction_id, i.send_id, b.subscriber_id, i.interaction_type, i.event_time,
    CASE WHEN i.event_time >= s.sent
         THEN ((epoch_us(i.event_time) - epoch_us(s.sent)) // 1000000)::INTEGER END AS response_delay_sec
FROM interactions i
LEFT JOIN sends s ON s.send_id = i.send_id
LEFT JOIN base b ON b.email = i.recipient_email
QUALIFY row_number() OVER (PARTITION BY i.interaction_id
    ORDER BY coalesce(b.account_id = s.account_id, false) DESC, b.subscriber_id NULLS LAST) = 1
