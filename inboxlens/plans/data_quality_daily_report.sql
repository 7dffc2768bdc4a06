-- Failed rules per feed and event day, over the latest version of each id on each day.
WITH sends AS (
    SELECT *, timezone('UTC', event_time)::DATE AS event_date FROM email_sends
    WHERE send_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY send_id, timezone('UTC', event_time)::DATE ORDER BY ingestion_time DESC NULLS LAST,
        account_id DESC NULLS LAST, sender_email DESC NULLS LAST, reply_to_email DESC NULLS LAST,
        recipient_count DESC NULLS LAST, message_size_kb DESC NULLS LAST) = 1
), interactions AS (
    SELECT *, timezone('UTC', interaction_time)::DATE AS event_date FROM email_interactions
    WHERE interaction_id IS NOT NULL AND interaction_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY interaction_id, timezone('UTC', interaction_time)::DATE
        ORDER BY ingestion_time DESC NULLS LAST, send_id DESC NULLS LAST, recipient_email DESC NULLS LAST,
        interaction_type DESC NULLS LAST) = 1
), failures AS (
    SELECT 'sends' AS feed, event_date, map {
        'valid_send_id': 0, 'valid_account_id': (account_id IS NULL)::INT * 20,
        'valid_recipient_count': (NOT coalesce(recipient_count > 0, false))::INT * 15,
        'positive_message_size': (NOT coalesce(message_size_kb > 0, false))::INT * 15, 'valid_event_time': 0} AS lost
    FROM sends
    UNION ALL
    SELECT 'interactions', event_date, map {
        'valid_interaction_id': 0, 'valid_send_id': (send_id IS NULL)::INT * 20,
        'valid_interaction_type': (interaction_type IS NULL)::INT * 20, 'valid_interaction_time': 0}
    FROM interactions
), rules AS (
    SELECT feed, event_date, unnest(map_keys(lost)) AS rule_name, unnest(map_values(lost)) AS penalty,
        100 - list_sum(map_values(lost)) AS score
    FROM failures
)
SELECT feed, event_date, rule_name, count(*) AS row_count, count(*) FILTER (penalty > 0) AS failed_rows,
    avg(score) AS avg_quality_score
FROM rules GROUP BY ALL
