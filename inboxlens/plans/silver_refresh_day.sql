-- Ids that each silver table takes from one day, and that day's rows without an id.
WITH forms AS (
    SELECT submission_id, event_time FROM form_submissions WHERE submission_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY ingestion_time DESC NULLS LAST,
        landing_id DESC NULLS LAST, event_time DESC NULLS LAST) = 1
)
SELECT 'campaign_base' AS table_name, count(DISTINCT send_id) AS source_rows,
    count(*) FILTER (send_id IS NULL) AS rejected_rows
FROM email_sends WHERE timezone('UTC', event_time)::DATE = DATE '2025-06-16'
UNION ALL SELECT 'email_interactions_cleaned', count(DISTINCT interaction_id), count(*) FILTER (interaction_id IS NULL)
FROM email_interactions WHERE timezone('UTC', interaction_time)::DATE = DATE '2025-06-16'
UNION ALL SELECT 'subscriber_base', count(DISTINCT subscriber_id), count(*) FILTER (subscriber_id IS NULL)
FROM subscribers WHERE timezone('UTC', date_added)::DATE <= DATE '2025-06-16'
UNION ALL SELECT 'form_submissions_cleaned',
    (SELECT count(*) FROM forms WHERE timezone('UTC', event_time)::DATE = DATE '2025-06-16'),
    (SELECT count(*) FROM form_submissions
     WHERE submission_id IS NULL AND timezone('UTC', event_time)::DATE = DATE '2025-06-16')
UNION ALL SELECT 'server_status_enriched', count(DISTINCT server_id), count(*) FILTER (server_id IS NULL)
FROM delivery_servers WHERE timezone('UTC', event_time)::DATE <= DATE '2025-06-16'
