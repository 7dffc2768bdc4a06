-- Ids per day of arrival; an id is new on the first day it is seen, rows without a day coming first.
WITH arrived AS (
    SELECT 'campaign_base' AS table_name, send_id AS id, timezone('UTC', ingestion_time)::DATE AS arrival_date,
        timezone('UTC', event_time)::DATE AS event_date
    FROM email_sends WHERE send_id IS NOT NULL
    UNION ALL
    SELECT 'email_interactions_cleaned', interaction_id, timezone('UTC', ingestion_time)::DATE, timezone('UTC', interaction_time)::DATE
    FROM email_interactions WHERE interaction_id IS NOT NULL
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY table_name, id ORDER BY arrival_date NULLS FIRST) = 1 AS is_new
    FROM arrived
)
SELECT table_name, arrival_date,
    count(DISTINCT id) AS arrived_ids,
    count(DISTINCT id) FILTER (is_new) AS inserted_ids,
    count(DISTINCT id) FILTER (NOT is_new) AS replaced_ids,
    count(DISTINCT event_date) AS event_days
FROM ranked
GROUP BY table_name, arrival_date
