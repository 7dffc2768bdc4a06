-- Rows, whole rows and keys of each feed; a key with two different whole rows has conflicting versions.
WITH marked AS (
    SELECT 'email_sends' AS table_name, send_id AS key, t::VARCHAR AS whole FROM email_sends t
    UNION ALL SELECT 'email_interactions', interaction_id, t::VARCHAR FROM email_interactions t
    UNION ALL SELECT 'subscribers', subscriber_id, t::VARCHAR FROM subscribers t
    UNION ALL SELECT 'form_submissions', submission_id, t::VARCHAR FROM form_submissions t
    UNION ALL SELECT 'delivery_servers', server_id || ' ' || event_time::VARCHAR, t::VARCHAR FROM delivery_servers t
), versions AS (
    SELECT table_name, key, count(DISTINCT whole) AS n FROM marked WHERE key IS NOT NULL GROUP BY table_name, key
)
SELECT table_name, count(*) AS total_rows, count(DISTINCT whole) AS distinct_rows,
    count(*) FILTER (key IS NULL) AS null_key_rows, count(DISTINCT key) AS distinct_keys,
    (SELECT count(*) FROM versions v WHERE v.table_name = m.table_name AND n > 1) AS multi_version_keys
FROM marked m GROUP BY table_name
