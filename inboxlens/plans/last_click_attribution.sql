-- Every click of the week before a submission, ranked; the latest one is credited.
WITH forms AS (
    SELECT submission_id, event_time,
        list_filter(string_split(form_data, '&'), lambda p: split_part(p, '=', 1) = 'email')[1] AS pair
    FROM form_submissions WHERE submission_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY ingestion_time DESC NULLS LAST,
        landing_id DESC NULLS LAST, event_time DESC NULLS LAST, visitor_ip DESC NULLS LAST, utm_source DESC NULLS LAST,
        utm_medium DESC NULLS LAST, utm_campaign DESC NULLS LAST, time_to_submit_sec DESC NULLS LAST,
        form_data DESC NULLS LAST) = 1
), people AS (
    SELECT submission_id, event_time, nullif(trim(lower(
        CASE WHEN regexp_matches(substr(pair, 7), '%([^0-9A-Fa-f]|.[^0-9A-Fa-f]|.?$)') THEN substr(pair, 7)
             ELSE url_decode(replace(substr(pair, 7), '+', '%2B')) END)), '') AS person
    FROM forms
), interactions AS (
    SELECT * FROM email_interactions WHERE interaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY interaction_id ORDER BY ingestion_time DESC NULLS LAST,
        send_id DESC NULLS LAST, recipient_email DESC NULLS LAST, interaction_type DESC NULLS LAST,
        interaction_time DESC NULLS LAST, details DESC NULLS LAST) = 1
), clicks AS (
    SELECT interaction_id, send_id, interaction_time, nullif(trim(lower(recipient_email)), '') AS person
    FROM interactions WHERE interaction_type = 'click' AND send_id IS NOT NULL AND interaction_time IS NOT NULL
), sends AS (
    SELECT send_id, account_id FROM email_sends WHERE send_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY send_id ORDER BY ingestion_time DESC NULLS LAST,
        account_id DESC NULLS LAST) = 1
)
SELECT p.submission_id, c.interaction_id, c.send_id, s.account_id,
    (epoch_us(p.event_time) - epoch_us(c.interaction_time)) // 1000000 AS click_to_form_sec
FROM people p
LEFT JOIN clicks c ON c.person = p.person AND c.interaction_time <= p.event_time
    AND c.interaction_time >= p.event_time - INTERVAL 168 HOUR
LEFT JOIN sends s ON s.send_id = c.send_id
QUALIFY row_number() OVER (PARTITION BY p.submission_id
    ORDER BY c.interaction_time DESC NULLS LAST, c.interaction_id DESC NULLS LAST) = 1
