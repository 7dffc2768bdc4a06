-- Lapsed subscribers, the addresses that only they have, and the rows that name one.
WITH latest AS (
    SELECT * FROM subscribers WHERE subscriber_id IS NOT NULL AND timezone('UTC', date_added) < TIMESTAMP '2025-09-02'
    QUALIFY row_number() OVER (PARTITION BY subscriber_id ORDER BY date_added DESC, account_id DESC NULLS LAST,
        email DESC NULLS LAST, subscription_status DESC NULLS LAST) = 1
), lapsed AS (
    SELECT subscriber_id FROM latest
    WHERE subscription_status = 'unsubscribed' AND timezone('UTC', date_added)::DATE <= DATE '2025-09-01' - 180
), marked AS (
    SELECT trim(lower(email)) AS address, coalesce(subscriber_id IN (SELECT subscriber_id FROM lapsed), false) AS gone
    FROM subscribers
), erased AS (
    SELECT address FROM marked WHERE address <> '' GROUP BY address HAVING bool_and(gone)
), forms AS (
    SELECT list_filter(string_split(form_data, '&'), lambda p: split_part(p, '=', 1) = 'email')[1] AS pair
    FROM form_submissions
), named AS (
    SELECT trim(lower(CASE WHEN regexp_matches(substr(pair, 7), '%([^0-9A-Fa-f]|.[^0-9A-Fa-f]|.?$)') THEN substr(pair, 7)
        ELSE url_decode(replace(substr(pair, 7), '+', '%2B')) END)) AS address
    FROM forms
)
SELECT 'subscribers' AS table_name, count(*) AS row_count, count(*) FILTER (gone) AS deleted_rows, 0 AS blanked_rows
FROM marked
UNION ALL
SELECT 'email_interactions', count(*), 0,
    count(*) FILTER (trim(lower(recipient_email)) IN (SELECT address FROM erased)) FROM email_interactions
UNION ALL
SELECT 'form_submissions', count(*), 0, count(*) FILTER (address IN (SELECT address FROM erased)) FROM named
