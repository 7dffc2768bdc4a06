-- A version starts wherever account, address or status differ from the snapshot before.
WITH snapshots AS (
    SELECT DISTINCT subscriber_id, account_id, email, subscription_status, timezone('UTC', date_added) AS date_added
    FROM subscribers WHERE subscriber_id IS NOT NULL
), compared AS (
    SELECT *, row_number() OVER seen AS place, coalesce(row_number() OVER seen = 1
        OR account_id IS DISTINCT FROM lag(account_id) OVER seen OR email IS DISTINCT FROM lag(email) OVER seen
        OR subscription_status IS DISTINCT FROM lag(subscription_status) OVER seen, true) AS starts
    FROM snapshots
    WINDOW seen AS (PARTITION BY subscriber_id ORDER BY date_added NULLS FIRST, account_id NULLS FIRST,
        email NULLS FIRST, subscription_status NULLS FIRST)
), versions AS (
    SELECT *, row_number() OVER following AS version_no, lead(date_added) OVER following AS valid_to,
        lead(place) OVER following IS NULL AS is_current
    FROM compared WHERE starts WINDOW following AS (PARTITION BY subscriber_id ORDER BY place)
), heard AS (
    SELECT recipient_email, min(interaction_time) AS first_time, max(interaction_time) AS last_time
    FROM (SELECT * FROM email_interactions WHERE interaction_id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY interaction_id ORDER BY ingestion_time DESC NULLS LAST,
              send_id DESC NULLS LAST, recipient_email DESC NULLS LAST, interaction_type DESC NULLS LAST,
              interaction_time DESC NULLS LAST, details DESC NULLS LAST) = 1)
    GROUP BY recipient_email
)
SELECT subscriber_id, version_no::INTEGER AS version_no, account_id, email, subscription_status,
    timezone('UTC', first_time) AS first_event_time, timezone('UTC', last_time) AS last_event_time,
    date_added AS valid_from, valid_to, is_current
FROM versions LEFT JOIN heard ON recipient_email = email
