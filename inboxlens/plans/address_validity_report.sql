-- Valid, invalid and missing addresses in each address column, every bronze row counted.
WITH v AS (
  SELECT 'email_sends.sender_email' AS source_column, sender_email AS a FROM email_sends
  UNION ALL SELECT 'email_sends.reply_to_email', reply_to_email FROM email_sends
  UNION ALL SELECT 'subscribers.email', email FROM subscribers
  UNION ALL SELECT 'email_interactions.recipient_email', recipient_email FROM email_interactions
), m AS (
  SELECT source_column, a, regexp_matches(a, '^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}$') AS ok FROM v
)
SELECT source_column, count(*) AS total_rows,
       count(*) FILTER (WHERE ok) AS valid,
       count(*) FILTER (WHERE a IS NOT NULL AND NOT ok) AS invalid,
       count(*) FILTER (WHERE a IS NULL) AS null_values
FROM m
GROUP BY source_column
