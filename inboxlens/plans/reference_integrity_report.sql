-- Values of each child column that occur in the parent column, counted by lookup.
WITH links AS (
    SELECT 'email_sends' AS child_table, 'account_id' AS child_column, 'accounts' AS parent_table, account_id AS value,
        account_id IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL) AS known FROM email_sends
    UNION ALL SELECT 'subscribers', 'account_id', 'accounts', account_id,
        account_id IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL) FROM subscribers
    UNION ALL SELECT 'profile_account', 'account_id', 'accounts', account_id,
        account_id IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL) FROM profile_account
    UNION ALL SELECT 'delivery_servers', 'profile_id', 'profile_account', profile_id,
        profile_id IN (SELECT profile_id FROM profile_account WHERE profile_id IS NOT NULL) FROM delivery_servers
    UNION ALL SELECT 'email_interactions', 'send_id', 'email_sends', send_id,
        send_id IN (SELECT send_id FROM email_sends WHERE send_id IS NOT NULL) FROM email_interactions
    UNION ALL SELECT 'email_interactions', 'recipient_email', 'subscribers', recipient_email,
        recipient_email IN (SELECT email FROM subscribers WHERE email IS NOT NULL) FROM email_interactions
    UNION ALL SELECT 'send_server', 'send_id', 'email_sends', send_id,
        send_id IN (SELECT send_id FROM email_sends WHERE send_id IS NOT NULL) FROM send_server
    UNION ALL SELECT 'send_server', 'server_id', 'delivery_servers', server_id,
        server_id IN (SELECT server_id FROM delivery_servers WHERE server_id IS NOT NULL) FROM send_server
    UNION ALL SELECT 'landing_send', 'send_id', 'email_sends', send_id,
        send_id IN (SELECT send_id FROM email_sends WHERE send_id IS NOT NULL) FROM landing_send
    UNION ALL SELECT 'campaign_links', 'send_id', 'email_sends', send_id,
        send_id IN (SELECT send_id FROM email_sends WHERE send_id IS NOT NULL) FROM campaign_links
    UNION ALL SELECT 'form_submissions', 'landing_id', 'landing_send', landing_id,
        landing_id IN (SELECT landing_id FROM landing_send WHERE landing_id IS NOT NULL) FROM form_submissions
    UNION ALL SELECT 'click_link', 'interaction_id', 'email_interactions', interaction_id,
        interaction_id IN (SELECT interaction_id FROM email_interactions WHERE interaction_id IS NOT NULL) FROM click_link
    UNION ALL SELECT 'click_link', 'link_id', 'campaign_links', link_id,
        link_id IN (SELECT link_id FROM campaign_links WHERE link_id IS NOT NULL) FROM click_link
)
SELECT child_table, child_column, parent_table,
    count(*) AS row_count,
    count(*) FILTER (value IS NULL) AS null_rows,
    count(*) FILTER (value IS NOT NULL AND known) AS matched_rows,
    count(*) FILTER (value IS NOT NULL AND NOT known) AS orphan_rows,
    count(DISTINCT value) FILTER (NOT known) AS orphan_values
FROM links
GROUP BY ALL
