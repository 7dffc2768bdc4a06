-- Per link: campaigns that carry it, their interactions, its clicks, clickers and click rate.
WITH ui AS (
  SELECT * FROM (
  SELECT interaction_id, send_id, recipient_email, interaction_type,
         timezone('UTC', interaction_time) AS interaction_time, details,
         timezone('UTC', ingestion_time) AS ingestion_time
  FROM email_interactions) i
  WHERE interaction_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY interaction_id ORDER BY ingestion_time DESC NULLS LAST, send_id DESC NULLS LAST, recipient_email DESC NULLS LAST, interaction_type DESC NULLS LAST, interaction_time DESC NULLS LAST, details DESC NULLS LAST) = 1
),
carried AS (SELECT DISTINCT link_id, send_id FROM campaign_links),
clicks AS (
  SELECT k.link_id, count(*) AS clicks, count(DISTINCT nullif(lower(trim(ui.recipient_email)), '')) AS clickers
  FROM ui JOIN click_link k ON k.interaction_id = ui.interaction_id
  JOIN carried c ON c.link_id = k.link_id AND c.send_id = ui.send_id
  WHERE ui.interaction_type = 'click' GROUP BY 1
),
reach AS (
  SELECT c.link_id, count(DISTINCT c.send_id) AS campaigns, count(ui.interaction_id) AS interactions
  FROM carried c LEFT JOIN ui ON ui.send_id = c.send_id GROUP BY 1
),
url AS (SELECT link_id, min(link_url) AS link_url FROM campaign_links GROUP BY 1)
SELECT link_id, link_url, campaigns, interactions, coalesce(clicks, 0) AS clicks, coalesce(clickers, 0) AS clickers,
       CASE WHEN interactions > 0 THEN coalesce(clicks, 0) / interactions END AS click_rate
FROM url JOIN reach USING (link_id) LEFT JOIN clicks USING (link_id)
