-- Form submissions by normalised UTM source, medium and campaign.
WITH known AS (
  SELECT DISTINCT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS addr FROM subscribers
  WHERE email IS NOT NULL AND lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) <> ''
),
fc AS (
  SELECT * FROM (WITH uf AS (
  SELECT * FROM (
  SELECT submission_id, landing_id, timezone('UTC', event_time) AS event_time, visitor_ip, utm_source,
         utm_medium, utm_campaign, time_to_submit_sec, form_data, timezone('UTC', ingestion_time) AS ingestion_time
  FROM form_submissions) f
  WHERE submission_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY ingestion_time DESC NULLS LAST, landing_id DESC NULLS LAST, event_time DESC NULLS LAST, visitor_ip DESC NULLS LAST, utm_source DESC NULLS LAST, utm_medium DESC NULLS LAST, utm_campaign DESC NULLS LAST, time_to_submit_sec DESC NULLS LAST, form_data DESC NULLS LAST) = 1
),
raw AS (
  SELECT *, nullif(CASE WHEN instr(list_filter(string_split(form_data, '&'), lambda p: split_part(p, '=', 1) = 'name')[1], '=') > 0 THEN substr(list_filter(string_split(form_data, '&'), lambda p: split_part(p, '=', 1) = 'name')[1], instr(list_filter(string_split(form_data, '&'), lambda p: split_part(p, '=', 1) = 'name')[1], '=') + 1) END, '') AS raw_name, nullif(CASE WHEN instr(list_filter(string_split(form_data, '&'), lambda p: split_part(p, '=', 1) = 'email')[1], '=') > 0 THEN substr(list_filter(string_split(form_data, '&'), lambda p: split_part(p, '=', 1) = 'email')[1], instr(list_filter(string_split(form_data, '&'), lambda p: split_part(p, '=', 1) = 'email')[1], '=') + 1) END, '') AS raw_email, nullif(CASE WHEN instr(list_filter(string_split(form_data, '&'), lambda p: split_part(p, '=', 1) = 'company')[1], '=') > 0 THEN substr(list_filter(string_split(form_data, '&'), lambda p: split_part(p, '=', 1) = 'company')[1], instr(list_filter(string_split(form_data, '&'), lambda p: split_part(p, '=', 1) = 'company')[1], '=') + 1) END, '') AS raw_company
  FROM uf
)
SELECT submission_id, landing_id, visitor_ip, utm_source, utm_medium, utm_campaign, time_to_submit_sec,
       CASE WHEN regexp_full_match(raw_name, '([^%]|%[0-9A-Fa-f]{2})*') THEN coalesce(try(url_decode(replace(raw_name, '+', ' '))), raw_name) ELSE raw_name END AS name,
       CASE WHEN regexp_full_match(raw_email, '([^%]|%[0-9A-Fa-f]{2})*') THEN coalesce(try(url_decode(raw_email)), raw_email) ELSE raw_email END AS email,
       CASE WHEN regexp_full_match(raw_company, '([^%]|%[0-9A-Fa-f]{2})*') THEN coalesce(try(url_decode(replace(raw_company, '+', ' '))), raw_company) ELSE raw_company END AS company,
       event_time, TIMESTAMP '2025-09-01 00:00:00' AS ingestion_time
FROM raw) q
)
SELECT lower(regexp_replace(utm_source, '^\s+|\s+$', '', 'g')) AS utm_source, lower(regexp_replace(utm_medium, '^\s+|\s+$', '', 'g')) AS utm_medium,
       lower(regexp_replace(utm_campaign, '^\s+|\s+$', '', 'g')) AS utm_campaign,
       count(*) AS submissions, count(fc.email) AS with_email,
       count_if(k.addr IS NOT NULL) AS known_subscribers,
       avg(CASE WHEN time_to_submit_sec >= 0 THEN time_to_submit_sec END) AS avg_time_to_submit_sec
FROM fc LEFT JOIN known k ON lower(regexp_replace(fc.email, '^\s+|\s+$', '', 'g')) = k.addr
GROUP BY 1, 2, 3
