-- uses: stored_events
SELECT CASE lower(trim(md, ' ')) WHEN 'true' THEN 'mobile' WHEN 'false' THEN 'desktop' ELSE 'unknown' END AS device,
       coalesce(nullif(lower(split_part(trim(bn, ' '), ' ', 1)), ''), 'unknown') AS browser,
       count(is_click) AS clicks, count(is_conversion) AS conversions, count(is_qualified) AS qualified,
       count(is_unqualified) AS unqualified, sum(cost) AS spend, conversions / nullif(clicks, 0) AS conversion_rate,
       conversion_rate / nullif(sum(conversions) OVER () / nullif(sum(clicks) OVER (), 0), 0) AS rate_index
FROM stored_events GROUP BY 1, 2
