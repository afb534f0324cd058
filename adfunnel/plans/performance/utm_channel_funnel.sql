-- uses: stored_events
SELECT coalesce(nullif(lower(trim(utm_source, ' ')), ''), '(none)') AS utm_source,
       coalesce(nullif(lower(trim(utm_medium, ' ')), ''), '(none)') AS utm_medium,
       coalesce(nullif(lower(trim(utm_campaign, ' ')), ''), '(none)') AS utm_campaign,
       count(is_click) AS clicks, count(is_conversion) AS conversions, count(is_qualified) AS qualified,
       count(is_unqualified) AS unqualified, sum(cost) AS spend, count(DISTINCT uid) AS visitors,
       spend / nullif(conversions, 0) AS cost_per_conversion
FROM stored_events GROUP BY 1, 2, 3
