-- uses: stored_events
SELECT publisher_id, count(is_click) AS clicks, count(is_conversion) AS conversions,
       count(is_qualified) AS qualified, count(is_unqualified) AS unqualified, sum(cost) AS spend,
       spend / nullif(clicks, 0) AS cost_per_click, spend / nullif(conversions, 0) AS cost_per_conversion,
       spend / nullif(qualified, 0) AS cost_per_qualified, spend / nullif(sum(spend) OVER (), 0) AS spend_share
FROM stored_events GROUP BY publisher_id
