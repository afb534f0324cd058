-- uses: timely_events as counted_events, funnel_groups, final_watermark
SELECT * FROM funnel_groups WHERE ts <= (FROM final_watermark)
