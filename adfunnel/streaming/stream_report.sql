-- uses: topic_events as counted_events, report_rows, final_watermark
SELECT * FROM report_rows WHERE ts <= (FROM final_watermark)
