-- uses: tracking_daily_upsert as raw_rows, report_final
SELECT * FROM report_final
