-- uses: tracking_csv_import as raw_rows, parsed_jobs as job_rows, report_final
SELECT * FROM report_final WHERE ts <= (SELECT max(ts) - INTERVAL 3 MINUTE FROM report_final)
