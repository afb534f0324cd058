-- uses: stored_events as counted_events, report_rows
SELECT * FROM report_rows
