-- uses: stream_report
SELECT * FROM stream_report
