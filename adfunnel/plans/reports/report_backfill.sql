-- uses: report_final
SELECT * FROM report_final
