-- uses: tracking_csv_import
SELECT * FROM tracking_csv_import
UNION ALL BY NAME
SELECT * FROM tracking ANTI JOIN tracking_csv_import USING (create_time)
