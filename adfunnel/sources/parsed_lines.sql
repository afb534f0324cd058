-- The export lines with a valid key, as tracking rows.
-- uses: export_cells
SELECT line_id, load_date, file_name, lower(cells[2]) AS create_time, numbers[3] AS bid, cells[4] AS bn,
       numbers[5] AS campaign_id, numbers[6] AS cd, cells[7] AS custom_track, cells[8] AS de, cells[9] AS dl,
       cells[10] AS dt, cells[11] AS ed, numbers[12] AS ev, numbers[13] AS group_id, cells[14] AS id,
       numbers[15] AS job_id, cells[16] AS md, numbers[17] AS publisher_id, cells[18] AS rl, cells[19] AS sr,
       cells[20] AS ts, numbers[21] AS tz, cells[22] AS ua, cells[23] AS uid, cells[24] AS utm_campaign,
       cells[25] AS utm_content, cells[26] AS utm_medium, cells[27] AS utm_source, cells[28] AS utm_term,
       numbers[29] AS v, cells[30] AS vp
FROM export_cells
WHERE has_valid_key
