-- uses: stored_clicks
WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY job_id, publisher_id ORDER BY ts, create_time) AS place,
           row_number() OVER (PARTITION BY job_id, publisher_id, bid ORDER BY ts, create_time) AS place_at_bid
    FROM stored_clicks WHERE NOT isnan(bid)
), periods AS (
    SELECT job_id, publisher_id, bid, min(place) AS opened, min(ts) AS first_ts, max(ts) AS last_ts,
           count(*) AS clicks
    FROM islands GROUP BY job_id, publisher_id, bid, place - place_at_bid
)
SELECT job_id, publisher_id, row_number() OVER in_order AS period_no, bid, lag(bid) OVER in_order AS previous_bid,
       first_ts, last_ts, clicks
FROM periods WINDOW in_order AS (PARTITION BY job_id, publisher_id ORDER BY opened)
