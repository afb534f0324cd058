-- The job table, unless a query puts other rows in its place.
SELECT * FROM jobs
