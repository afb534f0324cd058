-- uses: stored_clicks, job_companies
WITH judged AS (
    SELECT ts, cost, j.company_id AS listed_company,
           (SELECT max({at_time: changed_at, edit: change_id, company: e.company_id}) FROM job_changes e
            WHERE e.id = c.job_id AND changed_at <= c.ts AND op <> 'delete') AS owner,
           (SELECT arg_max(op, (changed_at, change_id)) FROM job_changes e
            WHERE e.id = c.job_id AND changed_at <= c.ts) AS last_op,
           uid IS NOT NULL
               AND second - lag(second) OVER (PARTITION BY uid, job_id ORDER BY ts, create_time) <= 10 AS is_repeat
    FROM stored_clicks c LEFT JOIN job_companies j USING (job_id)
), ledger AS (
    SELECT if(owner IS NULL, listed_company, owner.company) AS company_id, date_trunc('week', ts)::DATE AS week_start,
           cost, CASE WHEN last_op = 'delete' THEN 'deleted' WHEN is_repeat THEN 'repeat' ELSE 'billed' END AS treatment
    FROM judged
)
SELECT company_id, week_start, count(*) AS clicks, sum(cost) AS gross_spend,
       sum(if(treatment = 'deleted', cost, 0)) AS deleted_credit,
       sum(if(treatment = 'repeat', cost, 0)) AS repeat_credit,
       count(*) FILTER (treatment = 'billed') AS billed_clicks, sum(if(treatment = 'billed', cost, 0)) AS amount_due
FROM ledger GROUP BY ALL
