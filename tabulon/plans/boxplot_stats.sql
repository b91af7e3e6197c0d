-- Box-plot numbers of logerror per county.
WITH e AS (
    SELECT CASE WHEN fips > 0 AND fips <= 6037 THEN 'Los Angeles County'
                WHEN fips > 6037 AND fips <= 6059 THEN 'Orange County'
                WHEN fips > 6059 AND fips <= 6111 THEN 'Ventura County' END AS county_code_bin,
           logerror AS v
    FROM __extract__ WHERE logerror IS NOT NULL AND NOT isnan(logerror)
),
q AS (
    SELECT county_code_bin, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
           quantile_cont(v, 0.75) AS q3
    FROM e WHERE county_code_bin IS NOT NULL GROUP BY 1
)
SELECT q.county_code_bin, q.n, q.q1, q.median, q.q3,
       min(e.v) FILTER (WHERE e.v >= q.q1 - 1.5 * (q.q3 - q.q1) AND e.v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_low,
       max(e.v) FILTER (WHERE e.v >= q.q1 - 1.5 * (q.q3 - q.q1) AND e.v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
       count(*) FILTER (WHERE NOT (e.v >= q.q1 - 1.5 * (q.q3 - q.q1) AND e.v <= q.q3 + 1.5 * (q.q3 - q.q1))) AS n_fliers
FROM q JOIN e ON e.county_code_bin = q.county_code_bin
GROUP BY q.county_code_bin, q.n, q.q1, q.median, q.q3
