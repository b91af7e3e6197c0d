-- Box-plot numbers of logerror per zip code; 1e-9 beyond a whisker's limit still counts as inside.
WITH e AS (
    SELECT CAST(trunc(regionidzip) AS BIGINT) AS regionidzip, logerror AS v FROM __extract__
    WHERE NOT isnan(regionidzip) AND NOT isnan(logerror)
),
q AS (
    SELECT regionidzip, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
    FROM e GROUP BY 1
),
w AS (
    SELECT q.*, v, v > q1 - 1.5 * (q3 - q1) - 1e-9 AND v < q3 + 1.5 * (q3 - q1) + 1e-9 AS inside FROM q JOIN e USING (regionidzip)
)
SELECT regionidzip, n, q1, median, q3, min(v) FILTER (inside) AS whisker_low, max(v) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS n_fliers
FROM w GROUP BY 1, 2, 3, 4, 5
