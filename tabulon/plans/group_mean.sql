-- Mean logerror per (truncated) zip code over the extract.
SELECT CAST(trunc(regionidzip) AS BIGINT) AS regionidzip,
       avg(CASE WHEN NOT isnan(logerror) THEN logerror END) AS mean_logerror
FROM __extract__
WHERE regionidzip IS NOT NULL AND NOT isnan(regionidzip)
GROUP BY 1
