-- Zip codes of records that have one, truncated toward zero.
SELECT id, CAST(trunc(regionidzip) AS BIGINT) AS regionidzip
FROM properties WHERE regionidzip IS NOT NULL AND NOT isnan(regionidzip)
