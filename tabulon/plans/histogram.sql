-- Equal-width histograms (10 or 100 bins) of four extract columns, empty bins included.
WITH v AS (
    SELECT 'bedroomcnt' AS "column", bedroomcnt AS x, 10 AS b FROM __extract__ WHERE NOT isnan(bedroomcnt)
    UNION ALL SELECT 'calculatedfinishedsquarefeet', calculatedfinishedsquarefeet, 100 FROM __extract__ WHERE NOT isnan(calculatedfinishedsquarefeet)
    UNION ALL SELECT 'logerror', logerror, 100 FROM __extract__ WHERE NOT isnan(logerror)
    UNION ALL SELECT 'taxvaluedollarcnt', taxvaluedollarcnt, 100 FROM __extract__ WHERE NOT isnan(taxvaluedollarcnt)
),
r AS (
    SELECT "column", b,
           CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
           CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
    FROM v WHERE x IS NOT NULL GROUP BY "column", b
),
grid AS (
    SELECT "column", CAST(i AS INTEGER) AS bin, b,
           lo + i * (hi - lo) / b AS lower, lo + (i + 1) * (hi - lo) / b AS upper
    FROM r, range(0, 100) t(i) WHERE i < b
)
SELECT g."column", g.bin, g.lower, g.upper, count(v.x) AS count
FROM grid g LEFT JOIN v ON v."column" = g."column" AND v.x >= g.lower AND (v.x < g.upper OR g.bin = g.b - 1)
GROUP BY g."column", g.bin, g.lower, g.upper
