-- Finished area against logerror by county on a 50 x 50 grid (non-empty cells).
WITH e AS (
    SELECT CASE WHEN fips > 0 AND fips <= 6037 THEN 'Los Angeles County'
                WHEN fips > 6037 AND fips <= 6059 THEN 'Orange County'
                WHEN fips > 6059 AND fips <= 6111 THEN 'Ventura County' END AS county_code_bin,
           calculatedfinishedsquarefeet AS x, logerror AS y
    FROM __extract__
    WHERE calculatedfinishedsquarefeet IS NOT NULL AND NOT isnan(calculatedfinishedsquarefeet)
      AND logerror IS NOT NULL AND NOT isnan(logerror)
),
r AS (
    SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS xl,
           CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS xh,
           CASE WHEN min(y) = max(y) THEN min(y) - 0.5 ELSE min(y) END AS yl,
           CASE WHEN min(y) = max(y) THEN max(y) + 0.5 ELSE max(y) END AS yh
    FROM e
),
cells AS (
    SELECT e.county_code_bin,
           (SELECT max(i) FROM range(0, 50) t(i) WHERE e.x >= r.xl + i * (r.xh - r.xl) / 50) AS x_bin,
           (SELECT max(i) FROM range(0, 50) t(i) WHERE e.y >= r.yl + i * (r.yh - r.yl) / 50) AS y_bin
    FROM e, r
)
SELECT county_code_bin, CAST(x_bin AS INTEGER) AS x_bin, CAST(y_bin AS INTEGER) AS y_bin, count(*) AS count
FROM cells GROUP BY 1, 2, 3
