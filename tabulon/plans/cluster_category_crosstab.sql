-- Rows per (given-centre cluster, species).
WITH d AS (
    SELECT species,
           (petalwidth - 0.3) * (petalwidth - 0.3) + (sepalwidth - 3.5) * (sepalwidth - 3.5) AS d0,
           (petalwidth - 1.4) * (petalwidth - 1.4) + (sepalwidth - 2.8) * (sepalwidth - 2.8) AS d1,
           (petalwidth - 2.1) * (petalwidth - 2.1) + (sepalwidth - 3.0) * (sepalwidth - 3.0) AS d2
    FROM flowers
    WHERE petalwidth IS NOT NULL AND NOT isnan(petalwidth) AND sepalwidth IS NOT NULL AND NOT isnan(sepalwidth)
)
SELECT CASE WHEN d0 <= d1 AND d0 <= d2 THEN 0 WHEN d1 <= d2 THEN 1 ELSE 2 END::INTEGER AS cluster, species, count(*) AS n
FROM d GROUP BY 1, 2
