-- Mean of all present logerror values.
SELECT avg(CASE WHEN NOT isnan(logerror) THEN logerror END) AS mean_logerror FROM predictions
