-- Parcels without a row in the housing extract, with the first reason that applies.
WITH p AS (
    SELECT parcelid, bool_or(coalesce(NOT isnan(latitude) AND NOT isnan(longitude), false)) AS located
    FROM properties GROUP BY 1
),
g AS (SELECT parcelid, logerror, max(transactiondate) AS latest FROM predictions GROUP BY 1, 2),
t AS (SELECT parcelid, bool_or(coalesce(latest <= DATE '2017-12-31', false)) AS in_time FROM g GROUP BY 1)
SELECT parcelid,
       CASE WHEN located IS NULL THEN 'no property record' WHEN NOT located THEN 'no location'
            WHEN in_time IS NULL THEN 'no transaction' ELSE 'outside the cut-off' END AS reason
FROM p FULL JOIN t USING (parcelid)
WHERE parcelid NOT IN (SELECT parcelid FROM __extract__)
