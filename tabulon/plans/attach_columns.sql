-- Per parcel: property-record count and transaction count, parcels of either table.
WITH r AS (SELECT parcelid, count(*) AS n_records FROM properties GROUP BY parcelid),
     t AS (SELECT parcelid, count(*) AS n_transactions FROM predictions GROUP BY parcelid)
SELECT coalesce(r.parcelid, t.parcelid) AS parcelid, r.n_records, t.n_transactions
FROM r FULL OUTER JOIN t ON r.parcelid = t.parcelid
