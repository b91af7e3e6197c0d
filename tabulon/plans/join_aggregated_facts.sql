-- Property records inner-joined to (parcel, logerror) groups with each group's latest date.
WITH grouped AS (
    SELECT parcelid, logerror, max(transactiondate) AS transactiondate
    FROM predictions GROUP BY parcelid, logerror
)
SELECT p.*, g.logerror, g.transactiondate
FROM properties p JOIN grouped g ON g.parcelid = p.parcelid
