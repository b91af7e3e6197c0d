-- Latest transaction date per (parcel, logerror).
SELECT parcelid, logerror, max(transactiondate) AS transactiondate FROM predictions GROUP BY parcelid, logerror
