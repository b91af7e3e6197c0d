-- The stream's final table: each parcel's latest transaction.
SELECT parcelid, id, logerror, transactiondate FROM (
    SELECT *, row_number() OVER (
        PARTITION BY parcelid ORDER BY transactiondate DESC NULLS LAST, logerror ASC NULLS LAST, id
    ) AS rn FROM predictions
) WHERE rn = 1
