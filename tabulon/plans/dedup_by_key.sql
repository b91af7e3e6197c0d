-- One whole transaction per parcel: latest date, then smallest logerror, then smallest id.
SELECT id, parcelid, logerror, transactiondate FROM (
    SELECT *, row_number() OVER (
        PARTITION BY parcelid ORDER BY transactiondate DESC NULLS LAST, logerror ASC NULLS LAST, id
    ) AS rn FROM predictions
) WHERE rn = 1
