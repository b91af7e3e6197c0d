-- One record per parcel: the one with the largest id.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY parcelid ORDER BY id DESC) AS rn FROM properties
) WHERE rn = 1
