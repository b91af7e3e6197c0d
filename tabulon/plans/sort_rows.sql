-- Property records by tax value, highest first, missing (NULL or NaN) last, ties by id.
SELECT row_number() OVER (
           ORDER BY CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END DESC NULLS LAST, id
       ) AS position,
       id, parcelid, taxvaluedollarcnt
FROM properties
