-- Right-closed bedroom-count bins.
SELECT id, bedroomcnt,
       CASE WHEN isnan(bedroomcnt) THEN NULL
            WHEN bedroomcnt > 0 AND bedroomcnt <= 2 THEN 'Small: 0-2 bedrooms'
            WHEN bedroomcnt > 2 AND bedroomcnt <= 4 THEN 'Medium: 3-4 bedrooms'
            WHEN bedroomcnt > 4 AND bedroomcnt <= 6 THEN 'Large: 5-6 bedrooms'
            WHEN bedroomcnt > 6 AND bedroomcnt <= 15 THEN 'Extra-Large: 7-15 bedrooms'
       END AS bedroom_bins
FROM properties
