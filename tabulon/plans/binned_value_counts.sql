-- Homes per right-closed bin, empty bins included.
WITH bins(i, "column", label, low, high) AS (
    VALUES (1, 'county_code_bin', 'Los Angeles County', 0, 6037), (2, 'county_code_bin', 'Orange County', 6037, 6059),
           (3, 'county_code_bin', 'Ventura County', 6059, 6111),
           (1, 'home_sizes', 'Small: 0 - 1799sqft', 0, 1800), (2, 'home_sizes', 'Medium: 1800 - 3999sqft', 1800, 4000),
           (3, 'home_sizes', 'Large: 4000 - 5999sqft', 4000, 6000), (4, 'home_sizes', 'Extra-Large: 6000 - 25000sqft', 6000, 25000),
           (1, 'bedroom_bins', 'Small: 0-2 bedrooms', 0, 2), (2, 'bedroom_bins', 'Medium: 3-4 bedrooms', 2, 4),
           (3, 'bedroom_bins', 'Large: 5-6 bedrooms', 4, 6), (4, 'bedroom_bins', 'Extra-Large: 7-15 bedrooms', 6, 15),
           (1, 'bathroom_bins', 'Small: 0-2 bathrooms', 0, 2), (2, 'bathroom_bins', 'Medium: 3-4 bathrooms', 2, 4),
           (3, 'bathroom_bins', 'Large: 5-6 bathrooms', 4, 6), (4, 'bathroom_bins', 'Extra-Large: 8-15 bathrooms', 6, 15)
),
v AS (
    SELECT 'county_code_bin' AS "column", fips AS x FROM __extract__
    UNION ALL SELECT 'home_sizes', calculatedfinishedsquarefeet FROM __extract__
    UNION ALL SELECT 'bedroom_bins', bedroomcnt FROM __extract__
    UNION ALL SELECT 'bathroom_bins', bathroomcnt FROM __extract__
),
n AS (
    SELECT b.i, b."column", b.label, count(v.x) AS count
    FROM bins b LEFT JOIN v ON v."column" = b."column" AND v.x > b.low AND v.x <= b.high AND NOT isnan(v.x)
    GROUP BY 1, 2, 3
)
SELECT "column", label, count, CAST(row_number() OVER (PARTITION BY "column" ORDER BY count DESC, i) AS INTEGER) AS rank FROM n
