WITH usual AS (
    SELECT city, region AS usual_region
    FROM sales_data
    WHERE region IS NOT NULL
    GROUP BY city, region
    QUALIFY row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, region) = 1
)
SELECT sales_data.* REPLACE (coalesce(region, usual_region, ${donor_region}) AS region)
FROM sales_data LEFT JOIN usual USING (city)
