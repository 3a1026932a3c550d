WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY table_census_precog_key ORDER BY precog_delta_version_table_census DESC NULLS LAST) AS rn
    FROM table_census) WHERE rn = 1)
SELECT payor_table_census AS payor, CAST(date_trunc('month', datedoc_table_census) AS DATE) AS month,
       sum(billedamount_table_census) AS billed, sum(authorizedamount_table_census) AS authorized,
       sum(accruedamount_table_census) AS accrued, count(*) AS days
FROM cur WHERE datedoc_table_census IS NOT NULL GROUP BY 1, 2
