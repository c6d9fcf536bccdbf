-- Every lookup row of postal code 13246, in all countries.
SELECT column1 AS country_code, column2 AS postal_code, column3 AS place, column4 AS state FROM postal_lookup WHERE column2 = '13246'
