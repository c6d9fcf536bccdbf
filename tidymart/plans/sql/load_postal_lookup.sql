-- The postal lookup with named columns, all text.
SELECT column1 AS country_code, column2 AS postal_code, column3 AS place, column4 AS state FROM postal_lookup
