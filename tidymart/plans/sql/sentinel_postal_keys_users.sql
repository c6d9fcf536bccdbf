-- Distinct postal code, city and country of users whose city is a sentinel text.
SELECT DISTINCT postal_code, city, country FROM shop_users WHERE contains(lower(city), 'null')
