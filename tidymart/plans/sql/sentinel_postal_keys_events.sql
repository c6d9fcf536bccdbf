-- Distinct postal code, city and state of web events whose city is a sentinel text.
SELECT DISTINCT postal_code, city, state FROM web_events WHERE contains(lower(city), 'null')
