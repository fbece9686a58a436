SELECT order_id, client_id, street, city, postcode, last_name, first_name, start_date, status
FROM firm_client NATURAL JOIN job_order
WHERE '' NOT IN (street, city, postcode)
