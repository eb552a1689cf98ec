-- Stored members refreshed from the roster pages.
WITH {landed_records}
SELECT * FROM refreshed
