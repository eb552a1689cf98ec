-- Members refreshed from roster pages read as a stream (same final table as the batch refresh).
WITH {landed_records}
SELECT * FROM refreshed
