-- Records of kept roster pages.
WITH {landed_records}
SELECT * FROM roster_recs
