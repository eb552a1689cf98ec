-- Records of kept expense pages.
WITH {landed_records}
SELECT * FROM expense_recs
