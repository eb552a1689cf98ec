"""Sources: table scans, landed API pages and the paged HTTP reader."""
