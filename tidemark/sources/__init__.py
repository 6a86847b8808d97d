"""Reading and writing the stored tables: table readers, landed-response
parsing and quarantine, HTTP snapshot fetch, raw-table appends and JDBC."""
