"""Sources: raw tables, parsed records, the paged REST reader and document scans."""
