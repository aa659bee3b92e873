"""Reading tables and raw lines, and writing, conforming and exporting the record store."""
