"""Reading landed tables and writing the job outputs."""
