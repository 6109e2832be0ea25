"""End-to-end batch jobs that load trip files into published tables."""
