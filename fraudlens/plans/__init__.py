"""End-to-end jobs over the tables: each public function takes a session and a
folder of Parquet tables (plus parameters) and returns a DataFrame."""
