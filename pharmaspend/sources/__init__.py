"""Reading tables and raw exports, merging corrections, and writing outputs."""
