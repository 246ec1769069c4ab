"""End-to-end jobs: read the tables of a data folder, run operators, write snapshots."""
