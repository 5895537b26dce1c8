"""The jobs: each module holds pure DataFrame operators (tables in, table
out) and ``*_job`` entry points that read the tables from a folder."""
