"""Jobs that read the raw tables from a folder and return DataFrames, with check SQL for the tests."""
