"""Reports and the named jobs that read a folder of tables."""
