"""End-to-end jobs: one function per job taking (spark, tables_dir)."""
