"""Operators that prepare text for language-model training: quality rules,
line and near-duplicate removal, benchmark decontamination, personal data,
page extraction, token counts and byte-level encoding, packing, resharding,
crawl revisits, periodic runs and what filters remove in each order.

Each module holds one operator as DataFrame -> DataFrame functions, and the
job ``(spark, tables_dir)`` that applies it to a whole landed table."""
