SELECT * FROM merged_table_totals
