-- needs: reconciliation_counts
SELECT raw_rows, duplicate_rows_removed, excluded_rows, fact_rows FROM reconciliation_counts
WHERE raw_rows <> duplicate_rows_removed + excluded_rows + fact_rows
