-- The size and class shares of each dataset that has records.
SELECT dataset, total_rows, positive_pct, negative_pct FROM $analyze_csv_datasets WHERE total_rows > 0
