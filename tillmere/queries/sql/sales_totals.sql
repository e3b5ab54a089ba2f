SELECT * FROM summary_totals
