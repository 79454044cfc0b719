SELECT
    file_name,
    count(outcome) AS data_lines,
    count(*) FILTER (outcome = 'rejected') AS rejected,
    count(*) FILTER (outcome = 'orphan') AS orphans,
    count(*) FILTER (outcome = 'known') AS known,
    count(*) FILTER (outcome = 'inserted') AS inserted,
    coalesce(sum(txn.amount) FILTER (outcome = 'inserted'), 0) AS inserted_amount
FROM transaction_extract_lines LEFT JOIN merged_lines USING (file_name, line_no)
GROUP BY file_name
