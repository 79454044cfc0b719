SELECT *, if(loan_id IN (SELECT loan_id FROM loans), 'updated', 'inserted') AS merge_action
FROM (SELECT DISTINCT ON (loan_id) * FROM loan_updates ORDER BY updated_at DESC, created_at DESC)
UNION ALL
SELECT *, 'kept' FROM first_loans ANTI JOIN loan_updates USING (loan_id)
