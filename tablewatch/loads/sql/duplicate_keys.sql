SELECT rec_id, count(*) AS row_count, count(DISTINCT row_version) AS version_count,
       min(modified_at) AS first_modified, max(modified_at) AS last_modified
FROM ledger_export
WHERE modified_at > TIMESTAMP '2025-12-01'
GROUP BY rec_id
HAVING count(*) > 1
