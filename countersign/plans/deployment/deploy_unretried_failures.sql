SELECT file_id, target_id, version_no, file_name, last_executed, message
FROM $versioned_files LEFT JOIN $reconciled_ledger USING (target_id, version_no)
WHERE runnable AND failed AND lower(prefix) <= lower(coalesce(last_executed, '0'))
