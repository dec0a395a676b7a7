-- The quarantine, less the time of the run.
SELECT * EXCLUDE is_valid, 'invalid_or_missing_required_fields' AS error_reason
FROM ${positional_records}
WHERE NOT is_valid
