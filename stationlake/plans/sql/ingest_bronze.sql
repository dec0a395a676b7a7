SELECT * EXCLUDE is_valid FROM ${positional_records} WHERE is_valid
