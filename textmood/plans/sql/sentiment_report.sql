-- Each dataset's class counts and shares.
WITH classified AS $scored_records
FROM $class_shares
