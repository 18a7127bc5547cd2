SELECT * EXCLUDE reject_reason FROM judged_products WHERE reject_reason IS NULL
