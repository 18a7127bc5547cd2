SELECT currency, rate, base, as_of
FROM rate_history
WHERE as_of = (SELECT max(as_of) FROM rate_sheets) AND rate IS NOT NULL
