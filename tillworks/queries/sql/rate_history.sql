SELECT as_of, entry.key AS currency, base, CASE WHEN NOT isnan(entry.value) THEN entry.value END AS rate
FROM (SELECT as_of, base, unnest(map_entries(rates)) AS entry FROM rate_sheets)
