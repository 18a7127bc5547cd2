-- Lower-cased spellings of a country, and its canonical name.
SELECT *
FROM (VALUES
    ('uk', 'UK'), ('united kingdom', 'UK'),
    ('usa', 'USA'), ('u.s.a', 'USA'), ('united states', 'USA'),
    ('de', 'Germany'), ('germany', 'Germany'),
    ('in', 'India'), ('india', 'India')
) AS spellings(spelling, canonical)
