-- Item codes split on ',', trimmed, looked up in order; a neutral phrase when none is known.
WITH distinct_items AS (
    SELECT DISTINCT items FROM filings WHERE items IS NOT NULL
), parts AS (
    SELECT items, generate_subscripts(string_split(items, ','), 1) AS pos,
           unnest(string_split(items, ',')) AS part
    FROM distinct_items
), found AS (
    SELECT p.items, string_agg(c.description, ' ' ORDER BY p.pos) AS text
    FROM parts p JOIN item_codes c
      ON regexp_replace(p.part, '^\s+|\s+$', '', 'g') = c.code AND length(c.description) > 0
    GROUP BY p.items
)
SELECT d.items, coalesce(f.text, 'company filing announcement') AS text
FROM distinct_items d LEFT JOIN found f ON d.items = f.items
