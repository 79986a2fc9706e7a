-- Well-formed barcodes carrying two or more distinct trimmed names.
WITH t AS (
  SELECT regexp_replace(jan_code, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS jan_code,
         regexp_replace(name, '^[\s　]+|[\s　]+$', '', 'g') AS name
  FROM product_master WHERE name IS NOT NULL
)
SELECT jan_code, count(*) AS n_rows, count(DISTINCT name) AS n_names, list_sort(list(DISTINCT name)) AS names
FROM t WHERE regexp_full_match(jan_code, '[0-9]{13}') GROUP BY jan_code HAVING count(DISTINCT name) >= 2
