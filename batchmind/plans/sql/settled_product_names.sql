-- The name each valid barcode goes by: its only one, or the test model's choice among several.
WITH v AS (
  SELECT regexp_replace(jan_code, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS c,
         regexp_replace(name, '^[\s\x{3000}]+|[\s\x{3000}]+$', '', 'g') AS name FROM product_master
),
w AS (
  SELECT c, name, (SELECT sum(substr(c, i, 1)::INTEGER * CASE WHEN i % 2 = 1 THEN 1 ELSE 3 END) FROM range(1, 14) r(i)) AS s
  FROM v WHERE regexp_full_match(c, '[0-9]{13}') AND name <> ''
),
g AS (SELECT c, list_sort(list(DISTINCT name)) AS names FROM w WHERE s % 10 = 0 GROUP BY c),
h AS (SELECT *, ('0x' || md5('Choose: ' || array_to_string(names, chr(10)))[:4])::INTEGER AS h FROM g)
SELECT c AS jan_code, len(names) AS n_names,
       CASE WHEN len(names) = 1 THEN names[1] WHEN h % 17 <> 0 THEN names[h % len(names) + 1] END AS name,
       CASE WHEN len(names) = 1 THEN 'single' WHEN h % 17 <> 0 THEN 'chosen' ELSE 'unsettled' END AS outcome
FROM h
