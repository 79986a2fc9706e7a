-- Barcode validity of every product master row.
WITH t AS (
  SELECT entry_id, jan_code, name,
         regexp_replace(jan_code, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS c FROM product_master
), s AS (
  SELECT *, CASE WHEN regexp_full_match(c, '[0-9]{13}') THEN
    (SELECT sum(substr(c, i, 1)::INTEGER * CASE WHEN i % 2 = 1 THEN 1 ELSE 3 END) FROM range(1, 13) r(i)) END AS w
  FROM t
), r AS (
  SELECT *, CASE WHEN jan_code IS NULL OR c = '' THEN 'missing'
                 WHEN NOT regexp_full_match(c, '[0-9]{13}') THEN 'length'
                 WHEN substr(c, 13, 1)::INTEGER <> (10 - w % 10) % 10 THEN 'check_digit' END AS reason
  FROM s
)
SELECT entry_id, jan_code, CASE WHEN reason IS NULL THEN c END AS jan_code_clean, name, reason FROM r
