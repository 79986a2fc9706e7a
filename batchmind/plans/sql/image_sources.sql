-- Source kind, threshold and missing-source error of each upload.
SELECT image_id, shop_code,
  CASE WHEN image_data IS NOT NULL THEN 'bytes' WHEN image_b64 IS NOT NULL THEN 'base64'
       WHEN image_path IS NOT NULL THEN 'path' END AS source_kind,
  CASE WHEN conf_threshold IS NULL OR isnan(conf_threshold) THEN 0.1 ELSE conf_threshold END AS threshold,
  CASE WHEN image_data IS NULL AND image_b64 IS NULL AND image_path IS NULL THEN 'no_source' END AS error,
  uploaded_at
FROM receipt_images
