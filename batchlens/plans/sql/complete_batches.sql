-- Batch records with every field present: no NULL, no NaN in a DOUBLE column.
SELECT * FROM brew_batches
WHERE batch_id IS NOT NULL
  AND brew_date IS NOT NULL
  AND beer_style IS NOT NULL
  AND sku IS NOT NULL
  AND location IS NOT NULL
  AND fermentation_time IS NOT NULL
  AND temperature IS NOT NULL AND NOT isnan(temperature)
  AND ph_level IS NOT NULL AND NOT isnan(ph_level)
  AND gravity IS NOT NULL AND NOT isnan(gravity)
  AND alcohol_content IS NOT NULL AND NOT isnan(alcohol_content)
  AND bitterness IS NOT NULL
  AND color IS NOT NULL
  AND ingredient_ratio IS NOT NULL
  AND volume_produced IS NOT NULL
  AND total_sales IS NOT NULL AND NOT isnan(total_sales)
  AND quality_score IS NOT NULL AND NOT isnan(quality_score)
  AND brewhouse_efficiency IS NOT NULL AND NOT isnan(brewhouse_efficiency)
  AND loss_during_brewing IS NOT NULL AND NOT isnan(loss_during_brewing)
  AND loss_during_fermentation IS NOT NULL AND NOT isnan(loss_during_fermentation)
  AND loss_during_bottling_kegging IS NOT NULL AND NOT isnan(loss_during_bottling_kegging)
