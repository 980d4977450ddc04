-- Batch numbers recorded with different contents, and the columns that differ.
WITH versions AS (
  SELECT *, count(*) AS _copies FROM brew_batches WHERE batch_id IS NOT NULL GROUP BY ALL
)
SELECT batch_id, CAST(sum(_copies) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_versions,
  list_filter([CASE WHEN COALESCE(min(brew_date) <> max(brew_date), false) OR (count(brew_date) > 0 AND count(brew_date) < count(*)) THEN 'brew_date' END, CASE WHEN COALESCE(min(beer_style) <> max(beer_style), false) OR (count(beer_style) > 0 AND count(beer_style) < count(*)) THEN 'beer_style' END, CASE WHEN COALESCE(min(sku) <> max(sku), false) OR (count(sku) > 0 AND count(sku) < count(*)) THEN 'sku' END, CASE WHEN COALESCE(min(location) <> max(location), false) OR (count(location) > 0 AND count(location) < count(*)) THEN 'location' END, CASE WHEN COALESCE(min(fermentation_time) <> max(fermentation_time), false) OR (count(fermentation_time) > 0 AND count(fermentation_time) < count(*)) THEN 'fermentation_time' END, CASE WHEN COALESCE(min(temperature) <> max(temperature), false) OR (count(temperature) > 0 AND count(temperature) < count(*)) THEN 'temperature' END, CASE WHEN COALESCE(min(ph_level) <> max(ph_level), false) OR (count(ph_level) > 0 AND count(ph_level) < count(*)) THEN 'ph_level' END, CASE WHEN COALESCE(min(gravity) <> max(gravity), false) OR (count(gravity) > 0 AND count(gravity) < count(*)) THEN 'gravity' END, CASE WHEN COALESCE(min(alcohol_content) <> max(alcohol_content), false) OR (count(alcohol_content) > 0 AND count(alcohol_content) < count(*)) THEN 'alcohol_content' END, CASE WHEN COALESCE(min(bitterness) <> max(bitterness), false) OR (count(bitterness) > 0 AND count(bitterness) < count(*)) THEN 'bitterness' END, CASE WHEN COALESCE(min(color) <> max(color), false) OR (count(color) > 0 AND count(color) < count(*)) THEN 'color' END, CASE WHEN COALESCE(min(ingredient_ratio) <> max(ingredient_ratio), false) OR (count(ingredient_ratio) > 0 AND count(ingredient_ratio) < count(*)) THEN 'ingredient_ratio' END, CASE WHEN COALESCE(min(volume_produced) <> max(volume_produced), false) OR (count(volume_produced) > 0 AND count(volume_produced) < count(*)) THEN 'volume_produced' END, CASE WHEN COALESCE(min(total_sales) <> max(total_sales), false) OR (count(total_sales) > 0 AND count(total_sales) < count(*)) THEN 'total_sales' END, CASE WHEN COALESCE(min(quality_score) <> max(quality_score), false) OR (count(quality_score) > 0 AND count(quality_score) < count(*)) THEN 'quality_score' END, CASE WHEN COALESCE(min(brewhouse_efficiency) <> max(brewhouse_efficiency), false) OR (count(brewhouse_efficiency) > 0 AND count(brewhouse_efficiency) < count(*)) THEN 'brewhouse_efficiency' END, CASE WHEN COALESCE(min(loss_during_brewing) <> max(loss_during_brewing), false) OR (count(loss_during_brewing) > 0 AND count(loss_during_brewing) < count(*)) THEN 'loss_during_brewing' END, CASE WHEN COALESCE(min(loss_during_fermentation) <> max(loss_during_fermentation), false) OR (count(loss_during_fermentation) > 0 AND count(loss_during_fermentation) < count(*)) THEN 'loss_during_fermentation' END, CASE WHEN COALESCE(min(loss_during_bottling_kegging) <> max(loss_during_bottling_kegging), false) OR (count(loss_during_bottling_kegging) > 0 AND count(loss_during_bottling_kegging) < count(*)) THEN 'loss_during_bottling_kegging' END], lambda x: x IS NOT NULL) AS differing_columns
FROM versions GROUP BY batch_id HAVING count(*) >= 2
