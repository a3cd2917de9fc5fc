SELECT c.*, item_name AS model_name
FROM $review_coverage c LEFT JOIN inventory ON kind = 'model' AND item_id = c.model_id
