-- The requests that the merged tables answer differently, with both answers.
SELECT * EXCLUDE changed FROM {recommend_after_deliveries} WHERE changed
