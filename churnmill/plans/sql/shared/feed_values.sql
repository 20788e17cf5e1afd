-- The feature feed with one row per non-null feature value.
SELECT customer_id, feature_timestamp, feature_name, value
FROM (
    SELECT customer_id, feature_timestamp,
           COLUMNS(* EXCLUDE (customer_id, feature_timestamp, update_timestamp))::DOUBLE
    FROM feature_updates
) UNPIVOT (value FOR feature_name IN (COLUMNS(* EXCLUDE (customer_id, feature_timestamp))))
