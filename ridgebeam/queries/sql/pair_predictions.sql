WITH {{pairs}}
SELECT run_id, home_id, attempt, split_name, sale_price, prediction, e AS residual FROM pairs
