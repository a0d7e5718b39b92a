WITH {{pairs}}
SELECT
    run_id,
    (row_number() OVER (PARTITION BY run_id ORDER BY abs(e) DESC, home_id))::INT AS rank_no,
    home_id, neighborhood, sale_price, prediction,
    abs(e) AS abs_error
FROM pairs
WHERE split_name = 'test'
QUALIFY rank_no <= 20
