SELECT coalesce(bool_or(is_dollar = true), false) AS has_dollar_prices FROM raw_products2
