SELECT product_a, product_b, basket_count, basket_count / all_baskets AS support,
    basket_count / baskets_a AS confidence, confidence / (baskets_b / all_baskets) AS lift
FROM ${shared_baskets}
