WITH moments AS (
    SELECT count(*) AS row_count, avg(cost) AS mean_cost, avg(delay) AS mean_delay, avg(score) AS mean_score,
        var_pop(cost) AS cost_cost, var_pop(delay) AS delay_delay, var_pop(score) AS score_score,
        covar_pop(cost, delay) AS cost_delay, covar_pop(cost, score) AS cost_score,
        covar_pop(delay, score) AS delay_score
    FROM (
        SELECT shipping_cost::DOUBLE AS cost, delivery_time_days AS delay, feedback_score AS score FROM ${clean_sales}
    )
    WHERE score BETWEEN 1 AND 5
), effects AS (
    SELECT *, nullif(cost_cost * delay_delay - cost_delay * cost_delay, 0) AS determinant,
        (cost_score * delay_delay - delay_score * cost_delay) / determinant AS shipping_cost_effect,
        (delay_score * cost_cost - cost_score * cost_delay) / determinant AS delivery_day_effect
    FROM moments
)
SELECT row_count, mean_score - shipping_cost_effect * mean_cost - delivery_day_effect * mean_delay AS intercept,
    shipping_cost_effect, delivery_day_effect,
    (shipping_cost_effect * cost_score + delivery_day_effect * delay_score) / nullif(score_score, 0) AS r_squared
FROM effects
