SELECT shipping_cost_feedback_correlation FROM ${feedback_correlations}
