"""Statistical models that complement the rule-based reports: churn, segmentation, elasticity, feedback and fraud."""
