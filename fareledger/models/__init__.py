"""Models trained on sales data: propensity, risk, segmentation, recommendations, age and demand."""
