"""Models trained on sales data. Training is always distributed, using MLlib or aggregations."""
