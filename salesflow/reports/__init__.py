"""Reports on sales, products, customers and feedback, computed from the staging tables."""
