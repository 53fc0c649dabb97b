"""Business reports on the event log: sales, sessions, shoppers, baskets and approximate aggregations."""
