"""Analytics beyond the dashboard: accounts, content, growth, audiences, conversations and approximate aggregates."""
