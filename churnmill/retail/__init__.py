"""Sales analytics: daily metrics, promotions, basket pricing and A/B tests."""
