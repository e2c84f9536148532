"""Models that learn baselines from historical data, for audits that fixed thresholds cannot express."""
